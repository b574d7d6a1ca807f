"""JSON text <-> typed invoices, product and reply documents.

Parsing follows the service's binder: surrounding white space and unknown
fields are ignored; price and quantity may be JSON numbers or strings holding a
decimal number; a quantity is truncated toward zero and must fit in 32 bits; a
missing or null price is 0.0 and a missing or null quantity 0; a missing
``items`` field is an empty invoice.  Everything runs inside the JVM
(``from_json`` with a corrupt-record column, higher-order array functions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake import schemas
from invoicelake.functions import errors, validation

# Text accepted as a number: optional sign, digits with an optional fraction,
# an optional exponent, surrounded by optional white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A quantity given as a JSON number.
LONG_QUANTITY = r'"quantity"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'

# A 32-bit number has at most this many digits; exponents beyond the other limit are all alike.
_INT_PLACES = 10
_FAR = 1_000_000_000

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN} | _STRICT
_WRITE_NULLS = {"ignoreNullFields": "false"}


def _numeric(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def price_value(text: Column) -> Column:
    """Price text as a double; null when absent or not a number."""
    return F.when(_numeric(text), text.try_cast("double"))


def quantity_value(text: Column) -> Column:
    """Quantity text truncated toward zero to a 32-bit int; null when absent, not a number or out of range.

    The digits before the decimal point are read as text, wherever an exponent
    puts that point, so no fraction is too long to be cut off.
    """
    whole = F.regexp_extract(text, r"^\s*[+-]?([0-9]*)", 1)
    digits = F.concat(whole, F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1)
    beyond = F.when(exponent == "", 0).when(exponent.startswith("-"), -_FAR).otherwise(_FAR)
    shift = F.greatest(F.least(F.coalesce(exponent.try_cast("long"), beyond), F.lit(_FAR)), F.lit(-_FAR))
    leading = F.regexp_replace(digits, "^0+", "")
    # How many digits of a number that starts with another one than 0 stand before the point.
    places = F.length(whole) + shift - F.length(digits) + F.length(leading)
    size = F.rpad(F.substr(leading, F.lit(1), places.cast("int")), places.cast("int"), "0").cast("long")
    value = (
        F.when((leading == "") | (places <= 0), F.lit(0).cast("long"))
        .when(places <= _INT_PLACES, F.when(F.ltrim(text).startswith("-"), -size).otherwise(size))
    )
    # Whole numbers, nearly all quantities, need none of the above.
    return F.when(_numeric(text), F.coalesce(text.try_cast("int"), value.try_cast("int")))


def _quoted_quantities(body: Column) -> Column:
    """The text with long quantities as strings, since ``from_json`` reads bare numbers as doubles and rounds them."""
    return F.when(body.rlike("[0-9.]{17}"), F.regexp_replace(body, LONG_QUANTITY, '"quantity":"$1"')).otherwise(body)


def _bad_number(items: Column) -> Column:
    def bad(x):
        qty = x["quantity"]
        price = x["productJSON"]["price"]
        return (qty.isNotNull() & quantity_value(qty).isNull()) | (
            price.isNotNull() & price_value(price).isNull()
        )

    return F.coalesce(F.exists(items, bad), F.lit(False))


def _single_object(body: Column) -> Column:
    """The fields of a text that is exactly one JSON object, else null.

    ``from_json`` stops after the first value.  Inside brackets, more values or
    other text after the object show up as further elements or as an error.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", _STRICT)
    named = F.from_json(F.concat(F.lit('{"d":'), body, F.lit("}")), "map<string,map<string,string>>", _STRICT)
    single = (F.size(listed) == 1) & (F.size(named) == 1) & F.element_at(F.map_values(named), 1).isNotNull()
    return F.when(single, listed[0])


def parse_invoices(raw: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``error`` and typed ``items`` to a frame holding JSON invoice text.

    ``error`` is null for a good invoice, else the first fault of
    ``errors.ERROR_ORDER``; ``items`` is null whenever ``error`` is set.  All
    other columns of ``raw`` are kept.
    """
    body = F.col(body_col)
    doc = F.from_json(_quoted_quantities(body), schemas.RAW_ITEMS_DDL, _JSON_OPTIONS)
    staged = raw.withColumn("_doc", doc).withColumn("_fields", _single_object(body))
    d = F.col("_doc")
    raw_items = d["items"]
    fields = F.col("_fields")
    malformed = d.isNull() | d[schemas.CORRUPT_COLUMN].isNotNull() | fields.isNull()
    items_key_present = F.coalesce(F.array_contains(F.map_keys(fields), "items"), F.lit(False))
    error = (
        F.when(malformed, F.lit(errors.MALFORMED_JSON))
        .when(_bad_number(raw_items), F.lit(errors.BAD_NUMBER))
        .when(raw_items.isNull() & items_key_present, F.lit(errors.NULL_ITEMS))
        .when(validation.has_null_item(raw_items), F.lit(errors.NULL_ITEM))
        .when(validation.has_missing_product(raw_items), F.lit(errors.MISSING_PRODUCT))
        .when(validation.has_missing_name(raw_items), F.lit(errors.MISSING_NAME))
    )
    typed = F.transform(
        F.coalesce(raw_items, F.array()),
        lambda x: F.struct(
            F.struct(
                x["productJSON"]["name"].alias("name"),
                F.coalesce(price_value(x["productJSON"]["price"]), F.lit(0.0)).alias("price"),
            ).alias("productJSON"),
            F.coalesce(quantity_value(x["quantity"]), F.lit(0)).alias("quantity"),
        ),
    ).cast(schemas.ITEMS)
    return (
        staged.withColumn("error", error)
        .withColumn("items", F.when(F.col("error").isNull(), typed))
        .drop("_doc", "_fields")
    )


def split_invoices(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` halves of a parsed or validated frame, by its ``error`` column."""
    return parsed.where(F.col("error").isNull()), parsed.where(F.col("error").isNotNull())


def invoice_json(items: Column) -> Column:
    """The normalised invoice document ``{"items":[...]}`` for typed, defaulted items."""
    return F.to_json(F.struct(items.alias("items")), _WRITE_NULLS)


def product_json(name: Column, price: Column) -> Column:
    """The product document ``{"name":..,"price":..}``; a null price is written as JSON null."""
    return F.to_json(F.struct(name.alias("name"), price.alias("price")), _WRITE_NULLS)


def most_bought_json(name: Column, price: Column, total: Column) -> Column:
    """The reply ``{"productJSON":{"name":..,"price":..},"nbOfTimes":..}``."""
    return F.to_json(
        F.struct(
            F.struct(name.alias("name"), price.alias("price")).alias("productJSON"),
            total.cast("long").alias("nbOfTimes"),
        ),
        _WRITE_NULLS,
    )


# Reference SQL (DuckDB, over invoice_body): the same parsing rules written
# with DuckDB's JSON functions.  ``parsed`` has one row per body with its
# first error and typed items; ``accepted_lines`` one row per accepted line.
PARSED_BODIES_CTE = r"""
WITH src AS (
  SELECT invoice_seq, batch_id, body, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM invoice_body
), doc AS (
  SELECT *, CASE WHEN t <> '' AND json_valid(t) THEN CAST(t AS JSON) END AS j FROM src
), shaped AS (
  SELECT *, j IS NULL OR json_type(j) <> 'OBJECT' AS not_object,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN json_type(j, '$.items') END AS items_type
  FROM doc
), elems AS (
  SELECT invoice_seq, CAST(i AS INTEGER) AS pos, json_extract(j, '$.items[' || i || ']') AS e
  FROM (SELECT invoice_seq, j, unnest(range(CAST(json_array_length(j, '$.items') AS BIGINT))) AS i
        FROM shaped WHERE items_type = 'ARRAY')
), typed AS (
  SELECT invoice_seq, pos, json_type(e) AS e_type, json_type(e, '$.productJSON') AS p_type,
         json_type(e, '$.productJSON.name') AS n_type,
         CASE WHEN json_type(e, '$.productJSON.name') = 'VARCHAR' THEN json_extract_string(e, '$.productJSON.name')
              WHEN json_type(e, '$.productJSON.name') NOT IN ('NULL') THEN CAST(json_extract(e, '$.productJSON.name') AS VARCHAR) END AS name,
         CASE WHEN coalesce(json_type(e, '$.productJSON.price'), 'NULL') <> 'NULL' THEN json_extract_string(e, '$.productJSON.price') END AS price_text,
         CASE WHEN coalesce(json_type(e, '$.quantity'), 'NULL') <> 'NULL' THEN json_extract_string(e, '$.quantity') END AS qty_text
  FROM elems
), valued AS (
  SELECT *,
         CASE WHEN regexp_full_match(price_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(price_text) AS DOUBLE) END AS price_value,
         CASE WHEN regexp_full_match(qty_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN trunc(TRY_CAST(trim(qty_text) AS DOUBLE)) END AS qty_whole
  FROM typed
), lines_checked AS (
  SELECT *,
         (price_text IS NOT NULL AND price_value IS NULL)
         OR (qty_text IS NOT NULL AND (qty_whole IS NULL OR qty_whole < -2147483648 OR qty_whole > 2147483647)) AS bad_number
  FROM valued
), flags AS (
  SELECT invoice_seq,
         bool_or(e_type NOT IN ('NULL', 'OBJECT') OR (e_type = 'OBJECT' AND p_type IS NOT NULL AND p_type NOT IN ('NULL', 'OBJECT'))) AS bad_shape,
         bool_or(bad_number) AS bad_number,
         bool_or(e_type = 'NULL') AS null_item,
         bool_or(e_type = 'OBJECT' AND coalesce(p_type, 'NULL') = 'NULL') AS missing_product,
         bool_or(p_type = 'OBJECT' AND (coalesce(n_type, 'NULL') = 'NULL' OR name = '')) AS missing_name
  FROM lines_checked GROUP BY invoice_seq
), parsed AS (
  SELECT s.invoice_seq, s.batch_id, s.body,
         CASE WHEN s.not_object OR (s.items_type IS NOT NULL AND s.items_type NOT IN ('NULL', 'ARRAY'))
                   OR coalesce(f.bad_shape, false) THEN 'malformed_json'
              WHEN coalesce(f.bad_number, false) THEN 'bad_number'
              WHEN s.items_type = 'NULL' THEN 'null_items'
              WHEN coalesce(f.null_item, false) THEN 'null_item'
              WHEN coalesce(f.missing_product, false) THEN 'missing_product'
              WHEN coalesce(f.missing_name, false) THEN 'missing_name' END AS error
  FROM shaped s LEFT JOIN flags f USING (invoice_seq)
), accepted_lines AS (
  SELECT p.invoice_seq, p.batch_id, l.pos, l.name AS productname, coalesce(l.price_value, 0.0) AS price,
         CAST(coalesce(l.qty_whole, 0) AS INTEGER) AS quantity
  FROM parsed p JOIN lines_checked l USING (invoice_seq) WHERE p.error IS NULL
)
"""

PARSE_INVOICE_BODIES_SQL = PARSED_BODIES_CTE + """
SELECT p.invoice_seq, p.batch_id, p.error,
       CASE WHEN p.error IS NULL THEN coalesce(
         (SELECT list({'productJSON': {'name': a.productname, 'price': a.price}, 'quantity': a.quantity} ORDER BY a.pos)
          FROM accepted_lines a WHERE a.invoice_seq = p.invoice_seq), []) END AS items
FROM parsed p
"""

VALIDATE_INVOICE_BODIES_SQL = PARSED_BODIES_CTE + """
SELECT invoice_seq, batch_id, error, body FROM parsed WHERE error IS NOT NULL
"""

REJECT_COUNTS_SQL = PARSED_BODIES_CTE + """
SELECT batch_id, error, count(*) AS invoices FROM parsed WHERE error IS NOT NULL GROUP BY batch_id, error
"""

BATCH_SUMMARY_SQL = PARSED_BODIES_CTE + """
, per AS (SELECT invoice_seq, count(*) AS lines, sum(quantity) AS qty FROM accepted_lines GROUP BY invoice_seq)
SELECT p.batch_id, count(*) AS invoices, count(*) FILTER (WHERE p.error IS NULL) AS accepted,
       count(*) FILTER (WHERE p.error IS NOT NULL) AS rejected,
       CAST(coalesce(sum(per.lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(per.qty), 0) AS BIGINT) AS total_quantity
FROM parsed p LEFT JOIN per USING (invoice_seq) GROUP BY p.batch_id
"""
