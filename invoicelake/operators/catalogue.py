"""Line items against the catalogue: prices, orphans, unsold products, look-alike names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.names import normal_name
from invoicelake.operators.aggregates import quantity_by_product


def attach_catalogue_price(totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``productname, price, total_quantity`` for names both bought and listed.

    Both sides hold one row per product; Spark (with AQE) picks the join from
    their measured sizes.
    """
    return totals.join(catalogue.select("productname", "price"), "productname").select(
        "productname", "price", "total_quantity"
    )


def lookup_product(catalogue: DataFrame, name: str) -> DataFrame:
    """The catalogue row whose name equals ``name`` byte for byte (filter pushed to the scan)."""
    return catalogue.where(F.col("productname") == F.lit(name)).select("productname", "price")


# Names that differ by more edits than this aren't taken for misspellings of one another.
MAX_EDITS = 2


def misspelt_names(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue names within two edits of bought names that the catalogue lacks: ``productname, suggestion, edits, lines``.

    An edit inserts, deletes or replaces one character (code point).  Two edits
    can't touch all of three parts of a catalogue name, so every close pair has
    one part in common, moved by two places at most.  Only names that share such
    a part are compared.
    """
    parts = MAX_EDITS + 1
    bought = items.where("productname is not null").groupBy("productname").agg(F.count(F.lit(1)).alias("lines"))
    unknown = bought.join(catalogue.select("productname"), "productname", "left_anti")

    def start(size, part):
        return F.floor(size * part / parts).cast("int")

    def pieces(name: str, sizes: F.Column, moves: range) -> F.Column:
        """``size, part, piece`` of a name as if it had each of ``sizes``, with its parts moved by each of ``moves``."""
        def of(size):
            at = [(part, start(size, part), start(size, part + 1), move) for part in range(parts) for move in moves]
            return F.array(*[
                F.struct(size.alias("size"), F.lit(part).alias("part"),
                         F.when(a + move >= 0, F.substring(F.col(name), a + move + 1, b - a)).alias("piece"))
                for part, a, b, move in at
            ])

        return F.explode(F.array_distinct(F.flatten(F.transform(sizes, of)))).alias("key")

    length = F.length("productname")
    near = F.sequence(F.greatest(length - MAX_EDITS, F.lit(0)), length + MAX_EDITS)
    asked = unknown.select("productname", "lines", pieces("productname", near, range(-MAX_EDITS, MAX_EDITS + 1)))
    listed = catalogue.select(F.col("productname").alias("suggestion")).withColumn("size", F.length("suggestion"))
    listed = listed.select("suggestion", pieces("suggestion", F.array("size"), range(1)))
    edits = F.levenshtein("productname", "suggestion", MAX_EDITS)
    return (
        asked.join(listed, "key").select("productname", "suggestion", edits.alias("edits"), "lines").where("edits > 0").distinct()
    )


def bought_names(items: DataFrame) -> DataFrame:
    """Distinct non-null names of line items (partial aggregation before the shuffle)."""
    return items.where(F.col("productname").isNotNull()).select("productname").distinct()


def orphan_item_names(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Bought names without a catalogue row: ``productname, lines, total_quantity``."""
    return (
        quantity_by_product(items)
        .join(catalogue.select("productname"), "productname", "left_anti")
        .select("productname", "lines", "total_quantity")
    )


def never_bought_products(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue rows whose name no line item has bought."""
    return catalogue.select("productname", "price").join(bought_names(items), "productname", "left_anti")


def name_variant_groups(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct names: ``normal_name, variants, n_variants``.

    Only distinct names reach the Python normaliser.
    """
    names = bought_names(items).unionByName(
        catalogue.where(F.col("productname").isNotNull()).select("productname")
    ).distinct()
    return (
        names.withColumn("normal_name", normal_name(F.col("productname")))
        .groupBy("normal_name")
        .agg(F.array_sort(F.collect_set("productname")).alias("variants"))
        .withColumn("n_variants", F.size("variants"))
        .where(F.col("n_variants") >= F.lit(2))
    )


def merge_name_variants(totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Names of one normal form as one product: ``productname, price, total_quantity, lines, variants``.

    ``totals`` holds ``productname, total_quantity, lines``.  A product is shown
    under its best-selling variant, with the catalogue price of the best-selling
    variant that has a catalogue row (null if none has).
    """
    listed = catalogue.where(F.col("productname").isNotNull()).groupBy("productname").agg(
        F.struct(F.max("price").alias("price")).alias("_listed")
    )
    names = totals.join(listed, "productname", "full").withColumn("_total", F.coalesce("total_quantity", F.lit(0)))
    # The smallest of these is the variant with the largest total, then the smallest name.
    order = F.struct(-F.col("_total"), "productname")
    return (
        names.withColumn("_form", normal_name(F.col("productname")))
        .groupBy("_form")
        .agg(
            F.min_by("productname", order).alias("productname"),
            F.min_by("_listed", F.when(F.col("_listed").isNotNull(), order))["price"].alias("price"),
            F.sum("_total").alias("total_quantity"),
            F.sum(F.coalesce("lines", F.lit(0))).alias("lines"),
            F.count("*").cast("int").alias("variants"),
        )
        .drop("_form")
    )


# Reference SQL (DuckDB, over the input tables).
ATTACH_CATALOGUE_PRICE_SQL = """
WITH totals AS (
  SELECT productname, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity
  FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname
)
SELECT t.productname, c.price, t.total_quantity FROM totals t JOIN catalogue c ON c.productname = t.productname
"""

ORPHAN_ITEM_NAMES_SQL = """
SELECT productname, count(*) AS lines, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity
FROM invoice_item i
WHERE productname IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.productname = i.productname)
GROUP BY productname
"""

NEVER_BOUGHT_PRODUCTS_SQL = """
SELECT productname, price FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM invoice_item i WHERE i.productname = c.productname)
"""

LOOKUP_PRODUCT_SQL = """
SELECT productname, price FROM catalogue WHERE productname = (SELECT min(productname) FROM catalogue)
"""

NAME_VARIANT_GROUPS_SQL = """
WITH names AS (
  SELECT productname FROM invoice_item WHERE productname IS NOT NULL
  UNION SELECT productname FROM catalogue WHERE productname IS NOT NULL
), normal AS (
  SELECT productname, trim(regexp_replace(lower(nfc_normalize(productname)), '\\s+', ' ', 'g')) AS normal_name FROM names
)
SELECT normal_name, list_sort(list(productname)) AS variants, CAST(count(*) AS INTEGER) AS n_variants
FROM normal GROUP BY normal_name HAVING count(*) >= 2
"""

MERGE_NAME_VARIANTS_SQL = """
WITH sold AS (
  SELECT productname, sum(coalesce(quantity, 0)) AS total, count(*) AS lines
  FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname
), listed AS (
  SELECT productname, max(price) AS price, true AS listed FROM catalogue WHERE productname IS NOT NULL GROUP BY productname
), names AS (
  SELECT productname, coalesce(total, 0) AS total, coalesce(lines, 0) AS lines, price, listed,
         trim(regexp_replace(lower(nfc_normalize(productname)), '\\s+', ' ', 'g')) AS normal_name
  FROM sold FULL JOIN listed USING (productname)
)
SELECT list(productname ORDER BY total DESC, productname)[1] AS productname,
       (list(price ORDER BY total DESC, productname) FILTER (listed))[1] AS price,
       CAST(sum(total) AS BIGINT) AS total_quantity, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(count(*) AS INTEGER) AS variants
FROM names GROUP BY normal_name
"""
