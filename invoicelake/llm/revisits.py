"""Turning "not modified" captures of a web archive back into full responses.

An archive stores a page once and later visits only as revisit records with the
server's new headers.  Each revisit is joined to the latest full response of the
same canonical URL before it.  If their validators agree, the revisit takes over the
body, and the headers that a "not modified" answer may update.

The join works on (URL, day) groups: within a day by a running value, across days by
one row per URL and day.  A URL with a large share of all captures is thus spread
over many tasks.  So are the revisits of one response: its body goes to as many groups
as they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.url_rules import url_host, url_path
from invoicelake.operators.joins import join_small
from invoicelake.session import work_root

# Headers that a "not modified" answer replaces in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

# Revisits of one response that are joined with its body in one group.
GROUP_REVISITS = 500


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, default port, final slash, fragment and tracking parameters."""
    host = F.regexp_replace(url_host(url), r":(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: ~p.startswith("utm_") & (p != ""))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.sort_array(kept), "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"]


def validators_agree(revisit: Column, original: Column) -> Column:
    """Compare entity tags weakly, or else modification times; a revisit without either agrees."""
    tag = lambda h: F.regexp_replace(header(h, "etag"), "^W/", "")
    time = lambda h: header(h, "last-modified")
    return (
        F.when(tag(revisit).isNotNull(), F.coalesce(tag(revisit) == tag(original), F.lit(False)))
        .when(time(revisit).isNotNull(), F.coalesce(time(revisit) == time(original), F.lit(False)))
        .otherwise(F.lit(True))
    )


def merged_headers(revisit: Column, original: Column) -> Column:
    """The original's headers, with those replaced that the revisit has and may update."""
    new = F.filter(revisit, lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(original, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)


def _latest_response(captures: DataFrame) -> DataFrame:
    """``record_id, original_id`` for every revisit; ``original_id`` is null without an earlier response."""
    thin = captures.where("captured_at is not null and url is not null").select(
        "record_id", "captured_at", canonical_url(F.col("url")).alias("page"), F.to_date("captured_at").alias("day"),
        (F.col("kind") == "revisit").alias("revisit"), F.when(F.col("kind") == "response", F.col("record_id")).alias("response"),
    )
    # Responses come before revisits of the same moment.
    moment = F.struct("captured_at", "revisit", "record_id")
    today = Window.partitionBy("page", "day").orderBy("captured_at", "revisit", "record_id")
    earlier = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = thin.groupBy("page", "day").agg(F.max_by("response", F.when(F.col("response").isNotNull(), moment)).alias("last"))
    carried = days.select("page", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return (
        thin.withColumn("today", F.last("response", ignorenulls=True).over(today))
        .where("revisit")
        .join(carried, ["page", "day"])
        .select("record_id", F.coalesce("today", "carried").alias("original_id"))
    )


def _with_originals(links: DataFrame, responses: DataFrame, group: int) -> DataFrame:
    """Join revisits to the responses they name, those of one response in groups of about ``group``."""
    often = links.groupBy("original_id").agg(F.ceil(F.count("*") / group).cast("int").alias("groups")).where("groups > 1").checkpoint()
    groups = F.coalesce("groups", F.lit(1))
    spread = join_small(links, often, "original_id", "left").withColumn("group", F.pmod(F.xxhash64("record_id"), groups).cast("int"))
    copied = join_small(responses, often, "original_id", "left").withColumn("group", F.explode(F.sequence(F.lit(0), groups - 1)))
    return spread.drop("groups").join(copied.drop("groups"), ["original_id", "group"]).drop("group")


def resolve_revisits(captures: DataFrame, group: int = GROUP_REVISITS) -> DataFrame:
    """Every revisit of ``captures`` as a full response, as far as its original is there.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``kind``
    (response or revisit), ``headers`` (name and value each) and ``body``.  ``outcome``
    is ``resolved``, ``changed`` (the validators differ) or ``no_original``, which
    also covers revisits without a URL or time.  Only resolved ones have a body.
    Of two responses at the same moment, that with the larger ``record_id`` counts.
    """
    work_root(captures.sparkSession)
    revisits = captures.where("kind = 'revisit'").select(
        "record_id", "url", "captured_at", F.coalesce("headers", F.array()).alias("new_headers")
    )
    responses = captures.where("kind = 'response'").select(
        F.col("record_id").alias("original_id"), F.coalesce("headers", F.array()).alias("old_headers"), F.col("body").alias("old_body")
    )
    links = revisits.join(_latest_response(captures), "record_id", "left").checkpoint()
    new, old = F.col("new_headers"), F.col("old_headers")
    agree = F.col("outcome") == "resolved"
    found = (
        _with_originals(links.where("original_id is not null"), responses, group)
        .withColumn("outcome", F.when(validators_agree(new, old), "resolved").otherwise("changed"))
        .select("record_id", "url", "captured_at", "original_id", "outcome",
                F.when(agree, merged_headers(new, old)).otherwise(new).alias("headers"), F.when(agree, F.col("old_body")).alias("body"))
    )
    alone = links.where("original_id is null").select(
        "record_id", "url", "captured_at", "original_id", F.lit("no_original").alias("outcome"),
        new.alias("headers"), F.lit(None).cast(found.schema["body"].dataType).alias("body"),
    )
    return found.unionByName(alone)
