"""Web captures that say "not modified", resolved to the response they refer to.

A crawler that gets "not modified" stores no body. Its record refers to the latest
earlier full response of the same page. Addresses are compared in canonical form,
without scheme, "www.", fragment, tracking parameters and final slash. The two
records must agree in a validator: the entity tag if both have one, else the time
of last modification, else the digest of the body. Headers of the later record
replace earlier ones, except those that describe the stored body.

The join runs in two steps, so that one busy page needn't fit into a task: the last
full response of each page and hour is carried over to later hours, then the
records of an hour are put in order.

Records without address or time are unresolved. Of records with equal times, full
responses count as earlier, then the lower record_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that belong to the stored body and stay as they were.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """The address without the parts that don't change the page."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://(?:www\.)?", "")
    host, rest = F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    host = F.regexp_replace(host, ":(?:80|443)$", "")
    rest = F.regexp_replace(rest, r"(?<=[?&])(?:utm_[a-z]+|ref)=[^&]*(?:&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[?&/]+$", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per record with ``revisit``: the response it refers to, a verdict and the merged headers.

    ``captures`` has record_id, url, captured_at, revisit, etag, last_modified, digest and headers (a map with
    lower-case names). Verdicts: ``resolved``, ``changed`` (validators differ), ``unchecked`` (none in common) and
    ``missing`` (no earlier response); headers are merged and body_record_id given for the first only.
    """
    full = F.struct("captured_at", "record_id", "etag", "last_modified", "digest", "headers")
    rows = captures.select(
        "record_id", "captured_at", "etag", "last_modified", "digest", F.coalesce("revisit", F.lit(False)).alias("revisit"),
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
        canonical_url(F.col("url")).alias("page"), F.date_trunc("hour", "captured_at").alias("hour"),
    )
    rows = rows.withColumn("full", F.when(~F.col("revisit"), full))
    known = rows.where("page is not null and captured_at is not null")
    hours = known.groupBy("page", "hour").agg(F.max_by("full", F.when(~F.col("revisit"), F.struct("captured_at", "record_id"))).alias("last"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("page", "hour", F.last("last", ignorenulls=True).over(before).alias("carried"))
    order = Window.partitionBy("page", "hour").orderBy("captured_at", "revisit", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    within = known.withColumn("within", F.last("full", ignorenulls=True).over(order)).where("revisit")
    found = within.join(hours, ["page", "hour"]).withColumn("source", F.coalesce("within", "carried"))
    found = found.unionByName(rows.where("revisit and (page is null or captured_at is null)"), allowMissingColumns=True)

    agree = F.coalesce(*[F.col(v) == F.col(f"source.{v}") for v in ("etag", "last_modified", "digest")])
    verdict = F.when(F.col("source").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    newer = F.map_filter("headers", lambda name, _: ~F.lower(name).isin(*BODY_HEADERS))
    kept = F.map_filter("source.headers", lambda name, _: ~F.array_contains(F.map_keys(newer), name))
    resolved = F.col("verdict") == "resolved"
    return found.withColumn("verdict", verdict).select(
        "record_id", "page", "captured_at", "verdict", F.when(resolved, F.col("source.record_id")).alias("body_record_id"),
        F.when(resolved, F.map_concat(kept, newer)).alias("headers"),
    )
