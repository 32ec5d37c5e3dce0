"""Resolving "not modified" captures of a web archive to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtally.session import new_work_dir, persist_table

# Header fields that a 304 response may update on the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment and the slash that closes its path, its host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    whole = F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.regexp_replace(bare, r"^[^/?]*", ""))
    return F.regexp_replace(whole, r"^([^?]*)/(\?.*)?$", "$1$2")


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first in order stays."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(
        n, F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each 304 capture the latest earlier full response of its canonical URL.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``status``,
    ``headers`` (map) and ``payload``.  Returns one row per 304 capture:
    ``record_id``, ``url``, ``fetched_at``, ``refers_to``, ``outcome``,
    ``headers`` and ``payload``.  Outcomes: ``resolved``; ``unverified`` (the
    capture names no validator that the response has); ``changed`` (an entity
    tag or date differs) and ``missing`` (no earlier response), which get no
    payload.  A resolved capture has the response's headers, updated by its own
    permitted ones; others keep their own.  Responses of the same instant are not earlier; of two responses
    at one time the greater id counts.  A response stored twice counts once.  Captures without a URL or time are
    missing their response.

    Records are dealt by ranges of URL and time, so a very common URL spreads
    over many tasks; the last response before each range is handed on to it.
    """
    spark = records.sparkSession
    folder = new_work_dir(spark, "revisits")
    names = _lower_names(F.col("headers"))
    moment = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    captures = records.where("status = 304 OR status = 200").select(
        "record_id", "url", "fetched_at", canonical_url(F.col("url")).alias("site"), moment.alias("at"),
        (F.col("status") == 304).alias("revisit"), names.alias("headers"))
    ranges = persist_table(captures.repartitionByRange("site", "at").withColumn("range", F.spark_partition_id()),
                           f"{folder}/ranges")
    response = F.when(~F.col("revisit") & F.col("at").isNotNull() & F.col("site").isNotNull(),
                      F.struct("record_id", "headers"))
    order = F.when(response.isNotNull(), F.struct("at", "record_id"))
    earlier = (Window.partitionBy("range", "site").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    last = (ranges.groupBy("range", "site").agg(F.max_by(response, order).alias("response")))
    before = Window.partitionBy("site").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = (last.withColumn("handed", F.last("response", ignorenulls=True).over(before))
              .where("handed IS NOT NULL").select("range", "site", "handed"))
    matched = (ranges.withColumn("near", F.max_by(response, order).over(earlier)).where("revisit")
               .join(handed, ["range", "site"], "left")
               .withColumn("full", F.when(F.col("at").isNotNull(), F.coalesce("near", "handed"))))
    ours, theirs = F.col("headers"), F.col("full.headers")
    our_tag, their_tag = (F.regexp_replace(h["etag"], "^W/", "") for h in (ours, theirs))
    same = F.coalesce(our_tag == their_tag, ours["last-modified"] == theirs["last-modified"])
    outcome = (F.when(F.col("full").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved")
               .otherwise("changed"))
    update = F.map_filter(ours, lambda k, v: k.isin(*PERMITTED))
    kept = F.map_filter(theirs, lambda k, v: ~F.map_contains_key(update, k))
    resolved = matched.select("record_id", "url", "fetched_at", F.col("full.record_id").alias("refers_to"),
                              outcome.alias("outcome"),
                              F.when(outcome == "resolved", F.map_concat(kept, update)).otherwise(ours).alias("headers"))
    usable = F.when(F.col("outcome").isin("resolved", "unverified"), F.col("refers_to"))
    payloads = records.where("status = 200").select(F.col("record_id").alias("source"), "payload").dropDuplicates(["source"])
    return resolved.withColumn("source", usable).join(payloads, "source", "left").drop("source")
