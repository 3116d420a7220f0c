"""Resolving "not modified" revisit records of web archives.

A crawler that gets a 304 answer stores a revisit record without a body.  Its
page is that of the latest earlier full response for the same canonical URL,
provided that the validators (entity tag or modification date) agree.  The
resolved record has the earlier headers, updated by those headers that a 304
answer may renew.

The as-of join works in two steps, so that a URL with a third of all records is
not one task's work: inside each URL's hour, and over the last response of each
earlier hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that replace the stored ones.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires",
           "last-modified", "vary", "warning")
#: Query parameters that do not change the page.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|sessionid)(=|$)"
HOUR = 3600


def canonical_url(url: Column) -> Column:
    """A URL without scheme, user, "www.", default port, fragment, tracking and last slash.

    The host is lower-cased and query parameters are sorted.  Null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)),
                            r"^([^@]*@)?(www\.)?|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(
        F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def parse_headers(block: Column) -> Column:
    """A map of lower-cased names to values; values of a repeated name are joined by a comma."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"),
                     lambda line: line.rlike(r"^[^\s:]+:"))
    fields = F.transform(lines, lambda line: F.struct(
        F.lower(F.substring_index(line, ":", 1)).alias("name"),
        F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("value")))

    def joined(fields: Column) -> Column:
        names = F.array_distinct(F.transform(fields, lambda f: f["name"]))
        return F.map_from_arrays(names, F.transform(names, lambda name: F.array_join(F.transform(
            F.filter(fields, lambda f: f["name"] == name), lambda f: f["value"]), ", ")))

    # The one-element array makes the lines parsed once, not once for every name.
    return F.transform(F.array(fields), joined)[0]


def resolve(records: DataFrame) -> DataFrame:
    """One row per revisit record, with the response that it stands for.

    ``records`` needs record_id, warc_type ('response' or 'revisit'), target_uri,
    warc_date (timestamp), status (int), headers (the HTTP header block) and
    payload_digest.  Returns record_id, target_uri, warc_date, refers_to,
    refers_to_date, outcome, headers (map) and payload_digest.

    outcome is 'resolved'; 'changed' if the latest earlier response has another
    entity tag, or no comparable tag and another modification date; or
    'missing' without an earlier response with status 200.  A revisit with another status
    than 304 was stored because its payload was the same, so its digest decides.  Only resolved
    records carry merged headers and a digest.  Of responses at the same moment
    the greatest record_id counts.  Records without URL or date stay 'missing';
    a repeated revisit row is resolved once for each repetition.
    """
    records = records.select(
        "record_id", "target_uri", "warc_date", "warc_type", "status", "payload_digest",
        parse_headers(F.col("headers")).alias("fields"),
        canonical_url(F.col("target_uri")).alias("url"),
        F.floor(F.unix_timestamp("warc_date") / HOUR).alias("hour"))
    full = F.when((F.col("warc_type") == "response") & (F.col("status") == 200), F.struct(
        F.col("warc_date").alias("at"), F.col("record_id").alias("id"),
        F.col("payload_digest").alias("digest"), F.col("fields").alias("fields")))
    known = records.where(F.col("url").isNotNull() & F.col("hour").isNotNull()
                          & F.col("warc_type").isin("response", "revisit")
                          ).withColumn("full", full)

    # Responses strictly before the record, within its hour.
    earlier = (Window.partitionBy("url", "hour").orderBy(F.unix_micros("warc_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    order = F.struct(F.col("full.at"), F.col("full.id"))
    near = known.withColumn("near", F.max_by("full", F.when(F.col("full").isNotNull(), order))
                            .over(earlier)).where("warc_type = 'revisit'")

    # The last response of every hour, carried on to the next hours that need one.
    hourly = known.groupBy("url", "hour").agg(
        F.max_by("full", F.when(F.col("full").isNotNull(), order)).alias("last"))
    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("url", "hour", F.last("last", ignorenulls=True).over(before)
                            .alias("carried")).where("carried is not null")
    found = near.join(carried, ["url", "hour"], "left").withColumn(
        "source", F.coalesce("near", "carried")).drop("near", "carried", "full")
    lost = records.where((F.col("warc_type") == "revisit")
                         & (F.col("url").isNull() | F.col("hour").isNull())).withColumn(
        "source", F.lit(None).cast(found.schema["source"].dataType))
    found = found.unionByName(lost)

    def tag(fields: Column) -> Column:
        return F.regexp_replace(fields["etag"], "^W/", "")

    old, new = F.col("source.fields"), F.col("fields")
    agree = F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"],
                       F.lit(True))
    same = F.when(F.col("status") != 304, F.col("source.digest") == F.col("payload_digest"))
    outcome = F.when(F.col("source").isNull(), "missing").when(
        F.coalesce(same, agree), "resolved").otherwise("changed")
    renewed = F.map_filter(new, lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(renewed, name)),
                          renewed)
    done = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "target_uri", "warc_date", F.col("source.id").alias("refers_to"),
        F.col("source.at").alias("refers_to_date"), "outcome",
        F.when(done, merged).alias("headers"),
        F.when(done, F.col("source.digest")).alias("payload_digest"))
