"""Screen web captures against dated URL lists, as the lists stood at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """(list, pattern, valid_from, valid_to) from dated ``entries`` (list, pattern, action, dated).

    An ``add`` holds from its date until the next entry for the same list and
    pattern, an open end being null. On one date a ``remove`` counts after an ``add``.
    Patterns are compared in lower case without a final slash. Entries without
    pattern or date, and other actions, are ignored.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), "/+$", "")
    usable = entries.select("list", pattern.alias("pattern"), "action", "dated").where(
        "pattern <> '' and dated is not null and action in ('add', 'remove')"
    )
    following = F.lead("dated").over(Window.partitionBy("list", "pattern").orderBy("dated", "action"))
    spans = usable.distinct().withColumn("valid_to", following).where("action = 'add'")
    return spans.where("valid_to is null or valid_to > dated").select(
        "list", "pattern", F.col("dated").alias("valid_from"), "valid_to"
    )


def patterns_of(url: Column) -> Column:
    """All patterns that cover ``url``: its host and every parent domain, and the
    host with each leading part of the path. Null and host-less URLs have none."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^([^/]*)", 1), r"^.*@|:\d*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.filter(F.split(F.regexp_replace(rest, r"^[^/]*", ""), "/"), lambda s: s != "")
    paths = F.when(
        F.size(steps) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/"))
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def screen(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_by``: the lists, sorted, with an entry that covered
    the URL when it was fetched; empty for none, and for a null URL or time.

    Each capture meets only the entries for its own patterns. Captures of one URL
    at one time are looked up once, and Spark can split the rows of a host that
    holds much of the table. All rows and columns stay; a column named
    ``listed_by`` is replaced.
    """
    captures = captures.drop("listed_by")
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched).alias("_at")).where("_url is not null and _at is not null")
    patterns = asked.distinct().select("_url", "_at", F.explode(patterns_of(F.col("_url"))).alias("pattern"))
    active = (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    found = patterns.join(validity(entries), "pattern").where(active)
    found = found.groupBy("_url", "_at").agg(F.array_sort(F.collect_set("list")).alias("listed_by"))
    joined = captures.join(found, (F.col(url) == F.col("_url")) & (F.col(fetched) == F.col("_at")), "left")
    return joined.drop("_url", "_at").withColumn("listed_by", F.coalesce("listed_by", F.array().cast("array<string>")))
