"""URL filter lists as they stood when each page was fetched.

List entries are dated: a pattern is added, removed, perhaps added again. They
become intervals in which the pattern is active. An as-of join then checks every
capture against the entries active at its fetch time, so that a page is judged by
the list of its day and not by today's.

A pattern is a host (``example.com``, which covers its subdomains) or a host
with the beginning of a path in whole segments (``example.com/ads``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _normal(pattern: str | Column) -> Column:
    """Lower-case host, no scheme, user, port, query, fragment or closing slash."""
    text = F.regexp_replace(F.trim(pattern), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    text = F.regexp_replace(F.regexp_replace(text, r"[?#].*$", ""), r"/+$", "")
    host = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^[^/]*", 0), r"^.*@", ""), r"[.]?(:\d*)?$", "")
    return F.concat(F.lower(host), F.regexp_extract(text, r"/.*$", 0))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals in which patterns are active: ``pattern``, ``active_from``, ``active_until``.

    ``entries`` has ``pattern``, ``action`` (``add`` or ``remove``) and
    ``listed_at``. The end is exclusive, and null while the pattern is still
    listed. Of several entries for one instant a removal counts. Entries with a
    null or unknown value are left out, and so are repeated ones.
    """
    known = entries.filter(F.col("action").isin("add", "remove") & F.col("listed_at").isNotNull())
    moments = known.withColumn("pattern", _normal("pattern")).filter("pattern <> ''")
    moments = moments.groupBy("pattern", "listed_at").agg(F.max("action").alias("action"))
    order = Window.partitionBy("pattern").orderBy("listed_at")
    changes = moments.withColumn("_before", F.coalesce(F.lag("action").over(order), F.lit("remove")))
    changes = changes.filter("action <> _before").withColumn("active_until", F.lead("listed_at").over(order))
    return changes.filter("action = 'add'").select("pattern", F.col("listed_at").alias("active_from"), "active_until")


def patterns_of(url: str | Column) -> Column:
    """Every pattern that covers a URL: its host, the domains above it, and its path segment by segment."""
    text = _normal(url)
    host, path = F.regexp_extract(text, r"^[^/]*", 0), F.regexp_extract(text, r"/.*$", 0)
    labels, segments = F.split(host, r"\."), F.split(F.ltrim(path, F.lit("/")), "/+")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(segments, lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(segments, F.lit(1), i + 1), "/")))
    paths = F.when(path == "", F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), paths))
    every = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(every))


def listed_at_fetch(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """Judge every capture by the entries active when it was fetched.

    ``captures`` has the key, ``url`` and ``fetched_at``. Returns one row per input
    row with ``listed``, and the most specific active ``pattern`` with its
    ``active_from``. A capture without a URL or a fetch time is not listed. Both
    sides meet by pattern and month of the fetch, which also splits hosts that
    hold much of the table; only months with captures are looked at.
    """
    pages = captures.select(key, "url", "fetched_at")
    first, last = (F.lit(bound) for bound in pages.agg(F.min("fetched_at"), F.max("fetched_at")).first())
    begin, end = F.greatest("active_from", first), F.least(F.coalesce("active_until", last), last)
    active = validity_intervals(entries).filter(begin <= end)
    months = F.sequence(F.trunc(begin, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    active = active.select("pattern", "active_from", "active_until", F.explode(months).alias("month"))
    asked = pages.filter("url is not null and fetched_at is not null").distinct()
    asked = asked.withColumn("month", F.trunc("fetched_at", "month")).withColumn("pattern", F.explode(patterns_of("url")))
    now = (F.col("fetched_at") >= F.col("active_from")) & (
        F.col("active_until").isNull() | (F.col("fetched_at") < F.col("active_until"))
    )
    hits = asked.join(active, ["pattern", "month"]).filter(now)
    best = F.max(F.struct(F.length("pattern").alias("n"), "pattern", "active_from")).alias("hit")
    hits = hits.groupBy("url", "fetched_at").agg(best)
    judged = pages.join(hits, ["url", "fetched_at"], "left")
    return judged.select(
        key, "url", "fetched_at", F.col("hit").isNotNull().alias("listed"), "hit.pattern", "hit.active_from"
    )
