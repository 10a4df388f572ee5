"""Violation episodes, items entered twice and silent feeds against brute force over small made-up rows."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from verity.operators import episodes
from verity.operators.episodes import failure_episodes
from verity.operators.item_clusters import duplicate_clusters
from verity.session import stored
from verity.streaming import silence

START = dt.datetime(2024, 1, 1)


def _episodes(rows, checks):
    items, found = {}, set()
    for row in sorted({r for r in rows if r[0]}, key=lambda r: (r[2] or dt.datetime.min, r[1])):
        items.setdefault(row[0], []).append(row)
    for item, deliveries in items.items():
        for n, fails in enumerate(checks):
            series = []
            for row in [*deliveries, None]:
                if row and fails(row):
                    series.append(row)
                elif series:
                    first, last = series[0], series[-1]
                    found.add((item, n, first[1], first[2], last[2], len(series), row and row[2]))
                    series = []
    return found


def test_episodes_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b ", "c", "", None]), n, START + dt.timedelta(hours=rng.randrange(60)), rng.choice([0, 0, 0, 1, None])) for n in range(600)]
    rows += [("a", 900, None, 0), ("long", 901, START, 0)] + rows[:50]
    df = spark.createDataFrame(rows, "itemnum string, record_id long, loaded_at timestamp_ntz, value int")
    wanted = _episodes(rows, [lambda r: r[3] == 0, lambda r: r[3] is None, lambda r: False])
    checks = [F.col("value") == 0, F.col("value").isNull(), F.lit(False)]
    for slices in (None, 1, 9, 200):
        found = [tuple(r) for r in failure_episodes(df, checks, slices=slices).collect()]
        assert len(found) == len(wanted) and set(found) == wanted
    assert failure_episodes(df.limit(0), checks).count() == 0


def test_slices_of_a_large_table_stay_small(spark, monkeypatch):
    """More rows make more slices, not larger ones."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = []
    monkeypatch.setattr(episodes, "SLICE_ROWS", 50)
    monkeypatch.setattr(episodes, "stored", lambda df, name: tables.append(stored(df, name)) or tables[-1])
    df = spark.range(50 * parts * 4).select(
        F.lit("hot").alias("itemnum"), F.col("id").alias("record_id"), F.timestamp_seconds("id").alias("loaded_at")
    )
    found = failure_episodes(df, [F.col("record_id") % 2 == 0])
    assert found.count() == 100 * parts
    assert tables[0].groupBy("_slice").count().agg(F.max("count")).first()[0] <= 150


def _clusters(items):
    words = {code: set(text.lower().split()) for code, sheet, text in items if sheet is not None and text and text.split()}
    sheets, root = {code: sheet for code, sheet, _ in items}, {code: code for code in words}

    def top(code):
        return code if root[code] == code else top(root[code])

    for a in words:
        for b in words:
            if a < b and sheets[a] == sheets[b] and len(words[a] & words[b]) * 5 >= len(words[a] | words[b]) * 4:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    groups = {}
    for code in words:
        groups.setdefault(top(code), []).append(code)
    return {(low, code, sheets[code], len(group)) for low, group in groups.items() if len(group) > 1 for code in group}


def test_duplicate_clusters_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(400)]
    items = []
    for size in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 17, 20, 26, 40, 90, 200]:
        for _ in range(3):
            text = rng.sample(vocabulary, size)
            for _ in range(6):
                part = text[rng.randrange(size // 5 + 1) :] + rng.sample(vocabulary, rng.randrange(size // 8 + 2))
                rng.shuffle(part)
                items.append((f"I{len(items):04}", rng.choice([7, 7, 7, 8]), rng.choice([" ", " ", "\n "]).join(part).title()))
    items += [("x", None, "one two"), ("y", 7, None), ("z", 7, " "), ("zz", 7, ""), ("é", 9, "Öl  öl"), ("ab", 9, "ÖL")]
    df = spark.createDataFrame(items, "itemnum string, msdsnum long, description string")
    found, wanted = [tuple(r) for r in duplicate_clusters(df).collect()], _clusters(items)
    assert len(found) == len(wanted) > 50 and set(found) == wanted
    assert duplicate_clusters(df.limit(0)).count() == 0


def _silences(rows, until, hours):
    found = set()
    for feed in {r[0] for r in rows} - {None}:
        times = sorted({r[1] for r in rows if r[0] == feed and r[1] and r[1] < until})
        for a, b in zip(times, [*times[1:], None]):
            length = ((b or until) - a).total_seconds() / 3600
            if length > hours:
                found.add((feed, a, b, length))
    return found


def test_silences_equal_brute_force_in_any_order(spark, tmp_path):
    rng = random.Random(6)
    until, source, state, sink = START + dt.timedelta(days=30), *(str(tmp_path / n) for n in ("in", "state", "out"))
    rows = [(rng.choice(["A", "a", "B", "C", None]), START + dt.timedelta(minutes=rng.randrange(45_000))) for _ in range(120)]
    rows += [("D", START), ("D", START + dt.timedelta(hours=48)), ("D", START + dt.timedelta(hours=97)), ("A", None)] + rows[:20]
    schema = spark.createDataFrame([], "storeroom string, received_at timestamp_ntz").schema
    for part in (rows[::2], rows[1::2]):  # stopped and resumed in between
        spark.createDataFrame(part, schema).write.mode("append").parquet(source)
        silence.start(spark, source, schema, state, sink, before=until).awaitTermination()
    found = [tuple(r) for r in silence.alarms(spark, sink, until).collect()]
    wanted = _silences(rows, until, 48)
    assert len(found) == len(wanted) and set(found) == wanted


def test_alarm_is_raised_without_another_row(spark, tmp_path):
    source, state, sink = (str(tmp_path / n) for n in ("in", "state", "out"))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    df = spark.createDataFrame([("A", now)], "storeroom string, received_at timestamp_ntz")
    df.write.parquet(source)
    limit = dt.timedelta(seconds=8)
    query = silence.start(spark, source, df.schema, state, sink, limit, trigger="1 second")
    try:
        for _ in range(60):
            time.sleep(1)
            if query.lastProgress and spark.read.schema(silence.SINK).parquet(sink).filter("size(silences) > 0").count():
                break
    finally:
        query.stop()
    assert [tuple(r)[:3] for r in silence.alarms(spark, sink, now + limit * 2, limit).collect()] == [("A", now, None)]
