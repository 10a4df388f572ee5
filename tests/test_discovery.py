"""References between tables, volume levels and the nightly report against independent calculations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from verity.operators.level_shifts import cut_points, spreads_from
from verity.operators.references import reference_candidates


def _brute_force(tables):
    """Every ordered pair of columns of one kind, value by value."""
    columns = {}
    for table, df in tables.items():
        for name, kind in df.dtypes:
            if kind in ("string", "int", "bigint", "smallint"):
                values = [r[0] for r in df.select(f"`{name}`").collect() if r[0] is not None]
                columns[table, name.lower()] = (kind == "string", values)
    found = set()
    for a, (text_a, mine) in columns.items():
        for b, (text_b, theirs) in columns.items():
            if a[0] == b[0] or text_a != text_b or not mine or not theirs:
                continue
            known, shared = set(theirs), set(mine) & set(theirs)
            orphans = sum(v not in known for v in mine)
            if 10 * (len(mine) - orphans) >= 9 * len(mine) and 2 * len(shared) >= len(known):
                found.add((*a, *b, len(mine), orphans, len(shared) / len(known), len(known) == len(theirs)))
    return found


def test_references_equal_brute_force(spark):
    tables = {
        "orders": spark.createDataFrame(
            [(n, n % 7, f"C{n % 5}", " " if n % 2 else "", None) for n in range(20)] + [(99, 70, "x" * 100, None, None)],
            "id bigint, item int, customer string, `no.te` string, nothing int",
        ),
        "Items": spark.createDataFrame([(n, "x" * 100 if n else "") for n in range(8)], "Number smallint, name string"),
        "customers": spark.createDataFrame([(f"C{n}", "") for n in range(10)] + [("c1", " ")], "code string, gap string"),
        "empty": spark.createDataFrame([], "id int"),
    }
    wanted = _brute_force({name.lower(): df for name, df in tables.items()})
    assert wanted and {tuple(r) for r in reference_candidates(tables).collect()} == wanted


def test_references_between_many_columns(spark):
    wide = spark.range(12).select(*[(F.col("id") % (n % 9 + 3)).alias(f"c{n}") for n in range(70)])
    tables = {"wide": wide, "few": spark.createDataFrame([(n, n % 4) for n in range(10)], "a int, b smallint")}
    wanted = _brute_force(tables)
    assert any("c69" in row for row in wanted)
    assert {tuple(r) for r in reference_candidates(tables).collect()} == wanted


def test_references_pair_the_columns_once(spark):
    tables = {name: spark.createDataFrame([(1, "a")], f"{name}_id int, {name}_name string") for name in ("one", "two")}
    plan = reference_candidates(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode(") == 1


def _cost(values, starts):
    ends = [*starts[1:], len(values)]
    return sum(np.abs(values[a:b] - np.median(values[a:b])).sum() + 1 for a, b in zip(starts, ends))


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.normal(0, 2, 3), [9, 8, 9]) + rng.normal(0, 0.2, 26)
    assert np.allclose(spreads_from(values), [np.abs(values[:n] - np.median(values[:n] if n else [0])).sum() for n in range(27)])
    options = [(0, *cuts) for k in range(3) for cuts in combinations(range(7, 20), k)]
    options = [cuts for cuts in options if all(b - a >= 7 for a, b in zip(cuts, [*cuts[1:], 26]))]
    assert np.isclose(_cost(values, cut_points(values)), min(_cost(values, cuts) for cuts in options))
