"""Dependencies, failure patterns, code repair and day profiles against brute force over small made-up rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from verity.operators import code_repair
from verity.operators.code_repair import repair_codes
from verity.operators.patterns import failure_patterns
from verity.session import stored


def _dependencies(rows, names):
    rows, held = list(set(rows)), {}
    for size in range(3):
        for left in combinations(range(len(names)), size):
            groups = {}
            for row in rows:
                groups.setdefault(tuple(row[c] for c in left), []).append(row)
            groups = [g for g in groups.values() if len(g) > 1]
            testable = sum(map(len, groups))
            for c in set(range(len(names))) - set(left):
                odd = sum(len(g) - max(Counter(r[c] for r in g).values()) for g in groups)
                smaller = any(set(part) < set(left) for part, right in held if right == c)
                if testable and testable * 10 >= len(rows) and odd * 10 <= testable and not smaller:
                    held[left, c] = (testable, odd)
    return {(", ".join(names[i] for i in left), names[c], *n) for (left, c), n in held.items()}


def _patterns(rows, fails, own, names):
    share, found = sum(map(fails, rows)), {}
    for size in (1, 2, 3):
        for columns in combinations([c for c in range(len(names)) if c != own], size):
            for values in {tuple(r[c] for c in columns) for r in rows}:
                match = [r for r in rows if tuple(r[c] for c in columns) == values]
                failed = sum(map(fails, match))
                part = frozenset(zip(columns, values))
                if failed and failed * 100 >= share and failed * len(rows) >= 2 * share * len(match) and not any(p < part for p in found):
                    found[part] = (len(match), failed)
    text = {p: " AND ".join(f"{names[c]} IS NULL" if v is None else f"{names[c]}={v}" for c, v in sorted(p, key=lambda x: x[0])) for p in found}
    return {(text[p], *n) for p, n in found.items()}


def test_patterns_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.choice([0, 1, None]), rng.randrange(30), rng.choice(["p", "q"])) for _ in range(500)]
    names = ["kind", "flag", "batch", "side"]
    df = spark.createDataFrame(rows, "kind string, flag int, batch int, side string")
    both = (lambda r: r[0] == "a" and r[1] is None and r[3] == "p", F.expr("kind = 'a' AND flag IS NULL AND side = 'p'"), "flag")
    late = (lambda r: r[2] > 27, F.col("batch") > 27, "batch")
    lone = (lambda r: r[1] == 1 and r[3] == "q", F.expr("flag = 1 AND side = 'q'"), "other")
    never = (lambda r: False, F.lit(None).cast("boolean"), "kind")
    checks = [both, late, lone, never]
    found = failure_patterns(df, [(predicate, column) for _, predicate, column in checks], names).collect()
    for n, (fails, _, column) in enumerate(checks):
        own = names.index(column) if column in names else None
        wanted = _patterns(rows, fails, own, names)
        assert {(r.pattern, r.rows, r.failed) for r in found if r.check == n} == wanted
        assert bool(wanted) == (n != 3)
    assert failure_patterns(df.limit(0), [(late[1], "batch")], names).count() == 0
    assert failure_patterns(df, [], names).count() == 0


def _edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def _mistyped(rng, code):
    for _ in range(rng.randrange(1, 4)):
        at = rng.randrange(len(code) + 1)
        code = code[:at] + rng.choice(["", "A", "É", "𝔘", "7"]) + code[at + rng.randrange(2) :]
    return code


def test_repaired_codes_equal_brute_force(spark):
    rng = random.Random(7)
    known = ["".join(rng.choice("AB7É") for _ in range(n)) for n in [1, 2, 3, 5, 8, 8, 13, 30, 31, 32, 33, 34, 35, 36, 60, 300] * 3]
    used = [_mistyped(rng, code) for code in known * 6] + known[:9] + ["", " ", None, "z"]
    used += [f" {code.lower()} " for code in used[:40]]
    found = repair_codes(
        spark.createDataFrame([(c,) for c in used], "itemnum string"),
        spark.createDataFrame([(c,) for c in [*known, None, "", f" {known[5].lower()}"]], "itemnum string"),
    )
    counts = Counter(c.strip(" ").upper() for c in used if c)
    wanted = set()
    for code in set(counts) - set(known) - {""}:
        near = {k: _edits(code, k) for k in set(known) if abs(len(k) - len(code)) < 3}
        least = min(near.values(), default=9)
        best = [k for k, n in near.items() if n == least] if least < 3 else []
        wanted.add((code, counts[code], least if best else None, len(best), best[0] if len(best) == 1 else None))
    assert {tuple(r) for r in found.collect()} == wanted


def test_codes_near_no_mistyped_one_are_not_moved(spark):
    """Of the entries of 2,000 known codes, a join gets those that a mistyped code shares and few others."""
    known = spark.createDataFrame([(f"AB-{n * 7919:08d}",) for n in range(2000)], "known string")
    wanted = stored(code_repair._entries(spark.createDataFrame([("AB-0000791",)], "code string"), code_repair._deletions(F.col("code"))))
    entries = code_repair._entries(known, code_repair._deletions(F.col("known")))
    kept = code_repair._entries_to_meet(known, code_repair._deletions(F.col("known")), wanted)
    shared = entries.join(wanted, "trace").select("known", "trace")
    assert shared.count() > 0 and shared.exceptAll(kept).count() == 0
    assert kept.count() * 20 < entries.count()
