"""Repeated passages, conversation repair and spelling variants against brute force, on small made-up rows."""

import hashlib
import heapq
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from verity.llm import recompression, spelling, turn_repair
from verity.operators.membership import with_possible

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _random_texts(seed, count, vocabulary):
    """Texts that share passages, copies, near copies and runs of one word."""
    rng = np.random.default_rng(seed)
    passage = [f"p{n}" for n in range(90)]
    texts = []
    for _ in range(count):
        words = [f"w{n}" for n in rng.integers(0, vocabulary, rng.integers(0, 160))]
        at = int(rng.integers(0, len(words) + 1))
        kind = rng.integers(0, 5)
        if kind == 0:
            low = int(rng.integers(0, 40))
            words[at:at] = passage[low : low + int(rng.integers(45, 56))]
        elif kind == 1:
            words[at:at] = ["same"] * int(rng.integers(40, 120))
        elif kind == 2 and texts:
            words = WORDS.findall(texts[int(rng.integers(len(texts)))])
            if words and rng.integers(2):
                words[int(rng.integers(len(words)))] = "edited"
        texts.append(" \n".join(words))
    return texts


def _without_repeats(rows, window=50):
    first = {}
    for key, text in rows:
        words = WORDS.findall(text or "")
        for at in range(len(words) - window + 1) if key is not None else ():
            run = tuple(words[at : at + window])
            first[run] = min(first.get(run, key), key)
    for key, text in rows:
        words = WORDS.findall(text or "")
        kept = [True] * len(words)
        for at in range(len(words) - window + 1) if key is not None else ():
            if first[tuple(words[at : at + window])] < key:
                kept[at : at + window] = [False] * window
        yield key, len(words), " ".join(word for word, stays in zip(words, kept) if stays)


@pytest.mark.parametrize("vocabulary", [3, 400])
def test_repeats_equal_brute_force(spark, vocabulary):
    texts = _random_texts(vocabulary, 150, vocabulary)
    odd = [None, "", " \t\n", "short", "same " * 49, "same " * 50, " ".join(map(str, range(20_000)))]
    rows = [*enumerate([*texts, *odd]), (3, texts[5]), (3, texts[3]), (None, texts[1]), (None, None)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, id int, removed string")
    found = recompression.drop_repeats(docs).select("doc_id", "n_words", "kept_text").collect()
    assert Counter(map(tuple, found)) == Counter(_without_repeats(rows))


def test_repeated_ranges_are_ordered_and_apart(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (2, "a " + " ".join(map(str, range(60))) + " b " + text)], "doc_id long, text string")
    rows = recompression.repeated_stretches(docs).collect()
    assert [(r.id, [tuple(part) for part in r.removed]) for r in rows] == [(2, [(1, 61), (62, 262)])]


def test_texts_without_repeats_are_not_moved(spark, monkeypatch):
    """A join gets few texts besides those that repeat something."""
    passage = " ".join(map(str, range(60)))
    rows = [(n, passage if n < 2 else f"text {n}") for n in range(2000)]
    marked = []

    def spy(texts, wanted, *key):
        marked.append(with_possible(texts, wanted, *key))
        return marked[-1]

    monkeypatch.setattr(recompression, "with_possible", spy)
    found = recompression.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.filter("removed IS NOT NULL").collect()} == {1}
    assert found.count() == 2000 and len(marked) == 2
    assert all(one.filter("possible").count() < 200 for one in marked)


def test_no_documents_no_repeats(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert recompression.drop_repeats(docs).count() == 0


def _cheapest(turns):
    """Uniform-cost search over (turns used, grammar state), cheapest and ASCII-least first."""
    after = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        added = ("assistant", 3) if state == 2 else ("user", 2)
        steps = [(3, "I", at, added[1], (added[0], ""))]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((4, "D", at + 1, state, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                steps.append((extra + 3, "R", at + 1, added[1], (added[0], text)))
                if (role[:1], state) in after:
                    steps.append((extra, "K", at + 1, after[role[:1], state], (role, text)))
        for more, edit, place, then, turn in steps:
            heapq.heappush(heap, (cost + more, audit + edit, place, then, out + ((turn,) if turn else ())))


def _fault(role, text, earlier):
    shown = "".join(WORDS.findall(text))
    if not shown:
        return "blank"
    return "duplicate" if (role, text) in earlier else None if shown[-1] in ".!?" else "truncated"


def test_repairs_equal_a_search(spark):
    # The chat turns are made up for the test.
    rng = np.random.default_rng(4)
    roles, texts = ["system", "user", "assistant", "tool", None, ""], ["Yes.", "No!", "Why?\n", "and then", "", " ", None]
    rows = [(c, t, str(rng.choice(roles[:3])), f"Turn {t}.") for c in range(40) for t in range(0, c % 9)]
    for conversation in range(40, 240):
        for turn in range(int(rng.integers(1, 9))):
            role, text = roles[int(rng.choice(6, p=[0.1, 0.4, 0.35, 0.05, 0.05, 0.05]))], texts[int(rng.integers(7))]
            rows.append((conversation, None if rng.random() < 0.03 else turn * int(rng.integers(1, 3)), role, text))
    rows = [(*row, bool(rng.random() < 0.9)) for row in rows] + [(None, 1, "user", "Hm?", True), (999, 1, "user", "Hm?", False)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, present boolean")
    found = {r.conv_id: r.asDict() for r in turn_repair.repair_report(turns, "present").collect()}
    groups = defaultdict(list)
    for key, turn, role, text, present in rows:
        groups[key] += [(turn, " " if role is None else role, " " if text is None else text)] if present else []
    assert found.keys() == groups.keys()
    for key, group in groups.items():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(f"{r[1]}\n{r[2]}".encode()).digest()))
        numbers = {turn for turn, _, _ in group if turn is not None}
        known = [(role, text, _fault(role, text, {r[1:] for r in group[:n]})) for n, (_, role, text) in enumerate(group)]
        cost, audit, repaired = _cheapest(known)
        faults = Counter(fault for _, _, fault in known)
        assert found[key] == {
            "conv_id": key,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults[fault] for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(known, known[1:])),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        }


def test_repaired_turns_are_rows(spark):
    # A made-up chat whose first question is missing.
    rows = [(1, 0, "system", "Be kind."), (1, 2, "assistant", "Hello."), (2, 0, "user", " ")]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    repaired = turn_repair.repaired_turns(turns, turn_repair.conversation_plans(turns)).collect()
    wanted = [("1", 1, "system", "Be kind."), ("1", 2, "user", ""), ("1", 3, "assistant", "Hello.")]
    assert sorted(map(tuple, repaired)) == wanted
    assert turn_repair.repair_report(turns.limit(0)).count() == 0


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    counts = {}
    for stem in ("recieved", "abcdef", "aaaaaa", "élégance", "straßenbahn", "ababababab"):
        counts[stem] = 3000
        for _ in range(60):
            word = str(rng.choice([w for w in counts if w[:1] == stem[:1]]))
            at, letter = int(rng.integers(len(word) + 1)), "abéxr"[int(rng.integers(5))]
            word = word[:at] + letter * int(rng.integers(2)) + word[at + int(rng.integers(2)) :]
            if len(word) > 5:
                counts.setdefault(word, int(rng.choice([5, 9, 25, 45, 300])))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    near = {a: [b for b in counts if _one_edit(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 5 * counts[a] else None for a, b in best.items()}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        assert found[word] == (form[word], root, n, len(near[word]), counts.get(form[word]))


def test_words_are_runs_of_letters(spark):
    texts = ["Größe-ÉCLAIR éclair; ÉCLAIR_x shorty SHORTY", None, "", "shorty1shorty 日本shorty", "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = spelling.word_counts(docs, min_count=1).collect()
    wanted = {"Éclair": 2, "éclair": 1, "shorty": 5, "x" * 100_000: 1}
    assert dict(map(tuple, found)) == wanted
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_word_pieces_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("lantern", 9), ("lanterm", 5)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.near) for r in pairs.collect()} == {("lantern", "lanterm"), ("lanterm", "lantern")}
