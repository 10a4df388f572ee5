"""Stages of the corpus pipeline on small tables with repeated and missing ids. All texts are made up."""

from collections import Counter

import pytest

import corpus_pipeline

WORDS = [f"word{n}" for n in range(400)]
COLUMNS = "doc_id long, source string, text string, note string"


def _text(start, length=40):
    return " ".join(WORDS[start : start + length])


@pytest.mark.parametrize("gap", [1, None], ids=["repeated id", "null ids"])
def test_near_duplicates_keep_every_different_text(spark, gap):
    rows = [
        (gap, "a", _text(0), "first"),
        (gap, "a", _text(100), "other text, same id"),
        (2, "b", _text(0) + " more", "near copy"),
        (3, "b", _text(200), "alone"),
        (3, "b", _text(200), "exact repeat"),
        (gap, None, "", "empty"),
        (2**60 + 1, None, None, "null"),
    ]
    docs = corpus_pipeline.stored(spark.createDataFrame(rows, COLUMNS).coalesce(1), "docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert Counter((r.text or "").removesuffix(" more") for r in found) == Counter([_text(0), _text(100), _text(200), "", ""])
    assert 2**60 + 1 in {r.doc_id for r in found}


def test_smallest_id_of_a_group_stays(spark):
    rows = [(n, "a", _text(0) + " more" * (n % 2), "") for n in (9, 4, 7)] + [(1, "a", _text(100), "")]
    docs = corpus_pipeline.stored(spark.createDataFrame(rows, COLUMNS), "docs")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 4}


@pytest.mark.parametrize("ids", [range(600), [None] * 600, [5] * 600], ids=["plain", "null", "repeated"])
def test_mix_draws_every_row_on_its_own(spark, ids):
    rows = [(i, "ab"[n % 2], f"{n} " + _text(n % 300, 9), "") for n, i in enumerate(ids)]
    docs = corpus_pipeline.stored(spark.createDataFrame(rows, COLUMNS), "docs")
    taken = corpus_pipeline.mix_sources(spark, docs, "").collect()
    words = Counter()
    for row in taken:
        words[row.source] += len(row.text.split())
    # 6,000 words in all, shared 1 to 2.
    assert abs(words["a"] - 2000) <= 20 and abs(words["b"] - 4000) <= 20
    assert max(Counter(r.text for r in taken).values()) <= 3


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and not found.count()
