"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are words. A word's log-odds of standing in a toxic document come from
labelled counts under Dirichlet priors: the prior of a word is the rate of its
longest stem, whose prior is the rate of the next shorter stem, down to the rate
of all words, so a rare inflection inherits what is known of its stem. A linear
scan finds every maximal segment of each text. How high segments score by
chance follows an extreme-value law, and how much all segments of a text score
together follows a compound Poisson law. Both turn scores into evidence that
texts of any length share: the first of a strong passage, the second of weak
ones all over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verity.llm import textblocks
from verity.llm.memory import releasing
from verity.llm.running import uniform
from verity.session import stored

#: Labelled documents that a model is fitted on, at most about this many.
FIT_DOCUMENTS = 20_000
#: Bytes of a word's stems, shortest first; the whole word comes last.
STEMS = (4, 5, 6)
PRIOR_COUNT = 8.0
#: Uses of a word that one document adds to the counts at most, so that none decides alone.
MOST_USES = 16
#: Log-odds that a word loses, so that ordinary text scores below zero.
DRIFT = 0.7
#: A word is listed if its log-odds lie above this; others count as ordinary.
LISTED = 1.0
#: No word counts for more than this.
MOST_ODDS = 7.0
#: A segment is significant if clean text of the same length holds fewer such segments than this.
CHANCE = 0.02


@dataclass
class ToxicityModel:
    """Sorted hashes of listed units per stem length, their log-odds, and the score laws."""

    keys: list[np.ndarray]
    odds: list[np.ndarray]
    scale: float = 1.0
    level: float = 0.0
    #: Segments per word of clean text, and their mean score.
    rate: float = 0.0
    mean: float = 1.0
    slopes: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))
    offset: float = 0.0

    def word_scores(self, words: textblocks.Words) -> np.ndarray:
        """Log-odds per word, of the longest unit listed for it."""
        scores = np.full(len(words.starts), -DRIFT)
        for width, keys, odds in zip([*STEMS, None], self.keys, self.odds):
            if len(keys):
                found = words.hashes(width)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = keys[at] == found
                scores[hit] = odds[at[hit]] - DRIFT
        return scores

    def evidence(self, scores: list[float], length: int) -> tuple[float, float]:
        """How far the segments of a text lie above chance: one by one, and all together.

        The first number sums how far each segment lies above the best chance
        segment of such a text. The second takes the sum of all scores: by
        chance it is reached with a probability of at most exp(-evidence).
        """
        chance = self.level + np.log(max(length, 1)) - np.log(CHANCE)
        alone = sum(max(0.0, self.scale * s - chance) for s in scores)
        above = np.sqrt(sum(scores) / self.mean) - np.sqrt(self.rate * length)
        return float(alone), float(max(0.0, above) ** 2)

    def significant(self, scores: list[float], length: int) -> list[bool]:
        """Which segments stand out from chance; if none does, all of a text that is toxic by their sum."""
        alone = [self.evidence([s], length)[0] > 0 for s in scores]
        together = not any(alone) and self.probability(np.array(self.evidence(scores, length))) >= 0.5
        return [together or one for one in alone]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Probability of being toxic per row of ``evidence``."""
        return 1 / (1 + np.exp(-np.clip(np.log1p(evidence) @ self.slopes + self.offset, -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment as (start, end, score), in order.

    Linear time: each positive run is joined to earlier segments only while
    the join scores higher than both parts.
    """
    rising = np.flatnonzero(scores > 0)
    if not len(rising):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    breaks = np.flatnonzero(np.diff(rising) > 1)
    starts = rising[np.concatenate([[0], breaks + 1])].tolist()
    ends = (rising[np.concatenate([breaks, [len(rising) - 1]])] + 1).tolist()
    found: list[tuple[int, int, float, float, int]] = []
    for start, end in zip(starts, ends):
        low, high = float(total[start]), float(total[end])
        at = len(found) - 1
        while True:
            # The last earlier segment that begins lower; links skip those known to begin higher.
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, end, low, high, at))
                break
            start, low, _ = found[at][0], found[at][2], found[at][3]
            del found[at:]
            at = len(found) - 1
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _scored(batch: pa.RecordBatch, model: ToxicityModel) -> Iterator[tuple[int, int, list, textblocks.Words, int]]:
    """(row, words, segments, the block's words, the row's first word) for every row of a batch."""
    data, bounds = textblocks.text_bytes(batch.column("text"))
    for low, high in textblocks.blocks(bounds):
        words = textblocks.split_words(data[bounds[low] : bounds[high]], bounds[low : high + 1])
        scores = model.word_scores(words)
        counts = np.diff(words.first)
        toxic = np.concatenate([[0], np.cumsum(scores > 0)])[words.first]
        for row in range(high - low):
            segments = []
            if toxic[row + 1] > toxic[row]:
                segments = maximal_segments(scores[words.first[row] : words.first[row + 1]])
            yield low + row, int(counts[row]), segments, words, int(words.first[row])


def labelled_sample(docs: DataFrame, labels: DataFrame, bound: int = FIT_DOCUMENTS, key: str = "doc_id") -> DataFrame:
    """Texts with their ``toxic`` label, from about ``bound`` labelled documents drawn by key."""
    labels = labels.filter("toxic in (0, 1)").select(key, F.col("toxic").cast("int").alias("toxic"))
    total = labels.count()
    drawn = labels.filter(uniform(F.lit(41), key) < bound / max(total, 1))
    return docs.select(key, "text").join(F.broadcast(drawn), key)


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per unit: its hash and stem level, its uses in toxic and in all documents, and the toxic documents with it.

    One document counts for at most ``MOST_USES`` uses of a unit.
    """
    for batch in batches:
        data, bounds = textblocks.text_bytes(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for low, high in textblocks.blocks(bounds):
            words = textblocks.split_words(data[bounds[low] : bounds[high]], bounds[low : high + 1])
            owner = np.repeat(np.arange(high - low), np.diff(words.first))
            parents = np.zeros(len(owner), dtype=np.uint64)
            for level, width in enumerate([*STEMS, None]):
                found = words.hashes(width)
                pairs = pd.DataFrame({"unit": found, "parent": parents, "doc": owner}).groupby(["unit", "doc"])["parent"]
                pairs = pairs.agg(["first", "size"]).reset_index()
                pairs["uses"] = pairs["size"].clip(upper=MOST_USES)
                pairs["docs"] = toxic[low:high][pairs["doc"]]
                pairs["toxic"] = pairs["uses"] * pairs["docs"]
                sums = pairs.groupby("unit").agg({"first": "first", "toxic": "sum", "uses": "sum", "docs": "sum"})
                yield pa.RecordBatch.from_pydict(
                    {
                        "level": np.full(len(sums), level, dtype=np.int32),
                        "unit": sums.index.to_numpy(np.uint64).view(np.int64),
                        "parent": sums["first"].to_numpy(np.uint64).view(np.int64),
                        "toxic": sums["toxic"].to_numpy(np.int64),
                        "uses": sums["uses"].to_numpy(np.int64),
                        "toxic_docs": sums["docs"].to_numpy(np.int64),
                    }
                )
                parents = found


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded table of ``text`` and ``toxic`` (0 or 1).

    Without a toxic or a clean document the model gives every text the share
    of toxic ones.
    """
    classes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    share = (classes.get(1, 0) + 0.5) / (sum(classes.values()) + 1)
    empty = ToxicityModel([np.zeros(0, np.uint64)] * 4, [np.zeros(0)] * 4, offset=float(np.log(share / (1 - share))))
    if min(classes.get(0, 0), classes.get(1, 0)) == 0:
        return empty
    counts = sample.select("text", "toxic").mapInArrow(
        releasing(_unit_counts), "level int, unit long, parent long, toxic long, uses long, toxic_docs long"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "uses", "toxic_docs")]
    counts = stored(counts.groupBy("level", "unit").agg(F.first("parent").alias("parent"), *sums), "units")
    toxic, uses = counts.filter("level = 0").agg(F.sum("toxic"), F.sum("uses")).first()
    share = ((toxic or 0) + 0.5) / ((uses or 0) + 1)
    # Only units found in two toxic documents, with odds that far above those of all words, can be listed.
    odds = float(np.exp(LISTED)) * share / (1 - share)
    above = F.col("toxic") > (F.col("uses") - F.col("toxic")) * odds
    units = counts.filter((F.col("toxic_docs") >= 2) & above).toPandas()
    model = _log_odds(units, share)
    return _calibrate(model, sample)


def _log_odds(units: pd.DataFrame, share: float) -> ToxicityModel:
    keys, odds = [], []
    rates: dict[int, float] = {}
    base = np.log(share / (1 - share))
    for level in range(len(STEMS) + 1):
        rows = units[units["level"] == level]
        prior = np.array([rates.get(parent, share) for parent in rows["parent"]])
        rate = (rows["toxic"] + PRIOR_COUNT * prior) / (rows["uses"] + PRIOR_COUNT)
        rates = dict(zip(rows["unit"], rate))
        score = (np.log(rate / (1 - rate)) - base).to_numpy(np.float64)
        unit = rows["unit"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(unit)
        order = order[score[order] > LISTED]
        keys.append(unit[order])
        odds.append(np.minimum(score[order], MOST_ODDS))
    return ToxicityModel(keys, odds)


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the laws of chance to clean texts and the probability to all."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, [s for _, _, s in found]) for _, n, found, _, _ in _scored(batch, model)]
            yield pa.RecordBatch.from_pydict(
                {
                    "words": pa.array([n for n, _ in rows], pa.int64()),
                    "scores": pa.array([s for _, s in rows], pa.list_(pa.float64())),
                    "toxic": batch.column("toxic"),
                }
            )

    rows = sample.select("text", "toxic").mapInArrow(releasing(best), "words long, scores array<double>, toxic int").toPandas()
    tops = np.array([max(s, default=0.0) for s in rows["scores"]])
    clean = (rows["toxic"] == 0).to_numpy()
    chance = tops[clean & (tops > 0)]
    # Excesses of chance segments over zero decay exponentially; their rate is the law's scale.
    model.scale = float(1 / max(np.mean(chance), 0.5)) if len(chance) > 20 else 1.0
    per_word = max(len(chance), 1) / max(float(rows["words"][clean].sum()), 1.0)
    model.level = float(np.log(per_word))
    every = np.concatenate([np.zeros(0), *rows["scores"][clean]])
    model.mean = float(np.mean(every)) if len(every) > 20 else 1.0
    model.rate = max(len(every), 1) / max(float(rows["words"][clean].sum()), 1.0)
    evidence = np.array([model.evidence(list(s), n) for s, n in zip(rows["scores"], rows["words"])])
    x, y = np.log1p(evidence), rows["toxic"].to_numpy(np.float64)
    slopes, offset = _logistic(x, y)
    if slopes.min() < 0:
        # More evidence never makes a text less toxic: only the kind that tells toxic texts counts.
        slopes, offset = _logistic(x * (slopes > 0), y)
    model.slopes, model.offset = slopes, offset
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of a logistic curve by damped Newton steps, with a small ridge."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], passages: bool = False) -> DataFrame:
    """Score every whole text; returns the columns of ``keep`` and ``toxic_score`` (0 to 1).

    With ``passages``, ``toxic_passages`` lists the significant segments as
    structs of ``start`` and ``end`` (UTF-8 bytes) and ``score``. Null and empty
    texts have no passages and score lowest.
    """
    schema = docs.select(*keep).schema.add("toxic_score", "double")
    if passages:
        schema = schema.add(StructType.fromDDL("toxic_passages array<struct<start:long,end:long,score:double>>")[0])
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = np.zeros((batch.num_rows, 2))
            found = []
            for row, length, segments, words, first in _scored(batch, model):
                scores = [s for _, _, s in segments]
                evidence[row] = model.evidence(scores, length)
                if passages:
                    origin = words.bounds[np.searchsorted(words.first, first, side="right") - 1]
                    found.append(
                        [
                            {
                                "start": int(words.starts[first + a] - origin),
                                "end": int(words.ends[first + b - 1] - origin),
                                "score": s,
                            }
                            for (a, b, s), kept in zip(segments, model.significant(scores, length))
                            if kept
                        ]
                    )
            columns = {name: batch.column(name) for name in keep}
            columns["toxic_score"] = pa.array(model.probability(evidence))
            if passages:
                columns["toxic_passages"] = pa.array(found, spans)
            yield pa.RecordBatch.from_pydict(columns)

    names = list(dict.fromkeys([*keep, "text"]))
    return docs.select(*names).mapInArrow(releasing(apply), schema)
