"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier per bit reads
the text's byte n-grams and votes for or against that bit. Decoding weighs each
bit by how well its classifier did on the language in question and picks the
codeword with the smallest loss. If the second codeword is almost as near, the
text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from verity.llm import textblocks
from verity.llm.running import uniform

UNDETERMINED = "und"
#: Documents of each language that a model is fitted on, at most about this many.
FIT_PER_LANGUAGE = 800
FEATURES = 1 << 12
NGRAM = 3
#: Beyond this many languages codewords are drawn at random, this many bits for each doubling.
EXHAUSTIVE = 6
BITS_PER_DOUBLING = 10
RIDGE = 1e-3
#: Below this distance between the two best scores a text is ambiguous.
AMBIGUOUS = 0.2


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray
    sharpness: float

    def scores(self, votes: np.ndarray) -> np.ndarray:
        """Probability-like scores per row and language, from the bits' margins."""
        loss = np.exp(-np.clip(votes[:, None, :] * self.codes[None], -3, 3))
        distance = (loss * self.trust[None]).sum(axis=2)
        near = np.exp(-self.sharpness * (distance - distance.min(axis=1, keepdims=True)))
        return near / near.sum(axis=1, keepdims=True)


def codewords(count: int) -> np.ndarray:
    """One row of +1 and -1 per language; columns differ and none is constant."""
    if count <= 1:
        return np.ones((count, 1))
    if count <= EXHAUSTIVE:
        columns = [(1, *rest) for rest in product((1, -1), repeat=count - 1) if -1 in rest]
        return np.array(columns, dtype=float).T
    rng = np.random.default_rng(7)
    width = BITS_PER_DOUBLING * int(np.ceil(np.log2(count)))
    tries = (rng.choice([-1.0, 1.0], (count, width)) for _ in range(200))
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * width * np.eye(count)))


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of the n-gram at each byte, and where each document's begin; white space counts as one space."""
    codes = data.astype(np.uint32)
    codes[textblocks.SPACES[data]] = 32
    upper = (data >= 65) & (data <= 90)
    codes[upper] += 32
    joined = np.zeros(max(len(codes) - NGRAM + 1, 0), dtype=np.uint32)
    for k in range(NGRAM):
        joined = joined * np.uint32(257) + codes[k : k + len(joined)]
    features = (joined * np.uint32(2654435761)) >> np.uint32(32 - int(np.log2(FEATURES)))
    return features, bounds - bounds[0]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Square roots of the n-gram shares of every text, as half-precision bytes."""
    for batch in batches:
        data, bounds = textblocks.text_bytes(batch.column("text"))
        out = []
        for low, high in textblocks.blocks(bounds):
            features, starts = _ngrams(data[bounds[low] : bounds[high]], bounds[low : high + 1])
            for a, b in zip(starts[:-1], starts[1:]):
                counts = np.bincount(features[a : max(b - NGRAM + 1, a)], minlength=FEATURES)
                out.append((counts / max(counts.sum(), 1)).astype(np.float16).tobytes())
        yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "profile": pa.array(out, pa.binary())})


def fit(docs: DataFrame, per_language: int = FIT_PER_LANGUAGE, key: str = "doc_id") -> LanguageModel:
    """Fit on a bounded sample of rows whose ``lang`` is not null.

    Each language gives about ``per_language`` documents, drawn by key. Without
    any labelled row the model knows no language.
    """
    rows = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(key, "lang", "text")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES, 1)), np.zeros(1), np.zeros((0, 1)), 1.0)
    share = F.create_map(*(F.lit(v) for lang in languages for v in (lang, per_language / counts[lang])))
    drawn = rows.filter(uniform(F.lit(53), key) < share[F.col("lang")])
    sample = drawn.select("lang", "text").mapInArrow(_profiles, "lang string, profile binary").toPandas()
    sample = sample.sort_values(["lang", "profile"], kind="stable")
    profiles = np.frombuffer(b"".join(sample["profile"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    place = np.array([languages.index(lang) for lang in sample["lang"]], dtype=np.int64)
    return _train(languages, profiles, place)


def _ridge(profiles: np.ndarray, wanted: np.ndarray, root: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Weights of a ridge regression, solved over the smaller of rows and features, a block of rows at a time."""
    count, width = profiles.shape
    blocks = [slice(n, n + width) for n in range(0, count, width)]

    def rows(block: slice) -> np.ndarray:
        return (profiles[block] - middle) * root[block]

    scale = max(sum(float((rows(block) ** 2).sum()) for block in blocks) / max(count, 1), 1e-9)
    target = wanted * root
    if count <= width:
        every = rows(slice(None))
        kernel = every @ every.T
        kernel[np.diag_indices(count)] += RIDGE * scale * max(count, 1)
        return every.T @ np.linalg.solve(kernel, target)
    kernel, right = np.zeros((width, width)), np.zeros((width, target.shape[1]))
    for block in blocks:
        part = rows(block)
        kernel += part.T @ part
        right += part.T @ target[block]
    kernel[np.diag_indices(width)] += RIDGE * scale * count
    return np.linalg.solve(kernel, right)


def _train(languages: list[str], profiles: np.ndarray, place: np.ndarray) -> LanguageModel:
    """Ridge regression of every bit at once, and how far each bit can be trusted per language."""
    codes = codewords(len(languages))
    middle = profiles.mean(axis=0) if len(profiles) else np.zeros(FEATURES, np.float32)
    balance = 1 / np.maximum(np.bincount(place, minlength=len(languages)), 1)[place]
    root = np.sqrt(balance / balance.mean()).astype(np.float32)[:, None] if len(place) else np.zeros((0, 1))
    wanted = codes[place]
    mean = wanted.mean(axis=0) if len(wanted) else codes.mean(axis=0)
    weights = _ridge(profiles, wanted - mean, root, middle)
    offsets = mean - middle @ weights
    votes = profiles @ weights + offsets
    right = (votes * wanted > 0).astype(float)
    trust = np.array([right[place == k].mean(axis=0) if (place == k).any() else right.mean(axis=0) for k in range(len(languages))])
    trust = trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9)
    return LanguageModel(languages, codes, weights.astype(np.float32), offsets, trust, sharpness=8.0)


def _has_letter(raw: np.ndarray) -> bool:
    folded = raw | 32
    if ((folded >= 97) & (folded <= 122)).any():
        return True
    return bool((raw >= 128).any()) and any(map(str.isalpha, raw.tobytes().decode("utf-8", "replace")))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Add ``language``, ``language_score`` (0 to 1) and ``ambiguous`` to the columns of ``keep``.

    Only ``text`` is read. A text that is null or has no letter, or any text
    if the model knows no language, is ``und`` with score 0.
    """
    added = StructType.fromDDL("language string, language_score double, ambiguous boolean")
    schema = StructType([StructField(f.name, f.dataType) for f in docs.select(*keep).schema] + added.fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = textblocks.text_bytes(batch.column("text"))
            votes = np.zeros((batch.num_rows, model.weights.shape[1]))
            letters = np.zeros(batch.num_rows, dtype=bool)
            for low, high in textblocks.blocks(bounds):
                raw = data[bounds[low] : bounds[high]]
                features, starts = _ngrams(raw, bounds[low : high + 1])
                for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist()), low):
                    letters[row] = b > a and _has_letter(raw[a : min(b, a + 64)]) or _has_letter(raw[a:b])
                    counts = np.bincount(features[a : max(b - NGRAM + 1, a)], minlength=FEATURES)
                    votes[row] = counts @ model.weights / max(b - a - NGRAM + 1, 1) + model.offsets
            known = letters & bool(model.languages)
            columns = {name: batch.column(name) for name in keep}
            best, top, unsure = np.full(batch.num_rows, UNDETERMINED, dtype=object), np.zeros(batch.num_rows), ~known
            if known.any():
                scores = model.scores(votes[known])
                ordered = np.sort(scores, axis=1)
                best[known] = np.array(model.languages, dtype=object)[scores.argmax(axis=1)]
                top[known] = ordered[:, -1]
                if scores.shape[1] > 1:
                    unsure[known] = ordered[:, -1] - ordered[:, -2] < AMBIGUOUS
            columns |= {"language": pa.array(best, pa.string()), "language_score": top, "ambiguous": unsure}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(apply, schema)
