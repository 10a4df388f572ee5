"""Secrets in texts: fixed patterns, and a character network for the rest.

Patterns find assignments of passwords and tokens, access key ids and long
hexadecimal strings. Other strings that could be secrets go through a small
convolutional network, written in numpy, that reads the characters of the
candidate and of its surroundings. It learns from labelled findings. Its
probabilities are calibrated on findings it did not learn from, and the
threshold is the highest one that still finds the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from verity.llm import textblocks
from verity.llm.memory import releasing
from verity.llm.running import uniform
from verity.session import stored

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
#: Strings that the network judges: long, of one piece, with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "learned")
SHORTEST_VALUE = 6
MASK = "[secret]"

#: Documents searched for labelled findings, at most about this many.
FIT_DOCUMENTS = 40_000
#: Distinct findings of each label that the network learns from, at most.
FIT_FINDINGS = 4_000
#: Made-up examples of either label that are added to the findings.
MADE_UP = 2_000
#: Bytes of text searched together.
PORTION_BYTES = 4_000_000
RECALL = 0.98
BEFORE, INSIDE, AFTER = 16, 32, 8
_WIDTH, _FILTERS, _SYMBOLS = 5, 24, 128

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that the fixed patterns find, in code points, ordered by start and kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX_STRING.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def windows(text: str, start: int, end: int) -> list[bytes]:
    """What the network sees of a candidate: ``INSIDE`` characters at a time with those around it, up to its end."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0")
    after = text[end : end + AFTER].ljust(AFTER, "\0")
    last = max(start, end - INSIDE)
    parts = (text[at : min(end, at + INSIDE)] for at in dict.fromkeys([*range(start, last, INSIDE), last]))
    return [(before + part.ljust(INSIDE, "\0") + after).encode("ascii", "replace") for part in parts]


def looks_random(value: str) -> bool:
    """Whether small letters, capitals and digits alternate as in generated keys."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in value if c.isalnum()]
    return sum(a != b for a, b in zip(kinds, kinds[1:])) * 4 >= len(kinds)


@dataclass
class SecretModel:
    """Character filters, their weights in the sum, and the calibrated threshold."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    offset: float = 0.0
    threshold: float = 2.0
    _steps: dict = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls) -> SecretModel:
        rng = np.random.default_rng(3)
        filters = rng.normal(0, 0.2, (_WIDTH, _SYMBOLS, _FILTERS))
        return cls(filters, np.zeros(_FILTERS), rng.normal(0, 0.2, 2 * _FILTERS + 1))

    def _forward(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = chars.shape[1] - _WIDTH + 1
        maps = self.bias + sum(self.filters[k][chars[:, k : k + size]] for k in range(_WIDTH))
        active = np.maximum(maps, 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1), np.ones((len(chars), 1))], axis=1)
        return active, pooled, pooled @ self.weights

    def probability(self, chars: np.ndarray) -> np.ndarray:
        parts = [self._forward(chars[at : at + 512])[2] for at in range(0, len(chars), 512)]
        logits = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.offset, -30, 30)))

    def learn(self, chars: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64) -> None:
        """Adam on the logistic loss, through mean and maximum pooling."""
        rng, step = np.random.default_rng(5), 0
        share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        for _ in range(epochs):
            order = rng.permutation(len(chars))
            for at in range(0, len(order), batch):
                rows, step = order[at : at + batch], step + 1
                active, pooled, logits = self._forward(chars[rows])
                error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) * share[rows] / len(rows)
                slope = error[:, None] * self.weights
                spread = np.repeat(slope[:, None, _FILTERS:-1] / active.shape[1], active.shape[1], axis=1)
                top = active.argmax(axis=1)
                spread[np.arange(len(rows))[:, None], top, np.arange(_FILTERS)] += slope[:, :_FILTERS]
                spread *= active > 0
                filters = np.zeros_like(self.filters)
                for k in range(_WIDTH):
                    np.add.at(filters[k], chars[rows, k : k + active.shape[1]], spread)
                self._adam("weights", pooled.T @ error, step)
                self._adam("bias", spread.sum(axis=(0, 1)), step)
                self._adam("filters", filters, step)
        self._steps.clear()

    def _adam(self, name: str, slope: np.ndarray, step: int, rate: float = 0.01) -> None:
        mean, square = self._steps.get(name, (0.0, 0.0))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        self._steps[name] = mean, square
        change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        setattr(self, name, getattr(self, name) - rate * change)

    def calibrate(
        self, chars: np.ndarray, labels: np.ndarray, recall: float = RECALL, weights: np.ndarray | None = None
    ) -> None:
        """Fit probabilities to findings held back, then the highest threshold with the wanted recall.

        ``weights`` says how many findings each one stands for.
        """
        weights = np.ones(len(labels)) if weights is None else weights
        logits = np.concatenate([self._forward(chars[at : at + 512])[2] for at in range(0, len(chars), 512)])
        design = np.column_stack([logits, np.ones(len(logits))])
        curve = np.array([1.0, 0.0])
        for _ in range(200):
            guess = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
            curve -= 0.05 * (design.T @ (weights * (guess - labels)) / weights.sum() + 0.001 * curve)
        self.scale, self.offset = float(max(curve[0], 1e-3)), float(curve[1])
        found = np.sort(self.probability(chars)[labels == 1])
        self.threshold = float(found[int((1 - recall) * len(found))])


def _chars(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER) & 127


def labelled_findings(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Distinct findings of a bounded sample of documents, at most ``FIT_FINDINGS`` of each label.

    Columns are ``chars`` (the network's window), ``secret`` (0 or 1) and
    ``weight``, the number of distinct findings that the row stands for. What
    the fixed patterns match is a secret. Other candidates are not, but those that
    look random have no label: they may be keys of a kind that no pattern knows.
    """
    total = docs.count()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = pattern_spans(text)
                for start, end, kind in known:
                    if kind == "assign":
                        start = end - len(ASSIGNED.match(text, start, end)[2])
                    rows += [(seen, 1) for seen in windows(text, start, end)]
                for m in CANDIDATE.finditer(text):
                    if not looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b, _ in known):
                        rows += [(seen, 0) for seen in windows(text, *m.span())]
            yield pd.DataFrame(rows, columns=["chars", "secret"])

    drawn = docs.filter(F.col("text").isNotNull() & (uniform(F.lit(61), key) < FIT_DOCUMENTS / max(total, 1)))
    found = stored(drawn.select("text").mapInPandas(releasing(find), "chars binary, secret int").distinct(), "findings")
    counts = {row["secret"]: row["count"] for row in found.groupBy("secret").count().collect()}

    def some(label: int) -> DataFrame:
        rows = found.filter(F.col("secret") == label).orderBy(F.xxhash64("chars"), "chars").limit(FIT_FINDINGS)
        return rows.withColumn("weight", F.lit(max(1.0, counts.get(label, 0) / FIT_FINDINGS)))

    return some(1).union(some(0))


def fit(findings: DataFrame) -> SecretModel:
    """Train on the bounded table of ``labelled_findings``.

    Each secret is also shown with other characters of the same kinds and in the
    surroundings of another finding, so that the network relies neither on
    known keys nor on a keyword beside them. Words from around the findings, joined as in
    addresses, and long numbers show it what is harmless. Without findings of both
    labels the model accepts nothing.
    """
    rows = findings.select("chars", "secret", "weight").toPandas()
    rows = rows.sort_values(["chars", "secret"], kind="stable")
    model = SecretModel.fresh()
    labels = rows["secret"].to_numpy(np.float64)
    if not 0 < labels.sum() < len(labels):
        return model
    rng = np.random.default_rng(9)
    chars = _chars([bytes(c) for c in rows["chars"]])
    secrets, others = chars[labels == 1], chars[labels == 0]
    moved = others[rng.integers(len(others), size=MADE_UP)]
    known = secrets[rng.integers(len(secrets), size=MADE_UP), BEFORE : BEFORE + INSIDE]
    moved[:, BEFORE : BEFORE + INSIDE] = _redrawn(known, rng)
    harmless = _harmless(chars[rng.integers(len(chars), size=(3, MADE_UP))], rng)
    weights = rows["weight"].to_numpy(np.float64)
    weights = np.concatenate([weights, np.full(2 * MADE_UP, weights.sum() / MADE_UP)])
    labels = np.concatenate([labels, np.ones(MADE_UP), np.zeros(MADE_UP)])
    chars = np.concatenate([chars, moved, harmless])
    held = np.arange(len(chars)) % 4 == 0
    model.learn(chars[~held], labels[~held])
    model.calibrate(chars[held], labels[held], weights=weights[held])
    return model


def _redrawn(chars: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Every digit, capital and small letter replaced by a random one; in half of the rows any of them by any other."""
    kinds = [np.arange(*map(ord, ends)) for ends in ("0:", "A[", "a{")]
    out, free = chars.copy(), rng.random(len(chars)) < 0.5
    known = np.isin(chars, np.concatenate(kinds))
    for kind in kinds:
        place = np.isin(chars, kind)
        out[place] = rng.choice(kind, place.sum())
    mixed = known & free[:, None]
    out[mixed] = rng.choice(np.concatenate(kinds), mixed.sum())
    return out


def _harmless(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Made-up candidates without a secret, from three findings each: their words joined by hyphens, or numbers."""
    out, words, more = rows[0].copy(), rows[1][:, :BEFORE], rows[2][:, :BEFORE]
    inside = np.concatenate([words, more], axis=1)[:, :INSIDE]
    letters = ((inside | 32) >= ord("a")) & ((inside | 32) <= ord("z"))
    inside = np.where(letters, inside, ord("-"))
    digits = rng.integers(ord("0"), ord("9") + 1, inside.shape)
    at, size = rng.integers(0, INSIDE - 1, (len(out), 1)), rng.integers(1, 9, (len(out), 1))
    number = rng.random((len(out), 1)) < 0.3
    place = np.arange(INSIDE)
    inside = np.where(number | ((place >= at) & (place < at + size)), digits, inside)
    inside[place >= rng.integers(16, INSIDE + 1, (len(out), 1))] = 0
    out[:, BEFORE : BEFORE + INSIDE] = inside
    return out


def find_spans(texts: list[str], model: SecretModel) -> list[list[Span]]:
    """All spans of every text: those of the patterns, and candidates apart from them that the model accepts."""
    found = [pattern_spans(text) for text in texts]
    places, seen = [], []
    for row, text in enumerate(texts):
        for m in CANDIDATE.finditer(text):
            if not any(a < m.end() and m.start() < b for a, b, _ in found[row]):
                parts = windows(text, *m.span())
                places += [(row, *m.span())] * len(parts)
                seen += parts
    likely = model.probability(_chars(seen)) >= model.threshold if seen else []
    for row, start, end in dict.fromkeys(place for place, is_secret in zip(places, likely) if is_secret):
        found[row].append((start, end, "learned"))
        found[row].sort(key=_order)
    return found


def scan(docs: DataFrame, model: SecretModel, key: str = "doc_id") -> DataFrame:
    """Secrets of every whole text: the key and ``spans``, an array of ``start``, ``end`` and ``kind``.

    One row per input row; a null or empty text has no spans.
    """
    kind = docs.schema[key].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            found = find_spans([text or "" for text in rows.column("text").to_pylist()], model)
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in one] for one in found]
            yield pa.RecordBatch.from_arrays([rows.column(key), pa.array(spans, _SPANS)], names=[key, "spans"])

    return docs.select(key, "text").mapInArrow(
        releasing(apply), f"`{key}` {kind}, spans array<struct<start:long,end:long,kind:string>>"
    )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that few texts are held as Python strings at a time."""
    for batch in batches:
        _, bounds = textblocks.text_bytes(batch.column("text"))
        for low, high in textblocks.blocks(bounds, PORTION_BYTES):
            yield batch.slice(low, high - low)


def mask(text: str, spans: list[Span]) -> str:
    """The text with every secret replaced by ``MASK``; overlapping spans are replaced together."""
    out, at = [], 0
    for start, end, _ in spans:
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], MASK]
        at = end
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace the secrets in ``text``; other columns, null texts and clean texts stay as they are."""
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            texts = rows.column("text").to_pylist()
            found = find_spans([text or "" for text in texts], model)
            clean = [mask(text, spans) if spans else text for text, spans in zip(texts, found)]
            place = rows.schema.get_field_index("text")
            yield rows.set_column(place, rows.schema.field(place), pa.array(clean, rows.schema.field(place).type))

    return docs.mapInArrow(releasing(apply), schema)
