"""Scores texts for toxicity by how well two compression dictionaries fit them.

One zstandard dictionary is built from the passages of up to three words that texts
labelled toxic have far more often than chance allows, another from the words of
ordinary texts.  A text is read in windows of one to three words, written with four bytes
a letter so that a match outweighs its own cost.  A window that the toxic dictionary
compresses to clearly fewer bytes than the ordinary one speaks for toxicity: for an
insult the ordinary dictionary has no match at all, for a phrase of ordinary words it
needs several.  Thresholds sort these savings into levels, and a logistic model fitted
on the same labelled texts turns the windows counted at each level into odds.  Long texts are counted in overlapping stretches, as any long
text has some such windows by chance.  The score of a text comes from the mean odds of
its stretches: one toxic part is enough if it is clear, and the more stretches there
are, the clearer it has to be.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.llm.words import text_chunks

#: Labelled texts that a model is fitted on at most.
MOST_LABELLED = 6000
THRESHOLD = 0.3
#: Words of a passage or window at most.
PASSAGE = 3
#: A passage marks toxic texts if so many of them have it, and by chance fewer than this number of passages would.
LEAST_TEXTS, BY_CHANCE = 3, 1.0
#: Share of the ordinary texts that must have a word for the ordinary dictionary.
LEAST_SHARE = 0.005
#: Savings in bytes at which a window reaches the next level.
LEVELS = (3, 5, 7, 9, 11, 13)
#: Bytes of a window that lies whole in a dictionary.
ONE_MATCH = 14
#: Words of a stretch at most.
STRETCH = 200
REMEMBERED = 400_000
WORD = re.compile(r"[^\W\d_]+")

SEARCH = {"window_log": 19, "chain_log": 18, "hash_log": 17, "search_log": 8, "min_match": 4, "target_length": 64,
          "strategy": zstandard.STRATEGY_BTULTRA2, "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
          "write_content_size": 0, "write_dict_id": 0, "write_checksum": 0}


def _letters(words: list[str]) -> bytes:
    return " ".join(["", *words, ""]).encode("utf-32-le", "surrogatepass")


@dataclass
class ToxicityModel:
    """Contents of both dictionaries, neighbours in toxic phrases, and the weights of the levels, the last one constant."""

    toxic: bytes
    ordinary: bytes
    pairs: frozenset[tuple[str, str]]
    weights: np.ndarray


class WindowLevels:
    """Levels of the windows of texts under two dictionaries."""

    count = 2 * len(LEVELS) + 1

    def __init__(self, toxic: bytes, ordinary: bytes, pairs: frozenset[tuple[str, str]]):
        self.pairs = pairs
        settings = zstandard.ZstdCompressionParameters(**SEARCH)
        self.toxic, self.ordinary = (self._compressor(d, settings) for d in (toxic, ordinary))
        self.known: dict[str, int] = {}

    @staticmethod
    def _compressor(content: bytes, settings):
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress

    def _level(self, *words: str) -> int:
        window = _letters(words)
        size = len(self.toxic(window))
        if size > ONE_MATCH and 3 * size > 2 * len(window):
            return 0
        level = bisect_right(LEVELS, len(self.ordinary(window)) - size)
        return level + len(LEVELS) * (size <= ONE_MATCH) if level else 0

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Windows at each level in each stretch, and its length, as logarithms; then the first stretch of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [WORD.findall(t.lower()) for t in texts]
        for word in set().union(*split).difference(self.known):
            self.known[word] = self._level(word)
        out = []
        for words in split:
            levels = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            if self.pairs:
                self._read_phrases(words, levels)
            halves = 1 if len(words) <= STRETCH else -(-2 * len(words) // STRETCH)
            marked = np.flatnonzero(levels)
            counts = np.zeros((halves, self.count))
            np.add.at(counts, (marked * halves // max(1, len(words)), levels[marked] - 1), 1)
            counts[:, -1] = np.diff(-(-np.arange(halves + 1) * len(words) // halves))
            out.append(counts if halves == 1 else counts[:-1] + counts[1:])
        first = np.cumsum([0, *map(len, out)])[:-1]
        out = np.concatenate([np.zeros((0, self.count)), *out])
        return np.log1p(out) / ([1] * (self.count - 1) + [8]), first.astype(np.int64)

    def _read_phrases(self, words: list[str], levels: np.ndarray) -> None:
        """Sets the levels of windows of several words, where neighbours stand side by side in a toxic phrase too."""
        paired = np.fromiter(map(self.pairs.__contains__, zip(words, words[1:])), bool, max(0, len(words) - 1))
        for at in np.flatnonzero(paired).tolist():
            for last in range(at + 2, at + PASSAGE + 1):
                window = tuple(words[at:last])
                if window not in self.known:
                    self.known[window] = self._level(*window)
                levels[at] = max(levels[at], self.known[window])
                if not paired[last - 1:last].any():
                    break


def _text_scores(features: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of texts by the mean odds of their stretches."""
    if not len(first):
        return np.zeros(0)
    odds = np.exp(np.clip(np.c_[features, np.ones(len(features))] @ weights, -40, 40))
    mean = np.add.reduceat(odds, first) / np.diff(np.r_[first, len(odds)])
    return mean / (1 + mean)


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton's method, with a constant as last feature."""
    inputs = np.c_[features, np.ones(len(features))]
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        p = _sigmoid(inputs @ weights)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, inputs.T @ (p - labels) + penalty * weights)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _passages(text: str, length: int) -> set[tuple[str, ...]]:
    words = WORD.findall(text.lower())
    return set(zip(*(words[k:] for k in range(length))))


def toxic_passages(texts: list[str], labels: list[int]) -> list[tuple[str, ...]]:
    """Passages that toxic texts have more often than the ordinary ones let expect, the rarest first.

    The bound on the chance of such an excess takes into account how many passages are
    tried.  A passage around a shorter one that marks as well is left out.
    """
    tried: dict[tuple[str, ...], int] = {(): 0}
    ordinary: Counter[tuple[str, ...]] = Counter()
    for n in range(1, PASSAGE + 1):
        # A passage is as rare as its rarest part, so most need not be counted.
        toxic = Counter(p for text, label in zip(texts, labels) if label for p in _passages(text, n) if p[1:] in tried and p[:-1] in tried)
        tried |= {p: k for p, k in toxic.items() if k >= LEAST_TEXTS}
        ordinary.update(p for text, label in zip(texts, labels) if not label for p in _passages(text, n) if p in tried)
    del tried[()]
    share = max(1, labels.count(1)) / max(1, labels.count(0))
    marks: set[tuple[str, ...]] = set()
    for p in sorted(tried, key=len):
        k, expected = tried[p], share * (ordinary[p] + 1)
        excess = k * np.log(k / expected) - k + expected if k > expected else 0.0
        inner = {p[a:b] for a in range(len(p)) for b in range(a + 1, len(p) + 1)}
        if excess > np.log(len(tried) / BY_CHANCE) and marks.isdisjoint(inner):
            marks.add(p)
    return sorted(marks, key=lambda p: (tried[p], p))


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Builds both dictionaries and the weights from labelled texts; without any, every score is near zero."""
    marks = toxic_passages(texts, labels)
    single = {p[0] for p in marks if len(p) == 1}
    seen = Counter(w for text, label in zip(texts, labels) if not label for w in set(WORD.findall(text.lower())) - single)
    common = sorted((k, w) for w, k in seen.items() if k >= LEAST_SHARE * labels.count(0))
    toxic, ordinary = b"".join(map(_letters, marks)), _letters([w for _, w in common])
    pairs = frozenset(pair for p in marks for pair in zip(p, p[1:]))
    if not marks:
        return ToxicityModel(toxic, ordinary, pairs, np.r_[np.zeros(WindowLevels.count), -10.0])
    features, first = WindowLevels(toxic, ordinary, pairs).features(texts)
    # Every stretch of an ordinary text is ordinary; of a toxic one, that with the most marked windows is toxic.
    marked, ends = features[:, :-1].sum(axis=1), np.r_[first[1:], len(features)]
    rows = [np.arange(a, b) if not label else [a + np.argmax(marked[a:b])] for a, b, label in zip(first, ends, labels)]
    return ToxicityModel(toxic, ordinary, pairs, _logistic(features[np.concatenate(rows)], np.repeat(np.array(labels, float), list(map(len, rows)))))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    most: int = MOST_LABELLED) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``most`` labelled rows, chosen by a hash of the id."""
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("__id"), "toxic")
              .orderBy(F.xxhash64("__id"), "toxic").limit(most))
    rows = (docs.select(doc_id, text).join(F.broadcast(chosen), F.col(doc_id) == F.col("__id"))
            .select("__id", text, "toxic").collect())
    rows = sorted(rows, key=lambda r: (r[0], r[2], r[1] or ""))[:most]
    return [r[1] or "" for r in rows], [r[2] for r in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], *, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) for the whole of each text to the columns ``keep``.

    A null text counts as empty and scores as one without any sign of toxicity.
    Repeated rows stay, each with the same score.  A column in ``keep`` named
    ``score`` is replaced; no other name clashes.
    """
    keep = [c for c in keep if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = WindowLevels(shared.value.toxic, shared.value.ordinary, shared.value.pairs)
        for batch in batches:
            column, scores = batch.column(len(keep)), [np.zeros(0)]
            for first, end, _, _ in text_chunks(column):
                features = levels.features([t or "" for t in column.slice(first, end - first).to_pylist()])
                scores.append(_text_scores(*features, shared.value.weights))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(np.concatenate(scores))],
                                             names=[*batch.schema.names[:len(keep)], "score"])

    source = docs.select(*keep, F.col(text).alias("__text"))
    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], T.StructField("score", T.DoubleType(), False)]))


def held_out(doc_id: str = "doc_id"):
    """Rows whose labels no model may see: crc32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Fits a model on the labels that may be seen and scores every row of ``docs``."""
    model = fit_toxicity(*labelled_sample(docs, labels.where(~held_out())))
    return (score_toxicity(docs, model, keep)
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
