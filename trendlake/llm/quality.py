"""Score documents for quality by how well dictionaries of good and bad text compress them.

Two zstandard dictionaries are trained, one on chunks of text labelled good and one on
chunks labelled bad. A text is compressed chunk by chunk with each; text that resembles
the bad examples gets smaller under the bad dictionary. The signals are the difference of
the two compressed sizes over their sum, for the whole text and for its worst chunk (a
clean page may end in junk), and how far the text shrinks at all (endless repetition
shrinks under any dictionary). A logistic fit on labelled texts that the dictionaries
haven't seen turns them into a probability. With too few labels to train a dictionary, the
chunks themselves serve as one.

The dictionaries and the fit take a bounded sample of labelled texts; scoring reads
every text whole, in Arrow batches, and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

CHUNK_BYTES = 300
DICTIONARY_BYTES = 112_640
SIGNALS = 4
#: With fewer chunks in either class, zstandard has too little to train on.
TRAINED_CHUNKS = 80


@dataclass
class QualityModel:
    """Dictionaries (None if the labels at hand can't tell good from bad) and logistic weights,
    the constant last."""

    good: bytes | None
    bad: bytes | None
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that a text is good, 0 to 1. A missing text counts as empty."""
        weights = self.weights
        if self.good is None:
            return F.lit(float(1 / (1 + np.exp(-weights[-1]))))
        found = compression_signals(self.good, self.bad)(text)
        logit = sum((F.element_at(found, i + 1) * float(w) for i, w in enumerate(weights[:-1])),
                    F.lit(float(weights[-1])))
        return 1 / (1 + F.exp(-logit))


def _chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] or [b""]


def compression_signals(good: bytes, bad: bytes) -> Callable[[Column], Column]:
    """A column function: text to its ``SIGNALS`` numbers."""

    @F.pandas_udf("array<double>")
    def signals(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=3)
            compressors.append(zstandard.ZstdCompressor(
                level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False))
        as_good, as_bad = (c.compress for c in compressors)

        def of(text: str | None) -> list[float]:
            sizes = np.array([(len(as_good(c)), len(as_bad(c)), len(c) + 1) for c in _chunks(text)], float)
            g, b, n = sizes.sum(axis=0)
            each = (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 0] + sizes[:, 1])
            return [(b - g) / (b + g), each.min(), g / n, (sizes[:, 0] / sizes[:, 2]).min()]

        for texts in batches:
            yield texts.map(of, na_action=None)

    return signals


@F.pandas_udf(ArrayType(BinaryType()))
def _sample_chunks(texts: pd.Series) -> pd.Series:
    """Up to eight chunks spread evenly over each whole text."""
    def of(text: str | None) -> list[bytes]:
        chunks = _chunks(text)
        return [chunks[i] for i in sorted({*np.linspace(0, len(chunks) - 1, 8).astype(int)})]
    return texts.map(of, na_action=None)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, lightly regularised; constant last."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.c_[(x - mean) / spread, np.ones(len(x))]
    w = np.zeros(a.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, a.T @ (y - p) - 0.1 * w)
    slope = w[:-1] / spread
    return np.append(slope, w[-1] - slope @ mean)


def _joined(chunks: list[bytes]) -> bytes:
    """Chunks spread evenly over all of them, as many as a dictionary holds."""
    chunks = sorted(chunks)
    step = max(1, -(-sum(map(len, chunks)) // DICTIONARY_BYTES))
    return b"".join(chunks[::step])


def fit_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = 6_000,
                text: str = "text", doc_id: str = "doc_id", quality: str = "quality") -> QualityModel:
    """Learn from up to ``labelled_rows`` labelled documents of each class, picked by a hash
    of their id: half make the dictionaries, half the calibration.

    Labels other than 0 and 1 and labels without a document are ignored. If either half lacks
    a class, nothing can be learnt, and the model scores every text with the share of good
    ones (one added to each count), so 0.5 without any label.
    """
    picked = None
    for value in (0, 1):
        ids = (
            labels.where((F.col(quality) == value) & F.col(doc_id).isNotNull())
            .select(F.col(doc_id).alias("_id"), F.lit(value).alias("_good"), F.xxhash64(doc_id).alias("_draw"))
            .orderBy("_draw", "_id").limit(labelled_rows)
        )
        picked = ids if picked is None else picked.unionByName(ids)
    # At most 2 * labelled_rows ids, so the documents stay where they are.
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(picked), "_id")
    for_dictionary = F.col("_draw") % 2 == 0
    chunks: dict[int, list[bytes]] = {0: [], 1: []}
    for row in texts.where(for_dictionary).select("_good", _sample_chunks("_text").alias("c")).collect():
        chunks[row["_good"]] += [bytes(c) for c in row["c"]]
    if min(map(len, chunks.values())) >= TRAINED_CHUNKS:
        bad, good = (zstandard.train_dictionary(DICTIONARY_BYTES, sorted(chunks[v])).as_bytes() for v in (0, 1))
    else:
        bad, good = (_joined(chunks[v]) for v in (0, 1))
    rows = []
    if bad and good:
        rows = texts.where(~for_dictionary).select("_good", compression_signals(good, bad)("_text").alias("x")).collect()
    if len({r["_good"] for r in rows}) < 2:
        counts = {r["_good"]: r["count"] for r in texts.groupBy("_good").count().collect()}
        odds = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
        return QualityModel(None, None, np.array([0.0] * SIGNALS + [np.log(odds)]))
    x, y = np.array([r["x"] for r in rows]).reshape(-1, SIGNALS), np.array([r["_good"] for r in rows], float)
    return QualityModel(good, bad, _logistic(x, y))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with the columns they came with; all
    of them if the labels can't tell good from bad."""
    model = fit_quality(docs, labels, text=text)
    return docs if model.good is None else docs.where(model.score(F.col(text)) >= threshold)
