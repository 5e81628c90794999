"""Score texts with a hashed maximum-entropy language model.

The next token depends on the three before it through hashed features: the last token,
the one before it, both together, and the third to last. A class-factored softmax keeps
that cheap: the most frequent tokens sit in 32 classes of 32 by frequency; the model first
predicts the class, then the token in it. One place stands for all rarer tokens. They are
dealt by hash over tail classes, whose number grows with the vocabulary; the model predicts
the tail class from the context too, in steps of 32 choices that start out from the counts.
The tokens of a tail class share its probability by their smoothed counts, so that the
probabilities of all tokens, an unseen one in each class included, add up to one.

Counts cover every training token, and the weights learn from every training position once:
each round takes its own part of the texts, tasks update a copy of the weights on theirs, and
their changes are averaged by table rows, not on one machine. Texts are scored in numpy batches;
only rare tokens are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.session import stored

CLASSES = 32
PLACES = CLASSES * CLASSES
RARE, END = 0, 1
#: Ids of context tokens: places, and as many hashed ids for tokens without one.
CONTEXTS = 2 * PLACES
CLASS_ROWS, WORD_ROWS, TAIL_ROWS = 1 << 13, 1 << 15, 1 << 15
#: Rarer tokens that a tail class holds on average, at least.
TAIL_TOKENS = 32
#: Steps to tail classes start from counts and see few examples each, so they learn slower.
TAIL_RATE = 0.1
#: Tokens whose counts are sent to every task (12 bytes each); others are joined.
FREQUENT = 1 << 18
ROUNDS = 3

_END_HASH = np.uint64(0x1D8E4E27C47D124F)
_BATCH_TOKENS = 16_384


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words (runs of anything but ASCII white space, A-Z in lower case)
    and of one end."""
    words = (text or "").encode().lower().split()
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found[-1] = _END_HASH
    return found


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """(token, n) for every distinct token, counted in each batch before anything moves."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = np.unique(np.concatenate([tokens(t) for t in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"token": found.view(np.int64), "n": n})

    parts = docs.select(F.col(text).alias("text")).mapInPandas(count, "token long, n long")
    return parts.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Sorted hashes of the frequent tokens, their counts and places (``RARE`` without one of
    their own); training tokens and distinct ones overall; the smoothed count of each tail
    class, of which there are ``CLASSES`` ** ``depth``."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    total: int
    distinct: int
    depth: int
    tail: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        whole = counts.agg(F.sum("n"), F.count("*")).first()
        # The lowest count that no more than FREQUENT tokens reach, to within a fifth.
        step = F.floor(F.log("n") * 5).alias("step")
        least, reached = None, 0
        for row in counts.groupBy(step).count().orderBy(F.desc("step")).collect():
            reached += row["count"]
            if reached > FREQUENT:
                break
            least = row["step"]
        top = counts.where(step >= least) if least is not None else counts.limit(0)
        top = top.toPandas().sort_values(["n", "token"], ascending=[False, True], ignore_index=True)
        hashes, n = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
        places = np.full(len(top), RARE, np.int16)
        own = np.flatnonzero(hashes != _END_HASH)[:PLACES - 2]
        places[own] = np.arange(2, 2 + len(own))
        places[hashes == _END_HASH] = END
        order = np.argsort(hashes)
        placed = places != RARE
        total, distinct = whole[0] or 0, whole[1]
        depth = 0
        while CLASSES ** (depth + 1) * TAIL_TOKENS <= distinct - int(placed.sum()):
            depth += 1
        # 0.1 for each token and for one unseen token in each class.
        tail = np.full(CLASSES ** depth, 0.1)
        node = F.shiftrightunsigned("token", 64 - 5 * depth) if depth else F.lit(0).cast("long")
        sums = counts.groupBy(node.alias("node")).agg((F.sum("n") + 0.1 * F.count("*")).alias("mass")).toPandas()
        tail[sums["node"].to_numpy(np.int64)] += sums["mass"].to_numpy(float)
        np.subtract.at(tail, tail_classes(hashes[placed], depth), n[placed] + 0.1)
        return cls(hashes[order], n[order], places[order], total, distinct, depth, np.maximum(tail, 0.1))

    def tail_priors(self) -> list[np.ndarray]:
        """For each step towards a tail class: log of the smoothed counts behind each choice, a
        row for each way to get there."""
        return [np.log(self.tail.reshape(CLASSES ** (step + 1), -1).sum(axis=1)).reshape(-1, CLASSES).astype(np.float32)
                for step in range(self.depth)]

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of each token; count -1 if it isn't among the frequent ones."""
        if not len(self.hashes):
            return np.where(found == _END_HASH, END, RARE), np.full(len(found), -1)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        known = self.hashes[at] == found
        return np.where(known, self.places[at], np.where(found == _END_HASH, END, RARE)), \
            np.where(known, self.counts[at], -1)


def tail_classes(found: np.ndarray, depth: int) -> np.ndarray:
    """Tail class of each token: the first bits of its hash, five for each step."""
    return (found >> np.uint64(64 - 5 * depth)).astype(np.int64) if depth else np.zeros(len(found), np.int64)


def contexts(places: np.ndarray, found: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each token: ids of the three tokens before it (0 before the start), its place and
    its tail class. ``starts`` has each token's distance from the start of its text."""
    ids = np.where(places == RARE, PLACES + (found & np.uint64(PLACES - 1)).astype(np.int64), places)
    out = np.zeros((len(places), 5), np.int32)
    for back in (1, 2, 3):
        out[back:, back - 1] = ids[:-back]
        out[starts < back, back - 1] = 0
    out[:, 3] = places
    out[:, 4] = tail_classes(found, depth)
    return out


def _steps(weights: np.ndarray, window: np.ndarray, priors: list[np.ndarray]) -> Iterator[tuple]:
    """The choices that lead to each token: its class, its place in the class and, for tokens
    that share ``RARE``, the steps to their tail class. Each comes as the table of weights, the
    tokens concerned, the rows of their features, the right choice and the scores to start from."""
    classes, words, tail = np.split(weights, [CLASS_ROWS, CLASS_ROWS + WORD_ROWS])
    one, two, three = (window[:, k].astype(np.uint32) for k in range(3))
    features = np.stack([one, two + 5003, one * np.uint32(CONTEXTS) + two + 9973, three + 14983], axis=1)
    mixed = features * np.uint32(0x9E3779B1)

    def within(mixed: np.ndarray, node: np.ndarray) -> np.ndarray:
        inner = (mixed ^ (node.astype(np.uint32) + 1)[:, None] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
        return (inner >> np.uint32(32 - 15)).astype(np.uint16)

    place, every = window[:, 3], np.arange(len(window))
    yield classes, every, (mixed >> np.uint32(32 - 13)).astype(np.uint16), place // CLASSES, None
    yield words, every, within(mixed, place // CLASSES), place % CLASSES, None
    rare = np.flatnonzero(place == RARE)
    if len(rare):
        mixed, end = mixed[rare], window[rare, 4]
        for step, prior in enumerate(priors):
            choice = end >> 5 * (len(priors) - 1 - step)
            node = choice >> 5
            yield tail, rare, within(mixed, node + CLASSES ** step), choice & (CLASSES - 1), prior[node]


def _log_softmax(weights: np.ndarray, rows: np.ndarray, prior: np.ndarray | None) -> np.ndarray:
    scores = weights.take(rows[:, 0], axis=0)
    for k in range(1, rows.shape[1]):
        scores += weights.take(rows[:, k], axis=0)
    if prior is not None:
        scores += prior
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def log_probabilities(weights: np.ndarray, window: np.ndarray, priors: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each token's place, and of its tail class if it shares
    ``RARE``, given its context."""
    total = np.zeros(len(window))
    for i in range(0, len(window), _BATCH_TOKENS):
        for table, at, rows, wanted, prior in _steps(weights, window[i:i + _BATCH_TOKENS], priors):
            total[i + at] += _log_softmax(table, rows, prior)[np.arange(len(at)), wanted]
    return total


def gradient_updates(weights: np.ndarray, window: np.ndarray, priors: list[np.ndarray], rate: float) -> None:
    """One pass of mini-batch updates over the tokens, in place."""
    for i in range(0, len(window), 2048):
        for table, at, rows, wanted, prior in _steps(weights, window[i:i + 2048], priors):
            error = -np.exp(_log_softmax(table, rows, prior))
            error[np.arange(len(at)), wanted] += 1
            flat = rows.ravel()
            order = np.argsort(flat, kind="stable")
            ordered = flat[order]
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            times = np.diff(np.append(first, len(ordered)))
            # Sums over equal rows as differences of running sums, much faster than one by one.
            step = error.take(order // rows.shape[1], axis=0).cumsum(axis=0).take(first + times - 1, axis=0)
            step[1:] -= step[:-1].copy()
            pace = rate if prior is None else rate * TAIL_RATE
            table[ordered[first]] += (pace / np.sqrt(times)).astype(np.float32)[:, None] * step


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the model: ``CLASS_ROWS`` rows for classes, then ``WORD_ROWS`` for places
    and ``TAIL_ROWS`` for tail classes."""
    texts = docs.select(F.col(text).alias("text"))
    weights = np.zeros((CLASS_ROWS + WORD_ROWS + TAIL_ROWS, CLASSES), np.float32)
    priors, slices = vocabulary.tail_priors(), 64
    slice_rows = len(weights) // slices  # a number, so that summing tasks aren't sent the weights
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    for k in range(rounds):
        now, rate = weights, 0.3 / (1 + k)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, n = now.copy(), 0
            for batch in batches:
                for i in range(0, len(batch), 500):
                    window = _windows(batch["text"].iloc[i:i + 500], vocabulary)[0]
                    gradient_updates(own, window, priors, rate)
                    n += len(window)
            if n:  # only rows that changed leave the task, in half precision
                rows = [np.flatnonzero((new != old).any(axis=1)) for new, old in zip(np.split(own, slices), np.split(now, slices))]
                yield pd.DataFrame({"slice": range(slices), "n": float(n), "rows": [r.astype(np.int32).tobytes() for r in rows],
                                    "changes": [(new[r] - old[r]).astype(np.float16).tobytes() for r, new, old in
                                                zip(rows, np.split(own, slices), np.split(now, slices))]})

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            mean, whole = np.zeros((slice_rows, CLASSES), np.float32), parts["n"].sum()
            for n, rows, changes in zip(parts["n"], parts["rows"], parts["changes"]):
                mean[np.frombuffer(rows, np.int32)] += np.float32(n / whole) * np.frombuffer(
                    changes, np.float16).reshape(-1, CLASSES)
            changed = np.flatnonzero(mean.any(axis=1)).astype(np.int32)
            return pd.DataFrame({"slice": parts["slice"].iloc[:1], "n": [whole], "rows": [changed.tobytes()],
                                 "changes": [mean[changed].astype(np.float16).tobytes()]})

        kind = "slice long, n double, rows binary, changes binary"
        # Few tasks, each with much text: every task hands on its own changes.
        own_texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).coalesce(tasks)
        # Summed in two steps, so that no task holds the changes of very many others.
        partial = own_texts.mapInPandas(learn, kind).withColumn("part", F.spark_partition_id() % math.isqrt(tasks)).groupBy(
            "slice", "part").applyInPandas(add, kind)
        weights = weights.copy()
        for row in partial.groupBy("slice").applyInPandas(add, kind).collect():
            at = row["slice"] * slice_rows + np.frombuffer(row["rows"], np.int32)
            weights[at] += np.frombuffer(row["changes"], np.float16).reshape(-1, CLASSES)
    return weights


def _windows(texts: pd.Series, vocabulary: Vocabulary):
    each = [tokens(t) for t in texts]
    lengths = np.array([len(t) for t in each])
    found = np.concatenate(each)
    starts = np.arange(len(found)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    places, counts = vocabulary.look_up(found)
    return contexts(places, found, starts, vocabulary.depth), found, places, counts, lengths


def _scores(text: Column, vocabulary: Vocabulary, weights: np.ndarray) -> Column:
    """Per text: tokens, known ones among the frequent, sums of log10(count + 0.1) over the
    frequent and over those of them that share ``RARE``, the model's log10 probability of all
    places and tail classes, less log10 of the smoothed counts of the latter, and the hashes
    of the tokens that aren't frequent."""
    priors, shared = vocabulary.tail_priors(), np.log10(vocabulary.tail)

    @F.pandas_udf("n_tokens long, n_known long, counts double, rare_counts double, places double, others array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for i in range(0, len(batch), 500):
                window, found, places, counts, lengths = _windows(batch.iloc[i:i + 500], vocabulary)
                begin = np.cumsum(lengths) - lengths
                known, rare = counts >= 0, places == RARE
                logs = np.where(known, np.log10(np.maximum(counts, 0) + 0.1), 0)
                ends = np.cumsum(~known)[begin + lengths - 1]
                columns = {"n_known": known, "counts": logs, "rare_counts": logs * rare,
                           "places": log_probabilities(weights, window, priors) / np.log(10) - shared[window[:, 4]] * rare}
                parts.append(pd.DataFrame(
                    {"n_tokens": lengths} | {k: np.add.reduceat(v, begin, dtype=float if v.dtype.kind == "f" else int)
                                             for k, v in columns.items()}
                    | {"others": pd.Series(np.split(found[~known].view(np.int64), ends[:-1]), dtype=object)}))
            yield pd.concat(parts, ignore_index=True)

    return score(text)


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with ``n_tokens``, ``n_known`` (tokens that occur
    in ``training``), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    counts alone) and ``score`` (under the model); input columns of those names are replaced.

    Missing and empty texts have one token, the end. Without training texts, every count
    is 0 and all places are equally likely.
    """
    counts = stored(count_tokens(training, text), "token-counts")
    vocabulary = Vocabulary.of(counts)
    weights = train(training, vocabulary, text)
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c != text and c.lower() not in names]
    scored = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.monotonically_increasing_id().alias("key"),
        _scores(F.col(text), vocabulary, weights).alias("s")).select("row", "key", "s.*"), "text-scores")
    others = scored.select("key", F.explode("others").alias("token")).join(counts, "token", "left")
    sums = others.groupBy("key").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("other_counts"), F.count("n").alias("other_known"))
    joined = scored.join(sums, "key", "left").fillna(0, ["other_counts", "other_known"])
    whole = float(np.log10(vocabulary.total + 0.1 * (vocabulary.distinct + 1)))
    return joined.select(
        *[F.col("row").getField(c).alias(c) for c in kept], "n_tokens",
        (F.col("n_known") + F.col("other_known")).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("counts") + F.col("other_counts") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("places") + F.col("rare_counts") + F.col("other_counts")).alias("score"))
