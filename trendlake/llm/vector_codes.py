"""Compress vectors to a few bytes by product quantization, exactly and reproducibly.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry of its position's codebook. Components are whole numbers, so sums, distances and ties
come out the same however the rows are distributed. Codebooks are improved in rounds; only
their entries, and sums per entry, ever leave the tasks.

The nearest entry is found with pivots (LAESA). A few fixed entries serve as pivots, and each
part's distances to them are computed once, before the first round. In each round, the
difference between a part's and an entry's distance to a pivot is a lower bound on the
distance between the two. Entries are measured in the order of their bounds, a chunk at a
time, and only for parts to which one of the chunk may still be nearer than the best so far.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.common import join_groups
from trendlake.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

#: Pivots of each position, and the entries that are measured before more are ruled out.
PIVOTS, CHUNK = 4, 32

#: Rows that a task compares at a time.
BLOCK = 4096


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``a`` to those of ``b`` (int64)."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far apart: each next one has the largest sum of distances to those before."""
    chosen = [0]
    total = np.zeros(len(entries))
    while len(chosen) < min(count, len(entries)):
        total += np.sqrt(_distances(entries, entries[chosen[-1:]])[:, 0])
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, ties to the lower index, and the squared distance.

    ``to_pivots`` and ``entry_pivots`` hold the distances of parts and entries to the pivots."""
    # Doubles multiply faster and are exact below 2**53.
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * largest ** 2 * parts.shape[1] < 2 ** 53 else np.int64
    x, e = parts.astype(kind), entries.astype(kind)
    x_norms, e_norms = (x * x).sum(axis=1), (e * e).sum(axis=1)
    # Distances to pivots are rounded to 32 bits, which must not rule out an entry.
    slack = np.float32(1e-6) * (to_pivots.max(initial=0) + entry_pivots.max(initial=0))
    index = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    home = to_pivots.argmin(axis=1)
    for pivot in np.unique(home):  # parts near the same pivot share an order of entries
        rows = np.flatnonzero(home == pivot)
        bounds = np.zeros((len(entries), len(rows)), np.float32)
        for own, theirs in zip(to_pivots[rows].T, entry_pivots.T):
            gap = theirs[:, None] - own
            np.maximum(bounds, np.abs(gap, out=gap), out=bounds)
        order = bounds.mean(axis=1).argsort(kind="stable")
        for chunk in (np.sort(order[i:i + CHUNK]) for i in range(0, len(order), CHUNK)):
            open_ = rows[bounds[chunk].min(axis=0) - slack <= np.sqrt(best[rows])]
            if not len(open_):
                continue
            distances = (x_norms[open_, None] - 2 * (x[open_] @ e[chunk].T) + e_norms[chunk]).astype(np.int64)
            least = distances.argmin(axis=1)
            found, distance = chunk[least], distances[np.arange(len(open_)), least]
            better = (distance < best[open_]) | ((distance == best[open_]) & (found < index[open_]))
            index[open_[better]], best[open_[better]] = found[better], distance[better]
    return index, best


class Codebooks:
    """The entries of every position (position, entry, component) and the fixed pivots."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.entry_pivots = [self.to_pivots(e, i) for i, e in enumerate(entries)]

    def to_pivots(self, parts: np.ndarray, position: int) -> np.ndarray:
        return np.sqrt(_distances(parts, self.pivots[position])).astype(np.float32)

    def assign(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (row, position) and squared distances of vectors (row, position, component)."""
        found = [nearest(vectors[:, i], to_pivots[:, i], e, self.entry_pivots[i]) for i, e in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sha256(self) -> str:
        """Digest of all components in order, written as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, vector: str, scale: int, parts: int) -> DataFrame:
    """``vectors`` with the column ``whole``, floor(scale * x) of each component, without rows
    whose vector is missing, has a missing or non-finite component or can't be cut into equal parts."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    usable = vectors.where(x.isNotNull() & (F.size(x) > 0) & (F.size(x) % parts == 0) & finite)
    return usable.withColumn("whole", F.transform(x, lambda v: F.floor(scale * v.cast("double"))))


def _blocks(batches: Iterator[pa.RecordBatch], positions: int) -> Iterator[tuple]:
    """Blocks of rows with their vectors and pivot distances as arrays by position."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            whole, near = (block.column(c).flatten().to_numpy().reshape(block.num_rows, positions, -1)
                           for c in ("whole", "to_pivots"))
            yield block, whole, near


def _sums(placed: DataFrame, books: Codebooks) -> DataFrame:
    """Rows and component sums of the parts assigned to each entry."""
    positions, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions * entries, width), np.int64)
        counts = np.zeros(positions * entries, np.int64)
        for _, whole, near in _blocks(batches, positions):
            slots = (books.assign(whole, near)[0] + np.arange(positions) * entries).ravel()
            order = np.argsort(slots, kind="stable")
            used, starts = np.unique(slots[order], return_index=True)
            sums[used] += np.add.reduceat(whole.reshape(-1, width)[order], starts)
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), *[pa.array(column) for column in sums[used].T]], names)

    names = ["slot", "n", *[f"s{i}" for i in range(width)]]
    partial = placed.mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
    return partial.groupBy("slot").agg(*[F.sum(name).alias(name) for name in names[1:]])


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Per usable vector (see ``whole_vectors``): its id, ``code`` (an entry's number for each
    part, in hex), ``error`` (squared distance to what the code stands for), ``label_error``
    (errors summed over the same label, missing labels being one) and ``codebooks_sha256``.

    Codebooks start as the parts of the vectors with the smallest ids; with fewer vectors than
    ``entries`` they are smaller. Each round assigns all parts and moves every entry that is
    used to the rounded-down mean of its parts. The vector with the smallest id sets the length;
    others of another length are left out, as are those with components so large that a
    squared distance could exceed 64 bits. Rows that share an id are coded each. Other columns
    aren't looked at.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has at most 256 entries")
    usable = whole_vectors(vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"),
                                          F.col(label).alias("label")), "vector", scale, parts).drop("vector")
    by_id = (F.col("id").asc_nulls_last(), "whole")
    first = usable.orderBy(*by_id).first()
    result = T.StructType([T.StructField("id", usable.schema["id"].dataType), T.StructField("label", usable.schema["label"].dataType),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if first is None:
        return vectors.sparkSession.createDataFrame([], result).select(
            F.col("id").alias(vec_id), "code", "error", F.col("error").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    length = len(first["whole"])
    limit = math.isqrt((2 ** 63 - 1) // length) // 2
    usable = usable.where((F.size("whole") == length) & F.forall("whole", lambda v: v.between(-limit, limit)))
    start = np.array([r["whole"] for r in usable.orderBy(*by_id).limit(entries).collect()], np.int64)
    start = start.reshape(len(start), parts, -1).swapaxes(0, 1)
    books = Codebooks(start, np.stack([choose_pivots(e) for e in start]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, parts, -1)
            near = np.stack([books.to_pivots(whole[:, i], i) for i in range(parts)], axis=1)
            rows = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), near[0].size).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "to_pivots"])

    placed_schema = T.StructType([*usable.schema.fields, T.StructField("to_pivots", T.ArrayType(T.FloatType()))])
    placed = stored(usable.mapInArrow(place, placed_schema), "placed-vectors")
    for _ in range(rounds):
        moved = books.entries.reshape(-1, length // parts).copy()
        for row in _sums(placed, books).collect():  # at most one row for each entry
            moved[row["slot"]] = [total // row["n"] for total in row[2:]]
        books = Codebooks(moved.reshape(books.entries.shape), books.pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, whole, near in _blocks(batches, parts):
            codes, errors = books.assign(whole, near)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("label"), pa.array([bytes(c).hex() for c in codes.astype(np.uint8)]),
                 pa.array(errors.sum(axis=1))], result.names)

    coded = stored(placed.mapInArrow(encode, result), "vector-codes").withColumns(
        {"known": F.isnotnull("label"), "name": F.coalesce(F.col("label").cast("string"), F.lit(""))})
    totals = stored(coded.groupBy("known", "name").agg(F.count("*").alias("n"), F.sum("error").alias("label_error")), "label-errors")
    return join_groups(coded, totals, ["known", "name"], "n", "id").select(
        F.col("id").alias(vec_id), "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
