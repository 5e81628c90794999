"""Find benchmark items and parts of them in documents, with up to 8% of their characters edited.

By the q-gram lemma, an item of m characters that occurs with at most k edits shares at
least m - q + 1 - k*q of its q-grams with the passage, on diagonals (place in the document
less place in the item) at most k apart. Shared q-grams are counted in overlapping bands
of diagonals; a band that reaches the bound is verified by an alignment within the band.

A document may quote only part of an item. Long items are therefore also looked for in
overlapping pieces of fixed length, and adjacent pieces that are found make up one passage.
Any quote of at least ``PIECE + STEP - 1`` characters holds a whole piece.

Benchmark items are indexed in blocks of bounded size, and each block is sent to the
documents, which are read whole and stay where they are. Case and the amount of white
space make no difference.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from trendlake.llm.common import free_name

Q = 10
EDIT_SHARE = 0.08
#: Length of the pieces of longer items, and how far apart they begin.
PIECE, STEP = 100, 50
#: Characters of benchmark text in one block; its index takes about 25 bytes for each.
BLOCK_CHARS = 2_000_000

#: Pairs of equal q-grams that are counted at once; a repetitive text has very many.
COUNTED_PAIRS = 1_000_000

_FILTER_BITS = 22
_STEP = np.uint32(0x9E3779B1)
_folded: np.ndarray | None = None


def _fold_table() -> np.ndarray:
    """Per code point of the basic plane: its lower case, and a space for white space."""
    global _folded
    if _folded is None:
        _folded = np.array([32 if chr(c).isspace() else ord(chr(c).lower()[0]) for c in range(0x10000)], np.uint32)
    return _folded


def normalized(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's code points in lower case with runs of white space as one space, and the
    place of each in the text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    table = _fold_table()
    if len(codes) and codes.max() < 0x10000:
        codes = table[codes]
    else:
        codes = np.where(codes < 0x10000, table[np.minimum(codes, 0xFFFF)], codes)
    space = codes == 32
    keep = np.flatnonzero(~(space & np.append(True, space[:-1]))) if len(codes) else np.zeros(0, int)
    if len(keep) and space[keep[-1]]:
        keep = keep[:-1]
    return codes[keep], keep


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """32-bit hash of the ``Q`` characters from each place on, built by doubling: of two, four,
    eight, and so on."""
    n = len(codes) - Q + 1
    if n < 1:
        return np.zeros(0, np.uint32)
    total, length, part, size = None, 0, codes, 1
    while size <= Q:
        if Q & size:
            total = part[:n] if total is None else total * _power(size) + part[length:length + n]
            length += size
        if 2 * size <= Q:
            part = part[:-size] * _power(size) + part[size:]
        size *= 2
    return total * _STEP


def _power(n: int) -> np.uint32:
    return np.uint32(pow(int(_STEP), n, 1 << 32))


class ItemIndex:
    """The q-grams of a block of items (id, text). Items of under ``Q`` characters have none
    and are found nowhere; short items get a smaller budget, so that the lemma still holds.

    Parts are numbered: first each item as a whole, then the pieces of all longer ones."""

    def __init__(self, items: list[tuple]):
        self.ids = [i for i, _ in items]
        self.codes = [normalized(t)[0] for _, t in items]
        whole = np.array([len(c) for c in self.codes] or [0])
        self.pieces = np.where(whole > PIECE, (whole - PIECE) // STEP + 1, 0)
        before = np.cumsum(self.pieces) - self.pieces
        self.first_piece = len(whole) + before
        self.owner = np.append(np.arange(len(whole)), np.repeat(np.arange(len(whole)), self.pieces))
        self.offset = np.append(np.zeros(len(whole), int),
                                STEP * (np.arange(self.pieces.sum()) - np.repeat(before, self.pieces)))
        lengths = np.append(whole, np.full(self.pieces.sum(), PIECE))
        self.budget = np.maximum(np.minimum((lengths * EDIT_SHARE).astype(int), (lengths - Q) // Q), 0)
        self.needed = np.maximum(lengths - Q + 1 - self.budget * Q, 1)
        grams = [_gram_hashes(c) for c in self.codes]
        hashes = np.concatenate([np.zeros(0, np.uint32), *grams])
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order].astype(np.int32)
        self.place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])[order].astype(np.int32)
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(order)))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint32(32 - _FILTER_BITS)] = True

    def find(self, text: str | None) -> list[tuple]:
        """(item id, start, end, edits) of each passage that holds an item or part of it, in the
        text's code points, by start; passages of one item don't overlap."""
        codes, places = normalized(text)
        hashes = _gram_hashes(codes)
        at = np.flatnonzero(self.filter[hashes >> np.uint32(32 - _FILTER_BITS)])
        if not len(at) or not len(self.hashes):
            return []
        found = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        hit = self.hashes[found] == hashes[at]
        at, found = at[hit], found[hit]
        # Pairs are counted a part of the text at a time, then the parts' counts are added up.
        part_of = np.cumsum(self.count[found]) // COUNTED_PAIRS
        cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1), len(at)]
        counted = [self._count_bands(at[a:b], found[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
        if not counted:
            return []
        keys, counts = counted[0]
        if len(counted) > 1:
            keys, same = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
            counts = np.bincount(same, np.concatenate([c for _, c in counted]))
        keys = keys[counts >= self.needed[keys >> 32]]
        return self._passages([(int(k >> 32), int(k & 0xFFFFFFFF) - (1 << 31)) for k in keys], codes, places)

    def _count_bands(self, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals (part number in the upper half, band in the lower) with the number
        of q-grams they share; ``found`` has the index entry of the q-gram at each place."""
        times = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, place = self.item[entry], self.place[entry]
        diagonal = np.repeat(at, times) - place
        parts, diagonals = [item], [diagonal]
        for back in range(PIECE // STEP):
            piece = place // STEP - back
            inside = (piece >= 0) & (piece < self.pieces[item]) & (place + Q <= piece * STEP + PIECE)
            parts.append((self.first_piece[item] + piece)[inside])
            diagonals.append((diagonal + piece * STEP)[inside])
        part = np.concatenate(parts)
        band = np.concatenate(diagonals) // (self.budget[part] + 1)
        # A band spans two widths, so that diagonals up to one width apart share one.
        key = (np.concatenate([part, part]).astype(np.int64) << 32) + np.concatenate([band, band - 1]) + (1 << 31)
        return np.unique(key, return_counts=True)

    def _passages(self, regions: list[tuple[int, int]], codes: np.ndarray, places: np.ndarray) -> list[tuple]:
        """The passages in the regions (part, band), which come in order."""
        chosen: dict[int, list[tuple[int, int, int]]] = {}
        passages, unedited = [], (-1, 0)
        for i, b in regions:
            # Whatever begins inside an unedited passage of the item overlaps it.
            if i >= len(self.codes) or (i == unedited[0] and (b + 2) * (int(self.budget[i]) + 1) <= unedited[1]):
                continue
            if p := self._align(i, b, codes):
                passages.append((p[0], i, *p[1:]))
                if p[0] == 0 and (i != unedited[0] or p[1] >= unedited[1]):
                    unedited = (i, p[2])
        for edits, i, start, end in sorted(passages):
            _add(chosen.setdefault(i, []), start, end, edits)
        pieces: dict[int, dict[int, list[tuple[int, int, int]]]] = {}
        for part, b in regions:
            i = int(self.owner[part])
            middle = b * (int(self.budget[part]) + 1) + PIECE // 2
            if part < len(self.codes) or _inside(chosen.get(i, []), middle):
                continue
            if p := self._align(part, b, codes):
                _add(pieces.setdefault(i, {}).setdefault(int(self.offset[part]), []), p[1], p[2], p[0])
        for i, found in pieces.items():
            for start, end, edits in sorted(self._merged(i, found, codes), key=lambda p: (p[0] - p[1], p)):
                _add(chosen.setdefault(i, []), start, end, edits)
        return sorted(((self.ids[i], int(places[s]), int(places[e - 1]) + 1, edits)
                       for i, spans in chosen.items() for s, e, edits in spans), key=lambda p: p[1:])

    def _align(self, part: int, band: int, codes: np.ndarray) -> tuple[int, int, int] | None:
        budget, offset = int(self.budget[part]), int(self.offset[part])
        wanted = self.codes[self.owner[part]]
        if part >= len(self.codes):
            wanted = wanted[offset:offset + PIECE]
        return banded_alignment(wanted, codes, band * (budget + 1), 2 * budget + 1, budget)

    def _merged(self, i: int, found: dict[int, list[tuple[int, int, int]]], codes: np.ndarray) -> Iterator[tuple]:
        """(start, end, edits) of the passages that an item's pieces make up; ``found`` has the
        places of each piece by its offset in the item."""
        item, stray = self.codes[i], 2 * int(PIECE * EDIT_SHARE)
        runs: list[dict] = []
        for offset in sorted(found):
            for start, end, edits in found[offset]:
                for run in runs:
                    drift = abs(start - offset - run["diagonal"])
                    if run["last"] < offset <= run["last"] + PIECE and drift <= stray:
                        run.update(last=offset, diagonal=start - offset, end=end, most=run["most"] + 2 * edits + drift)
                        break
                else:
                    runs.append({"first": offset, "last": offset, "diagonal": start - offset, "start": start,
                                 "end": end, "edits": edits, "most": 2 * edits})
        for run in runs:
            low, high = run["first"], run["last"] + PIECE
            edits, start, end = run["edits"], run["start"], run["end"]
            if run["last"] > low:
                # Pieces overlap, so their edits can't be added up.
                edits, start, end = banded_alignment(item[low:high], codes, start, 0, run["most"]) or (run["most"], start, end)
            while low and start and item[low - 1] == codes[start - 1]:
                low, start = low - 1, start - 1
            while high < len(item) and end < len(codes) and item[high] == codes[end]:
                high, end = high + 1, end + 1
            yield start, end, edits


def _add(spans: list[tuple[int, int, int]], start: int, end: int, edits: int) -> None:
    """Add a passage to others, which are in order, unless it overlaps one of them."""
    at = bisect_left(spans, (start,))
    if (at == 0 or spans[at - 1][1] <= start) and (at == len(spans) or end <= spans[at][0]):
        spans.insert(at, (start, end, edits))


def _inside(spans: list[tuple[int, int, int]], place: int) -> bool:
    """Whether one of the passages, which are in order, holds the place."""
    at = bisect_right(spans, place, key=lambda s: s[0])
    return at > 0 and place < spans[at - 1][1]


def _place(item: np.ndarray, text: np.ndarray) -> int | None:
    """Where ``item`` first stands in ``text`` unedited."""
    wanted, data = item.tobytes(), text.tobytes()
    at = data.find(wanted)
    while at % item.itemsize and at >= 0:
        at = data.find(wanted, at + 1)
    return at // item.itemsize if at >= 0 else None


def banded_alignment(item: np.ndarray, text: np.ndarray, diagonal: int, width: int,
                     budget: int) -> tuple[int, int, int] | None:
    """The passage of ``text`` that turns into ``item`` with the fewest edits, as (edits,
    start, end), among alignments that start on diagonals ``diagonal`` to ``diagonal + width``
    and stray at most ``budget`` from there; None if it takes more than ``budget`` edits."""
    low, size = diagonal - budget, width + 2 * budget + 1
    one = np.int64(1) << 32
    padded = np.full(len(item) + size, -1, np.int64)  # text from place low on; -1 outside
    begin, end = max(low, 0), min(low + len(padded), len(text))
    if end <= begin:
        return None
    unedited = _place(item, text[begin:end])
    if unedited is not None:
        return 0, begin + unedited, begin + unedited + len(item)
    padded[begin - low:end - low] = text[begin:end]
    inside = np.arange(low, low + size)
    never = np.int64(len(item) + 1) * one
    # A cell holds the edits in its upper half and the start in its lower half.
    cells = np.where((inside >= 0) & (inside <= len(text)), np.clip(inside, 0, None), never)
    steps = np.arange(size) * one
    for i, c in enumerate(item.tolist()):
        same = cells + np.where(padded[i:i + size] == c, 0, one)
        same[:-1] = np.minimum(same[:-1], cells[1:] + one)
        cells = np.minimum.accumulate(same - steps) + steps
    best = int(np.argmin(cells))
    edits, start = int(cells[best] >> 32), int(cells[best] & 0xFFFFFFFF)
    stop = min(low + len(item) + best, len(text))
    return (edits, start, stop) if edits <= budget and stop > start else None


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[ItemIndex, StructType]]:
    items = benchmark.where(F.length(text) >= Q).select(item_id, text)
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_id, text), F.lit(blocks)) == block)
        yield ItemIndex([tuple(r) for r in part.collect()])


def _passages(text: Column, index: ItemIndex, id_type) -> Column:
    kind = ArrayType(StructType([
        StructField("item", id_type), StructField("start", LongType()), StructField("end", LongType()),
        StructField("edits", IntegerType())]))

    @F.pandas_udf(kind)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("item", "start", "end", "edits"), p)) for p in index.find(t)]
                             for t in texts], dtype=object)

    return search(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """A row for each passage of a document that holds a benchmark item or a long part of one: the document's id, the
    item's id, start and end in code points, and edits. Documents without one have no row,
    nor have empty and missing texts. Repeated rows and repeated items are all reported."""
    docs = docs.select(doc_id, text)
    id_type = benchmark.schema[item_id].dataType
    found = docs.sparkSession.createDataFrame([], StructType([
        docs.schema[doc_id], StructField("item_id", id_type), StructField("start", LongType()),
        StructField("end", LongType()), StructField("edits", IntegerType())]))
    for k, index in enumerate(_blocks(benchmark, item_id, item_text)):
        part = docs.select(doc_id, F.explode(_passages(F.col(text), index, id_type)).alias("p"))
        part = part.select(doc_id, F.col("p.item").alias("item_id"), "p.start", "p.end", "p.edits")
        found = part if k == 0 else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item and no long part of one, with the columns they came with."""
    found = free_name(docs, "_passages")
    for index in _blocks(benchmark, item_id, item_text):
        searched = docs.withColumn(found, F.size(_passages(F.col(text), index, benchmark.schema[item_id].dataType)))
        docs = searched.where(F.col(found) == 0).drop(found)
    return docs
