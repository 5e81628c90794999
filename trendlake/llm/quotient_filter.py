"""Counting quotient filters: compact tables of 64-bit fingerprints and how often each occurs.

The high bits of a fingerprint are its quotient, the place where it belongs; only the rest,
its remainder, is stored. Remainders lie in the order of their quotients, those of one
quotient (a run) sorted side by side. One bit per quotient tells whether it has a run and one
bit per remainder whether its run ends there, so each fingerprint can be read back whole.
Since everything is in sorted order, filters of different partitions or days merge into the
filter of all their rows without losing anything.

A filter is a table with one row per region, the fingerprints that start with the same
``region_bits`` bits. No row of it, and no task that merges regions, grows with the input
as long as ``region_bits`` does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = ("region long, region_bits int, quotient_bits int, occupied binary, run_ends binary, "
          "remainders binary, repeated binary, counts binary")

#: Fingerprints that a region should hold at most, and the fewest bits that name a region.
REGION_SIZE, MIN_REGION_BITS = 1 << 20, 6


def region_bits(rows: int) -> int:
    """Bits that name a region in a filter of so many rows."""
    return max(MIN_REGION_BITS, (rows // REGION_SIZE).bit_length())


def _low(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def pack(prints: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """One region's row of a filter, from its sorted distinct fingerprints (uint64)."""
    quotient_bits = max(3, len(prints).bit_length())  # about one place for each fingerprint
    rest = 64 - bits - quotient_bits
    inner = prints & _low(64 - bits)
    quotients = (inner >> np.uint64(rest)).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    remainders = (inner & _low(rest)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]
    repeated = np.flatnonzero(counts > 1)
    return {
        "region": int(prints[0] >> np.uint64(64 - bits)), "region_bits": bits, "quotient_bits": quotient_bits,
        "occupied": np.packbits(occupied).tobytes(),
        "run_ends": np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
        "remainders": remainders.tobytes(),
        "repeated": repeated.astype("<u4").tobytes(), "counts": counts[repeated].astype("<i8").tobytes(),
    }


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints of a region and the number of times that each occurs."""
    bits, quotient_bits = row["region_bits"], row["quotient_bits"]
    rest = 64 - bits - quotient_bits
    stored = np.frombuffer(row["remainders"], np.uint8).reshape(-1, -(-rest // 8))
    wide = np.zeros((len(stored), 8), np.uint8)
    wide[:, :stored.shape[1]] = stored
    ends = np.unpackbits(np.frombuffer(row["run_ends"], np.uint8))[:len(stored)].astype(np.int64)
    runs = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], np.uint8)))
    quotients = runs[np.cumsum(ends) - ends].astype(np.uint64)
    prints = (np.uint64(row["region"]) << np.uint64(64 - bits)) | (quotients << np.uint64(rest)) | wide.view("<u8")[:, 0]
    counts = np.ones(len(prints), np.int64)
    counts[np.frombuffer(row["repeated"], "<u4")] = np.frombuffer(row["counts"], "<i8")
    return prints, counts


def _summed(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with their counts added up."""
    order = np.argsort(prints, kind="stable")  # merges what is sorted already
    prints = prints[order]
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return prints[starts], np.add.reduceat(counts[order], starts)


def build(prints: DataFrame, bits: int) -> DataFrame:
    """Filters of each partition of ``prints``, whose one column holds 64-bit hashes. A task
    holds the distinct hashes of its partition."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for batch in batches]
        if not sum(map(len, hashes)):
            return
        found, counts = _summed(np.concatenate(hashes), np.ones(sum(map(len, hashes)), np.int64))
        cuts = np.flatnonzero(np.diff(found >> np.uint64(64 - bits))) + 1
        rows = [pack(p, n, bits) for p, n in zip(np.split(found, cuts), np.split(counts, cuts))]
        yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = _arrow_schema()
    return prints.mapInArrow(of_partition, SCHEMA)


def merge(filters: DataFrame) -> DataFrame:
    """One filter of everything that ``filters`` hold, built with the same ``region_bits``."""
    def of_region(table: pa.Table) -> pa.Table:
        parts = [unpack(row) for row in table.to_pylist()]
        prints, counts = _summed(*(np.concatenate(side) for side in zip(*parts)))
        return pa.Table.from_pylist([pack(prints, counts, table["region_bits"][0].as_py())], arrow)

    arrow = _arrow_schema()
    return filters.groupBy("region").applyInArrow(of_region, SCHEMA)


def repeated(merged: DataFrame) -> DataFrame:
    """``print`` and ``copies`` of the fingerprints that occur more than once."""
    def of_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                prints, counts = unpack(row)
                many = counts > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[many].view(np.int64)), pa.array(counts[many])], ["print", "copies"])

    return merged.mapInArrow(of_regions, "print long, copies long")


def _arrow_schema() -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in SCHEMA.split(", "))])
