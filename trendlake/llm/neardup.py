"""Group near-duplicate documents by MinHash, exact verification and connected components.

A document is the set of its distinct five-word shingles. Documents with equal sets form a
class, and one representative of each class goes on. A representative has ``BANDS`` *
``ROWS`` minima of its set under random universal hashes; two sets of similarity s agree in
one band of minima with probability s^6, so a pair at the limit of 0.85 shares some bucket
but for one case in 13,000. Pairs from buckets are first compared by their minima, then by
their whole sets, and the confirmed links are joined into components.

A bucket may hold very many documents, so its pairs aren't all listed. First every
document is compared with four members of each of its buckets, which links nearly all that
belong together. Then only documents that stand apart from the main component of their
bucket are compared with the rest of it. No link that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from trendlake.llm.common import free_name, join_groups, small_side
from trendlake.operators.components import connected_components
from trendlake.session import stored

WORDS = 5
BANDS, ROWS = 20, 6
#: Further minima, of which one byte each is kept, that only sharpen the estimate.
EXTRA = 240
#: A link needs 100 * intersection >= LIMIT * union.
LIMIT = 85
#: Share of equal minima from which a pair is verified: four standard errors below the limit.
ESTIMATE = 0.775

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, BANDS * ROWS + EXTRA, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, BANDS * ROWS + EXTRA, np.uint64)
_PLACES = _random.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles. Words are runs of anything but
    ASCII white space, with A-Z in lower case; a text with fewer than five is one shingle."""
    words = (text or "").encode().lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    mixed = reduce(np.add, (hashed[i:i + n] * _PLACES[i] for i in range(WORDS)))
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * _PLACES[0])


def minima(shingles: np.ndarray) -> bytes:
    """The smallest value of a set under each of the universal hashes: four bytes for each
    one that bands use, and one byte for each further one."""
    lowest = np.full(len(_FACTORS), 2**32 - 1, np.uint64)
    for i in range(0, len(shingles), 128):
        part = shingles[i:i + 128, None] * _FACTORS + _OFFSETS
        np.minimum(lowest, part.min(axis=0) >> np.uint64(32), out=lowest)
    banded, extra = np.split(lowest, [BANDS * ROWS])
    return banded.astype(np.uint32).tobytes() + extra.astype(np.uint8).tobytes()


def _signatures(text: Column) -> Column:
    @F.pandas_udf("n long, digest binary, minima binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_hashes(t) for t in texts]
            yield pd.DataFrame({
                "n": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "minima": [minima(s) if len(s) else None for s in sets],
            })

    return sign(text)


@F.pandas_udf(ArrayType(LongType()))
def _shingle_array(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_hashes(t).view(np.int64) for t in texts], dtype=object)


def _likely() -> Column:
    """Whether sketches ``a`` and ``b`` (n, minima) may belong to similar enough sets: their
    sizes allow it, and so does the share of equal minima."""
    def equal(first: int, count: int, width: int) -> Column:
        def slot(side: str, i: Column) -> Column:
            return F.substring(F.col(f"{side}.minima"), i * width + first, F.lit(width))
        return F.size(F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: slot("a", i) == slot("b", i)))

    banded = BANDS * ROWS
    sizes = 100 * F.least("a.n", "b.n") >= LIMIT * F.greatest("a.n", "b.n")
    # A pair that is far off by its banded minima isn't compared further.
    return sizes & (equal(1, banded, 4) >= 0.72 * banded) & (
        equal(1, banded, 4) + equal(1 + 4 * banded, EXTRA, 1) >= ESTIMATE * (banded + EXTRA))


def _star_pairs(buckets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Likely pairs of a bucket's member with one of up to four members that its whole bucket
    agrees on."""
    centres = buckets.groupBy("bucket").agg(
        F.min("node").alias("c0"), F.max("node").alias("c1"),
        *[F.min_by("node", F.xxhash64("node", F.lit(k))).alias(f"c{k}") for k in (2, 3)])
    pairs = (
        buckets.join(centres, "bucket")
        .select("node", F.explode(F.array_distinct(F.array("c0", "c1", "c2", "c3"))).alias("centre"))
        .where("node <> centre").select(F.least("node", "centre").alias("u"), F.greatest("node", "centre").alias("v"))
        .distinct()
    )
    sketch = F.struct("n", "minima")
    return (pairs.join(sketches.select(F.col("node").alias("u"), sketch.alias("a")), "u")
            .join(sketches.select(F.col("node").alias("v"), sketch.alias("b")), "v").where(_likely()).select("u", "v"))


def _outsider_pairs(buckets: DataFrame, roots: DataFrame, sketches: DataFrame) -> DataFrame:
    """For buckets whose members are in several components: the likely pairs of a member
    outside the bucket's largest component with any member of another component.

    Pairs are judged inside the join, and a pair that shares several buckets comes from the
    first of them only, so that no more rows arise than there are likely pairs."""
    placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = placed.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    mixed = stored(placed.join(main.drop("roots"), "bucket").join(sketches, "node"), "mixed-buckets")

    def band(side: str, i: Column) -> Column:
        return F.substring(F.col(f"{side}.minima"), i * ROWS * 4 + 1, F.lit(ROWS * 4))

    earlier = F.filter(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: (i < F.col("a.band")) & (band("a", i) == band("b", i)))
    apart = F.expr("a.bucket = b.bucket and a.root <> b.root and (b.root = b.main or a.node < b.node)")
    return (
        mixed.where("root <> main").alias("a").join(mixed.alias("b"), apart & (F.size(earlier) == 0) & _likely())
        .select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v"))
    )


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (u, v) whose whole sets are similar enough."""
    likely = stored(pairs, "likely-pairs")
    needed = stored(likely.select(F.explode(F.array("u", "v")).alias("node")).distinct(), "likely-nodes")
    sets = stored(texts.join(small_side(needed), "node")
                  .select("node", _shingle_array("text").alias("set")), "shingle-sets")
    shared = F.size(F.array_intersect("a", "b"))
    return (
        likely.join(sets.select(F.col("node").alias("u"), F.col("set").alias("a")), "u")
        .join(sets.select(F.col("node").alias("v"), F.col("set").alias("b")), "v")
        .where(100 * shared >= LIMIT * (F.size("a") + F.size("b") - shared)).select("u", "v")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the smallest id that it reaches
    over links of similarity 0.85 or more (its own if it has no link).

    Texts without a word have no shingle and no link. Rows that share an id count as one
    document, linked by the shingles of any of them. Rows without an id are linked with
    nothing and have a null component. Other columns aren't looked at.
    """
    texts = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text"))
    signed = stored(texts.select("node", _signatures(F.col("text")).alias("s")).select("node", "s.*"), "signatures")
    usable = signed.where("n > 0 and node is not null")
    classes = stored(usable.groupBy("digest").agg(F.min("node").alias("first"), F.count("*").alias("copies")), "classes")
    members = stored(join_groups(usable.select("node", "digest"), classes, ["digest"], "copies", "node")
                     .select("node", "first"), "equal-sets")
    signatures = stored(
        signed.join(members.where("node = first").select("node").distinct(), "node", "left_semi")
        .where("n > 0").select("node", "n", "minima").dropDuplicates(["node", "minima"]), "class-signatures")
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("minima", b * ROWS * 4 + 1, ROWS * 4)) for b in range(BANDS)])
    entries = signatures.select("node", F.posexplode(bands).alias("band", "bucket"))
    shared = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = stored(entries.join(shared, "bucket"), "buckets")

    links = stored(_confirmed(_star_pairs(buckets, signatures), texts), "links")
    roots = connected_components(links)
    more = _confirmed(_outsider_pairs(buckets, roots, signatures), texts)
    copies = members.where("node <> first").select(F.col("node").alias("u"), F.col("first").alias("v"))
    # Links found so far are already summed up by the roots.
    known = roots.select(F.col("node").alias("u"), F.col("root").alias("v"))
    roots = connected_components(known.unionByName(more).unionByName(copies))
    return signed.join(roots, "node", "left").select(
        F.col("node").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("root", "node").alias("component_id"))


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id, with the
    columns they came with. Rows without an id all stay, as do repeated rows of a kept id."""
    repeats = free_name(docs, "_repeats")
    extra = stored(near_duplicates(docs, doc_id, text).where(F.col(doc_id) != F.col("component_id"))
                   .select(F.col(doc_id).alias(repeats)).distinct(), "repeats")
    return docs.join(small_side(extra), F.col(doc_id) == F.col(repeats), "left_anti")
