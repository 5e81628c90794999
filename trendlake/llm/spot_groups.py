"""Group documents whose SpotSigs fingerprints are alike, by a search over all documents.

Two sets with a Jaccard index of t or more differ in size by a factor t at most, so documents
are partitioned by set length. Inside a partition, sets are cut into parts by ranges of their
signatures' hashes. Alike sets of n signatures differ in n * (1 / t - 1) of them at most, so in
no more parts, and share one of the n * (1 / t - 1) + 1 parts that come first in any order.
The rarest parts come first. A part mostly holds several signatures, so few documents meet that
aren't alike, however many share single signatures. A set with too few parts for this rule is
also entered by its rarest single signatures, where it meets the others of its kind.

Where thousands of near copies meet, their pairs aren't all listed. Each is compared with
six of them, and then only documents outside the main component of a meeting place are
compared with the rest of it. No link that could join two groups is left out.

All of it is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import join_groups, small_side
from trendlake.llm.spotsigs import likeness, once, spot_signatures
from trendlake.operators.components import connected_components
from trendlake.session import stored

#: The most frequent signatures, which are sorted last; and how many are counted to find them.
FREQUENT, COUNTED = 10_000, 100_000
#: Slots of the table that tells how frequent a signature is; some rare ones share a slot.
SLOTS = 1 << 18
#: Parts that sets are cut into, as a multiple of those in which two that are alike may differ.
PARTS = 1.5


def _rarities(signed: DataFrame) -> Column:
    """A table of ``SLOTS`` bytes: how rare the signatures of a slot are. One step is a factor of
    two in frequency; those that aren't among the most frequent are a step above all others."""
    marks = signed.select(F.explode("marks").alias("mark"))
    found = marks.select(F.expr(f"approx_top_k(mark, {FREQUENT}, {COUNTED})")).first()[0] or []
    highest = 1 + max((count.bit_length() for _, count in found), default=0)
    table = bytearray([highest]) * SLOTS
    for mark, count in found:
        table[mark % SLOTS] = min(table[mark % SLOTS], highest - count.bit_length())
    return F.lit(bytes(table))


def _parts(marks: Column, parts: Column) -> Column:
    """Sorted signatures cut where the next of ``parts`` equal ranges of hashes begins; ranges
    without a signature are left out."""
    ranges = once(parts, lambda parts: F.transform(
        marks, lambda m: F.shiftright((m["mark"].cast("long") + (1 << 31)) * parts, 32)))
    begins = once(ranges, lambda at: F.filter(
        F.sequence(F.lit(0), F.size(at) - 1), lambda i: (i == 0) | (F.get(at, i) != F.get(at, i - 1))))
    return once(begins, lambda at: F.transform(
        at, lambda begin, k: F.slice(marks, begin + 1, F.coalesce(F.get(at, k + 1), F.size(marks)) - begin)))


def _parities() -> Column:
    """Four longs, one for each quarter of the signatures: bit k is set if an odd number of
    them falls on k. Two sets differ in at least as many signatures as there are unequal bits."""
    def bits(quarter: int) -> Column:
        return F.aggregate(
            F.filter("marks", lambda m: F.pmod(m, F.lit(4)) == quarter), F.lit(0).cast("long"),
            lambda bits, m: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(m, 2), F.lit(64)))))
    return F.array(*[bits(q) for q in range(4)])


def _likely(a: Column, b: Column, at_least: float) -> Column:
    """Whether neither the sizes nor the parities of two sketches rule out the wanted likeness."""
    unequal = sum((F.bit_count(a["bits"][q].bitwiseXOR(b["bits"][q])) for q in range(4)), F.lit(0))
    # At a Jaccard index of t, a share (1 - t) / (1 + t) of both sets' elements is unshared.
    return (F.least(a["n"], b["n"]) >= at_least * F.greatest(a["n"], b["n"]) - 1e-6) & (
        unequal * (1 + at_least) <= (a["n"] + b["n"]) * (1 - at_least) + 1e-6)


def _meeting_places(signed: DataFrame, at_least: float) -> DataFrame:
    """Rows (bucket, node, s): the documents that share one of their rarest parts and may be
    close enough in size, with a sketch of their set."""
    table = _rarities(signed)
    marks = F.transform("marks", lambda m: F.struct(m.alias("mark"), F.ascii(F.substring(
        table, F.pmod(m, F.lit(SLOTS)) + 1, F.lit(1)).cast("string")).alias("rarity")))
    # Lengths grow by a little over 1 / at_least from one partition to the next, so sets that
    # can be alike are in the same one or in neighbours; each set is entered in its own and the next.
    step = 1.001 * math.log(1 / at_least)
    length = F.floor(F.log("n") / step)
    # The small terms keep rounding from moving a whole product past the next number.
    apart = F.floor(F.col("n") * (1 / at_least - 1) + 1e-9).cast("int")
    first = (F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1).cast("int")
    sets = signed.select("node", marks.alias("marks"), apart.alias("apart"), first.alias("first"),
                         F.explode(F.array(length, length + 1)).alias("length"))
    most = F.exp((F.col("length") + 1) * step) * (1 / at_least - 1) + 1

    def rarest(parts: Column, n: Column) -> Column:
        # How rare it is to hold all signatures of a part, as if they were independent.
        order = F.transform(parts, lambda p: F.struct(
            F.aggregate(p, F.lit(0), lambda steps, m: steps - m["rarity"]), F.xxhash64("length", p).alias("bucket")))
        return F.slice(F.array_sort(order), F.lit(1), n)["bucket"]

    single = F.transform("marks", lambda m: F.array(m))
    none = F.array().cast("array<bigint>")

    def places(parts: Column) -> Column:
        return F.concat(rarest(parts, F.col("apart") + 1), F.when(
            F.size(parts) <= F.col("apart"), rarest(single, F.col("first"))).otherwise(none))

    # Short sets that are alike are equal once each has lost one signature at most.
    short = F.exp((F.col("length") + 1) * step) < 2 / (1 - at_least)
    less_one = F.transform(F.sequence(F.lit(0), F.size("marks")), lambda left_out: F.xxhash64(
        "length", F.filter("marks", lambda m, i: i + 1 != left_out)))
    entries = stored(sets.select("node", F.explode(F.when(short, less_one).otherwise(
        once(_parts(F.col("marks"), F.ceil(PARTS * most)), places))).alias("bucket")), "places")
    shared = stored(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared-places")
    sketches = signed.select("node", F.struct("n", _parities().alias("bits")).alias("s"))
    return stored(entries.join(small_side(shared), "bucket").join(sketches, "node"), "meeting-places")


def _pairs_with_centres(buckets: DataFrame, at_least: float) -> DataFrame:
    """Likely pairs of a bucket's member with one of up to six others: the three that meet most
    documents overall, since they are often in the middle of a group of near copies, and three
    that differ from bucket to bucket."""
    sizes = stored(buckets.groupBy("bucket").count(), "place-sizes")
    met = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("count").alias("met"))
    third = F.pmod(F.xxhash64("node"), F.lit(3))
    member = F.struct("node", "s")
    centres = buckets.join(met, "node").groupBy("bucket").agg(F.array_distinct(F.array(
        *[F.max_by(member, F.when(third == k, F.struct("met", "node"))) for k in range(3)],
        *[F.min_by(member, F.xxhash64("node", "bucket", F.lit(k))) for k in range(3)])).alias("centres"))
    return (
        buckets.join(centres, "bucket").select("node", "s", F.explode("centres").alias("centre"))
        .where(F.col("node") != F.col("centre.node")).where(_likely(F.col("s"), F.col("centre.s"), at_least))
        .select(F.least("node", "centre.node").alias("u"), F.greatest("node", "centre.node").alias("v")).distinct()
    )


def _pairs_between(buckets: DataFrame, roots: DataFrame, at_least: float) -> DataFrame:
    """For buckets with members of several components: the likely pairs of a member outside the
    largest one with any member of another. They are judged inside the join, so that no more
    rows arise than there are likely pairs."""
    placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = placed.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    mixed = stored(placed.join(main.drop("roots"), "bucket"), "mixed-places")
    apart = F.expr("a.bucket = b.bucket and a.root <> b.root and (b.root = b.main or a.node < b.node)")
    return (
        mixed.where("root <> main").alias("a").join(mixed.alias("b"), apart & _likely(F.col("a.s"), F.col("b.s"), at_least))
        .select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).distinct()
    )


def _alike(pairs: DataFrame, signed: DataFrame, at_least: float) -> DataFrame:
    """Those of the pairs (u, v) whose whole fingerprints are alike."""
    pairs = stored(pairs, "meeting-pairs")
    needed = stored(pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct(), "meeting-nodes")
    sets = signed.join(small_side(needed), "node")
    return (
        pairs.join(sets.select(F.col("node").alias("u"), F.col("marks").alias("a")), "u")
        .join(sets.select(F.col("node").alias("v"), F.col("marks").alias("b")), "v")
        .where(likeness(F.col("a"), F.col("b"), at_least) >= at_least).select("u", "v")
    )


def alike_groups(docs: DataFrame, at_least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per distinct id: ``group_id``, the smallest id that it reaches over links between
    fingerprints with a Jaccard index of ``at_least`` (above 0, below 1) or more.

    A text without a letter, or a missing one, is alone in its group. Rows that share an id
    count as one document, linked by any of them. Rows without an id have no row.
    """
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("node"), F.col(text).alias("text"))
    marked = texts.select("node", F.when(F.col("text").rlike(r"\p{L}"), spot_signatures(F.col("text"))).alias("marks"))
    signed = stored(marked.select("node", "marks", F.xxhash64(F.lit(1), "marks").alias("d1"),
                                  F.xxhash64(F.lit(2), "marks").alias("d2")), "fingerprints")
    usable = signed.where("marks is not null")
    classes = stored(usable.groupBy("d1", "d2").agg(F.min("node").alias("first"), F.count("*").alias("copies")), "equal-fingerprints")
    members = stored(join_groups(usable.select("node", "d1", "d2"), classes, ["d1", "d2"], "copies", "node")
                     .select("node", "first", "d1", "d2"), "fingerprint-classes")
    copies = members.where("node <> first").select(F.col("node").alias("u"), F.col("first").alias("v"))
    # One of each class goes on. Sets of so few signatures that one more or less is too many
    # are like equal ones only.
    firsts = small_side(stored(members.where("node = first").select("node", "d1", "d2").distinct(), "class-firsts"))
    fewest = math.ceil(at_least / (1 - at_least) - 1e-9)
    lone = usable.join(firsts, ["node", "d1", "d2"], "left_semi").select("node", "marks", F.size("marks").alias("n")).where(
        F.col("n") >= fewest)

    buckets = _meeting_places(lone, at_least)
    links = stored(_alike(_pairs_with_centres(buckets, at_least), lone, at_least), "alike")
    roots = connected_components(links)
    more = _alike(_pairs_between(buckets, roots, at_least), lone, at_least)
    known = roots.select(F.col("node").alias("u"), F.col("root").alias("v"))
    roots = connected_components(known.unionByName(more).unionByName(copies))
    return signed.select("node").distinct().join(roots, "node", "left").select(
        F.col("node").alias(doc_id), F.coalesce("root", "node").alias("group_id"))
