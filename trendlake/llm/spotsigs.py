"""Fingerprint documents by SpotSigs: content words that follow common words.

Very common words (anchors) are spread evenly through prose but rare in navigation and
lists. Each anchor marks a spot; the chain of the next content words after it, anchors
between them only leaving a gap, is a signature. A document's fingerprint is the set of
its signatures as 32-bit hashes, and the likeness of two fingerprints is their Jaccard
index. Sets whose sizes alone rule out the wanted likeness are never intersected: at a
likeness of t or more, the smaller set has at least t times the elements of the larger.

All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.session import stored

#: The most common function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "auf das der des die ein eine für im ist mit und von zu "
    "dans des est et la le les pour que un une "
    "como con de del el en es la las los no para por que se su un una y"
).split()

_GAP = "\u0001"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spot_signatures(text: Column, chain: int = 2) -> Column:
    """Sorted distinct signatures of a text (array<int>). Letters count in lower case,
    anything else only separates words. In a text without a spot, each word is a signature;
    an empty or missing text has one, of the empty word."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " ")
    anchor = rf"(?<!\p{{L}})(?:{'|'.join(dict.fromkeys(ANCHORS))})(?!\p{{L}})"
    link = f"[ {_GAP}]+"  # a class: repeated groups use up the stack on long runs
    after = rf"{_GAP}(?= (\p{{L}}+(?:{link}\p{{L}}+){{{chain - 1}}}))"

    def chains(words: Column) -> Column:
        spots = F.regexp_extract_all(F.regexp_replace(words, anchor, _GAP), F.lit(after), F.lit(1))
        return once(spots, lambda s: F.when(F.size(s) > 0, s).otherwise(F.split(F.trim(words), " ")))

    return F.array_sort(F.array_distinct(F.transform(once(words, chains), lambda s: F.hash(s))))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard index of two signature sets; 0 if their sizes rule out ``at_least``."""
    sizes = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    index = shared / (F.size(a) + F.size(b) - shared)
    return F.when(sizes >= at_least, index).otherwise(F.lit(0.0))


def neighbours(ids: DataFrame, doc_id: str = "doc_id", size: str = "n_chars") -> DataFrame:
    """For each distinct id: ``follower``, the next smaller id (after the smallest: the
    largest), and the id and size of the document that it follows itself.

    Ids are sorted into ranges; only ranges' ends are looked at together.
    """
    rows = ids.where(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max(size).alias(size))
    placed = stored(rows.repartitionByRange(F.col(doc_id)).withColumn("part", F.spark_partition_id()), "id-order")
    down = Window.partitionBy("part").orderBy(F.col(doc_id).desc())
    ends = placed.groupBy("part").agg(F.min(doc_id).alias("low"), F.max(doc_id).alias("high"),
                                      F.min_by(size, doc_id).alias("low_size"))
    # One row per partition, so these windows see a few thousand rows at most.
    by_part = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = Window.partitionBy(F.lit(0))
    edges = ends.select(
        "part",
        F.coalesce(F.lag("high").over(by_part), F.max("high").over(whole)).alias("next_high"),
        F.coalesce(F.lead("low").over(by_part), F.min("low").over(whole)).alias("before_low"),
        F.coalesce(F.lead("low_size").over(by_part), F.min_by("low_size", "low").over(whole)).alias("before_size"))
    inner = placed.select(
        "*", F.lead(doc_id).over(down).alias("f"), F.lag(doc_id).over(down).alias("b"), F.lag(size).over(down).alias("s"))
    return inner.join(edges, "part").select(
        doc_id, F.coalesce("f", "next_high").alias("follower"), F.coalesce("b", "before_low").alias("before"),
        F.coalesce("s", "before_size").alias("before_size"))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       groups: DataFrame | None = None) -> DataFrame:
    """Fingerprint every document and a copy whose last third is replaced by the start of
    the next document (in descending order of id, the smallest followed by the largest),
    to tell how well likeness separates an edited copy from another document.

    Missing texts count as empty. Of rows that share an id, the one with the least text is
    the next document's; rows without an id have none after them, so their copy only loses
    its last third. ``groups``, a table of distinct ids and ``group_id``, is added if given.
    """
    # Ids are wrapped in a struct, which is never null, so that every join and the grouping
    # deal rows out in the same way, and texts are signed and moved once.
    def key(name: str) -> Column:
        return F.struct(F.col(name).alias("id"))

    texts = docs.select(key(doc_id).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sizes = texts.select("key.id", F.length("text").cast("long").alias("n_chars"))
    order = neighbours(sizes, "id").select(key("id").alias("key"), key("before").alias("owner"), "before_size")
    signed = texts.withColumn("marks", spot_signatures(F.col("text")))
    starts = signed.join(order.hint("merge"), "key").groupBy(F.col("owner").alias("key")).agg(
        F.min(F.struct(F.expr("substring(text, 1, int(before_size div 3))").alias("start"), F.col("marks"))).alias("next"))
    joined = signed.join(starts.hint("merge"), "key", "left").withColumn("n_chars", F.length("text").cast("long"))
    added = []
    if groups is not None:
        joined = joined.join(groups.select(key(doc_id).alias("key"), "group_id").hint("merge"), "key", "left")
        added = ["group_id"]
    third = "int(n_chars div 3)"
    edited = joined.withColumn("edited", F.expr(
        f"concat(substring(text, 1, int(n_chars) - {third}), coalesce(substring(next.start, 1, {third}), ''))"))
    marked = edited.select("key.id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "marks",
                           spot_signatures(F.col("edited")).alias("edited_marks"), F.col("next.marks").alias("next_marks"), *added)
    return marked.select(
        F.col("id").alias(doc_id), "n_chars", "edited_sha256",
        F.array_join(F.col("marks").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_marks").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        F.coalesce(likeness(F.col("marks"), F.col("next_marks")), F.lit(0.0)).alias("near_next"), *added)
