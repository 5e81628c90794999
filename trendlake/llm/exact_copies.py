"""Find documents whose texts are equal but for white space.

A counting quotient filter of the texts' hashes tells which hashes occur more than once. Only
texts with such a hash are moved and compared, byte by byte; all others are unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm import quotient_filter
from trendlake.llm.common import BROADCAST_IDS, join_groups
from trendlake.session import stored


def without_spaces(text: Column) -> Column:
    """The text without blanks, tabs and line ends; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``keep_id``, the id of the row that stays of all with an equal text,
    their number ``group_size``, whether this row is the one (``kept``) and ``text_sha256``
    of the text without white space.

    The longest text stays, of equally long ones the one with the smallest id. Missing and
    empty texts are equal. Rows without an id come last, and none of them stays beside a row
    with one. Rows that share both id and text are one document and stay or go together.
    Other columns aren't looked at.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.length(F.coalesce(text, F.lit(""))).cast("long").alias("chars"),
                        without_spaces(F.col(text)).alias("bare")).withColumn("print", F.xxhash64("bare"))
    signed = stored(texts.select("id", "print", F.unhex(F.sha2("bare", 256)).alias("sha")), "text-prints")
    filters = quotient_filter.build(signed.select("print"), quotient_filter.region_bits(signed.count()))
    repeated = stored(quotient_filter.repeated(quotient_filter.merge(filters)), "repeated-prints")

    suspects = join_groups(texts, repeated, ["print"], "copies", "id", most=BROADCAST_IDS)
    # Copies within a partition become one row before anything is shuffled.
    groups = stored(
        suspects.groupBy("print", "bare").agg(
            F.count("*").alias("group_size"), F.min(F.struct(-F.col("chars"), F.isnull("id"), "id")).alias("first"))
        .select("print", F.unhex(F.sha2("bare", 256)).alias("sha"), "group_size", F.col("first.id").alias("keep_id")),
        "copy-groups")
    found = join_groups(signed, groups, ["print", "sha"], "group_size", "id", how="left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(doc_id), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
