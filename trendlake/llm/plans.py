"""Each document job over a folder of tables; every function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (decontamination, exact_copies, extraction, filter_audit, language, mixing, neardup, quality,
                           scoring, secrets, sharding, spot_groups, spotsigs, vector_codes)
from trendlake.llm.common import fold, text_bytes
from trendlake.session import new_run_dir, read_source


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that sources weigh by the square root of their size."""
    return mixing.mix(read_source(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside fold 2 of 4."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_source(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                         model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents outside fold 2 of 4."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text", "lang")
    models = language.learn_languages(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        models.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards with equal row counts."""
    docs = read_source(spark, data_dir, "documents").select(
        "doc_id", "source", text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_source(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extraction.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts and digest of the three basic kinds, and all spans.
    A ``ledger`` folder that earlier runs used spares scanning the texts they scanned."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, ledger or new_run_dir(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")

    def of_kinds(*kinds: str):
        return F.filter("found", lambda f: f["rule"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in basic],
        F.sha2(listed(of_kinds(*basic)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that is kept."""
    grouped = neardup.near_duplicates(read_source(spark, data_dir, "documents").select("doc_id", "text"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def leaked_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item in a document."""
    return decontamination.benchmark_passages(
        read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited copy, their likeness, and the group of
    documents with like fingerprints."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    return spotsigs.compare_with_edits(docs, groups=spot_groups.alike_groups(docs))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under counts and under the language model, both
    learnt from the documents outside fold 0 of 10."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    return scoring.score_texts(docs.withColumn("held_out", held_out), docs.where(~held_out))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes from each source, at each step of every order."""
    return filter_audit.audit(filter_audit.count_failures(
        read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels")))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what they lose."""
    return vector_codes.compress(read_source(spark, data_dir, "embeddings"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of those whose text is equal but for white space."""
    return exact_copies.exact_copies(read_source(spark, data_dir, "documents"))
