"""Streaming jobs over files landing in two rounds, with a stop in between: the
final tables equal the batch results, and a rerun micro-batch never counts twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import _norm
from trendlake.operators.analytics import channel_statistics, top_videos_by_views
from trendlake.operators.videos import latest_video_snapshot
from trendlake.plans.common import clean_rows, raw_rows
from trendlake.streaming import jobs as S


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def land_in_rounds(spark, sf_dir, folder):
    """Write each source file of the raw rows as its own Parquet file, in two rounds."""
    raw = raw_rows(spark, sf_dir)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    half = len(names) // 2
    for i, group in enumerate((names[:half], names[half:])):
        for name in group:
            raw.where(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(
                os.path.join(folder, f"round={i}", name))
        yield


@pytest.fixture(scope="module")
def landed(spark, test_data_root, tmp_path_factory):
    return os.path.join(test_data_root, "sf0.001"), str(tmp_path_factory.mktemp("stream"))


def _run_in_rounds(spark, sf_dir, root, job):
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    for _ in land_in_rounds(spark, sf_dir, landing):
        job(S.raw_arrivals(spark, landing, files_per_batch=3), out, ck)
    return out


def test_stream_clean_rows(spark, landed):
    sf_dir, root = landed
    out = _run_in_rounds(spark, sf_dir, f"{root}/clean", S.stream_clean_rows)
    assert rows(S.staged_rows(spark, out)) == rows(clean_rows(spark, sf_dir))


def test_stream_channel_statistics(spark, landed):
    sf_dir, root = landed
    out = _run_in_rounds(spark, sf_dir, f"{root}/channels", S.stream_channel_statistics)
    got = S.current_channel_statistics(spark, out)
    assert rows(got) == rows(channel_statistics(clean_rows(spark, sf_dir)))


def test_incremental_ingest_ends_at_the_batch_cleaning(spark, test_data_root, tmp_path):
    from trendlake.plans import landing as L
    d = os.path.join(test_data_root, "sf0.01")
    files = L.landing_files(spark, d)
    paths = [r[0] for r in files.orderBy("modified", "path").select("path").collect()]
    landing, staging = str(tmp_path / "landing"), str(tmp_path / "staging")
    half = len(paths) // 2
    for i, group in enumerate((paths[:half], paths[half:])):
        for j, p in enumerate(group):
            files.where(F.col("path") == p).coalesce(1).write.mode("append").parquet(
                os.path.join(landing, f"round={i}", f"delivery={j}"))
        S.incremental_landing_ingest(S.delivery_arrivals(spark, landing, files_per_batch=5), staging,
                                     str(tmp_path / "report"), str(tmp_path / "ck"))
    got = S.staged_rows(spark, staging)
    want = L.clean_landed_files(spark, d, str(tmp_path / "batch"))
    assert rows(got) == rows(want.select(*got.columns))
    report = S.delivery_reports(spark, str(tmp_path / "report"))
    assert report.count() == files.where(F.col("path").endswith(".csv")).count()


@pytest.mark.parametrize("arrivals,schema", [(S.raw_arrivals, S.RAW_SCHEMA), (S.delivery_arrivals, S.LANDING_SCHEMA)])
def test_small_files_share_a_batch(spark, tmp_path, arrivals, schema):
    landing = str(tmp_path / "landing")
    empty = spark.createDataFrame([], schema)
    spark.range(20).repartitionByRange(20, "id").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema]).write.parquet(landing)
    sizes = []
    S.run_batches(arrivals(spark, landing), str(tmp_path / "ck"), lambda batch, _: sizes.append(batch.count()))
    assert sizes == [20]
    sizes.clear()
    S.run_batches(arrivals(spark, landing, bytes_per_batch=3000), str(tmp_path / "ck-small"),
                  lambda batch, _: sizes.append(batch.count()))
    assert sum(sizes) == 20 and len(sizes) > 1


def test_file_split_over_two_batches_is_refused(spark, sf_dir, tmp_path):
    raw, landing = raw_rows(spark, sf_dir), str(tmp_path / "landing")
    name = raw.select("source_file").first()[0]
    halves = raw.where(F.col("source_file") == name).randomSplit([0.5, 0.5], seed=3)
    for half in halves:
        half.coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="arrived in parts"):
        S.stream_clean_rows(S.raw_arrivals(spark, landing, files_per_batch=1), str(tmp_path / "out"), str(tmp_path / "ck"))


def test_channel_totals_beyond_64_bits_are_null(spark, sf_dir, tmp_path):
    """Views are made up for the test: two rows with the largest 64-bit count each."""
    landing, most = str(tmp_path / "landing"), 2**63 - 1
    row = raw_rows(spark, sf_dir).where("trending_date rlike '^20.1[0-9].0[1-9]$' and publish_time rlike '^2020.*Z$'").limit(1)
    both = row.withColumns({"views": F.lit(str(most)), "channel_title": F.lit("c"), "video_id": F.explode(F.array(F.lit("a"), F.lit("b"))), "title": F.lit("t")})
    both.write.parquet(landing)
    S.stream_channel_statistics(S.raw_arrivals(spark, landing), str(tmp_path / "out"), str(tmp_path / "ck"))
    found = S.current_channel_statistics(spark, str(tmp_path / "out")).first()
    assert (found["total_videos"], found["total_views"], found["avg_views"]) == (2, None, pytest.approx(most))


def test_many_small_files_are_listed_by_few_tasks(spark, tmp_path):
    key, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    landing, before = str(tmp_path / "landing"), spark.conf.get(key)
    spark.createDataFrame([], S.RAW_SCHEMA).write.parquet(landing)
    spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in S.RAW_SCHEMA]).write.mode("append").parquet(landing)
    S.run_batches(S.raw_arrivals(spark, landing), str(tmp_path / "ck"), lambda batch, _: seen.append(spark.conf.get(key)))
    assert [int(n) for n in seen] == [4 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(key) == before
