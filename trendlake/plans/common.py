"""Shared inputs of the runnable jobs: raw and clean trending rows of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.cleaning import clean, clean_columns
from trendlake.schema import RAW_SCHEMA
from trendlake.session import read_source


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``trending_rows`` table of ``data_dir``: one row per landed CSV line."""
    return read_source(spark, data_dir, "trending_rows").select(*RAW_SCHEMA.fieldNames())


def clean_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean rows of the ``trending_rows`` table, as every analytics table reads them; only
    the named columns if any are given, which keeps the others out of the shuffle."""
    raw = raw_rows(spark, data_dir)
    return clean_columns(raw, columns) if columns else clean(raw)
