"""Where jobs put intermediate output."""

from __future__ import annotations

from trendlake.session import checkpoint_root, new_run_dir


def test_run_dirs_are_fresh_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == root
