"""Connected components of a graph given by its edges."""

from pyspark.sql import functions as F

from trendlake.operators import components


def test_components_of_a_long_path(spark):
    edges = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {r["root"] for r in components.connected_components(edges).collect()} == {0}
