"""Mix sources to target weights by Poisson replication.

A source of size ``s`` (UTF-8 bytes) that shall make up the share ``w`` of an
output of size ``T`` is repeated at the mean rate ``w * T / s``. Each document
draws its own number of copies from the Poisson distribution with that mean, by
inverting the distribution at a number hashed from the seed and the document, so
a rerun or a retried task draws the same copies and no source is ever ranked,
counted out or gathered. The copies are then dealt to partitions by a random key
and sorted by it, which shuffles the whole output.

All of it is DataFrame functions. Sizes and weights are one row per source; the
documents cross the network once, in the final shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import free_name, text_bytes
from trendlake.session import stored

#: Up to this many sources (a name and a rate each) are broadcast.
BROADCAST_SOURCES = 20_000


def tempered_weights(docs: DataFrame, alpha: float = 0.5, source: str = "source",
                     text: str = "text") -> DataFrame:
    """Weight per source: its size to the power ``alpha``. 1 keeps the natural mix,
    0 makes all sources equal; between them small sources gain."""
    size = F.sum(text_bytes(text)).cast("double")
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size, F.lit(alpha)).alias("weight"))


def poisson_draw(rate: Column, draw: Column) -> Column:
    """The Poisson number with mean ``rate`` at the cumulative probability ``draw``.

    Probabilities are summed over ten standard deviations on either side of the mean, so the
    work grows with the square root of the rate. Sums run on logarithms, so that a high rate
    doesn't underflow."""
    spread = 10 * F.sqrt(rate) + 20
    # Below ten, start from zero: the series for the factorial's logarithm needs larger numbers.
    low = F.floor(rate - spread)
    first = F.when(low < 10, F.lit(0)).otherwise(low).cast("int")
    x = first.cast("double") + 1
    log_factorial = F.when(first == 0, F.lit(0.0)).otherwise(
        (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x))
    start = F.struct((first * F.log(rate) - rate - log_factorial).alias("log_p"), F.lit(0.0).alias("total"),
                     first.alias("drawn"))

    def step(acc: Column, k: Column) -> Column:
        total = acc["total"] + F.exp(acc["log_p"])
        return F.struct(
            (acc["log_p"] + F.log(rate) - F.log(k.cast("double") + 1)).alias("log_p"), total.alias("total"),
            F.when(total <= draw, k + 1).otherwise(acc["drawn"]).alias("drawn"))

    return F.aggregate(F.sequence(first, (rate + spread).cast("int")), start, step)["drawn"]


def repetition_rates(docs: DataFrame, weights: DataFrame, size_ratio: float = 1.0,
                     source: str = "source", text: str = "text") -> DataFrame:
    """Per source: its mean number of copies (``rate``) such that the output is
    ``size_ratio`` times as large as the input and sources have the target shares."""
    sizes = docs.groupBy(F.col(source).alias("_s")).agg(
        F.sum(text_bytes(text)).cast("double").alias("size"))
    joined = sizes.join(weights, F.col("_s").eqNullSafe(F.col("source"))).where("weight > 0")
    joined = stored(joined.select("source", "size", "weight"), "source-sizes")
    totals = joined.agg(F.sum("size"), F.sum("weight")).first()
    whole, weight = (totals[0] or 0.0) * size_ratio, totals[1] or 1.0
    return joined.select("source", (F.col("weight") / weight * whole / F.col("size")).alias("rate"))


def mix(docs: DataFrame, weights: DataFrame | None = None, size_ratio: float = 1.0, seed: int = 17,
        source: str = "source", text: str = "text", doc_id: str = "doc_id",
        copy: str | None = "copy") -> DataFrame:
    """The documents, each repeated by its drawn count (often 0), in random order.

    ``weights`` has one row per source (source, weight); the default is
    ``tempered_weights``. Sources without a weight, or with one of 0 or less, are
    left out. Documents without a source form a source of their own. Missing and
    empty texts are drawn like others. Repeated rows (same id and text) draw the same
    count. All columns are kept; ``copy`` names an added column that numbers the
    copies of a document from 1 (None: no such column). An empty table stays empty.
    """
    if weights is None:
        weights = tempered_weights(docs, source=source, text=text)
    rates = repetition_rates(docs, weights, size_ratio, source, text)
    key, rate, number, order = (free_name(docs, n) for n in ("_mix_source", "_mix_rate", "_mix_copy", "_mix_order"))
    table = rates.select(F.col("source").alias(key), F.col("rate").alias(rate))
    if rates.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) * F.lit(2.0 ** -53)
    joined = docs.join(table, F.col(source).eqNullSafe(F.col(key)))
    repeated = joined.withColumn(number, poisson_draw(F.col(rate), draw)).where(F.col(number) > 0).withColumn(
        number, F.explode(F.sequence(F.lit(1), F.col(number))))
    shuffled = (
        repeated.withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.col(number)))
        .repartition(F.col(order)).sortWithinPartitions(order)
    )
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return shuffled.select(*kept, *([F.col(number).alias(copy)] if copy else []))
