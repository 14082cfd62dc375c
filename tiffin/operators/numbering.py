"""Gap-free global numbering and running totals without a single-task window.

A window with no partition puts every row in one task. Instead the rows are
range-partitioned on the sort order (hot sort values are split by the later
sort columns), the bucket id is stored with the rows, each bucket is numbered
by its own window, and a small table of bucket sizes (one row per bucket)
gives each bucket its offset. The result is exactly ``row_number()`` and a
running ``sum`` over the whole ordering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], stage: Callable[[str, DataFrame], DataFrame],
                      name: str = "row_number", running_sum: str | Sequence[str] = (),
                      running_name: str | Sequence[str] = "running_sum", buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ``order`` (which must be a total order for a unique result).

    With ``running_sum``, also add ``running_name``, the sum of that column over
    all rows up to and including this one in the same order; both may be lists.
    ``stage`` stores the bucketed rows once so the bucket ids stay fixed.
    """
    sums = ({running_sum: running_name} if isinstance(running_sum, str)
            else dict(zip(running_sum, running_name)))
    spark: SparkSession = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = stage("numbered", df.repartitionByRange(n_buckets, *order)
                     .withColumn("_bucket", F.spark_partition_id()))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                            *[F.sum(c).alias(f"_sum_{c}") for c in sums])
    # One row per bucket: a running total over this tiny table needs no partitioning.
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_row_offset"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(prior), F.lit(0)).alias(f"_offset_{c}") for c in sums])
    within = Window.partitionBy("_bucket").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.withColumns({"_rn": F.row_number().over(within)}
                               | {running: F.sum(c).over(so_far) for c, running in sums.items()})
    out = out.join(F.broadcast(offsets), "_bucket")
    out = out.withColumns({name: (F.col("_row_offset") + F.col("_rn")).cast("long")}
                          | {running: F.col(running) + F.col(f"_offset_{c}") for c, running in sums.items()})
    return out.drop("_bucket", "_rn", "_row_offset", *[f"_offset_{c}" for c in sums])


def seeded_sample(df: DataFrame, n: int, hash_col: Column, tie_break: Sequence[Column]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the smallest by a seeded hash of the key.

    Every row can be chosen, and the choice depends only on the seed and the
    row's key, never on partitioning. It plans as a per-partition top-n merged
    once, so no full sort happens.
    """
    return df.withColumn("_sample_rank", hash_col).orderBy(
        F.col("_sample_rank"), *tie_break).limit(n).drop("_sample_rank")

