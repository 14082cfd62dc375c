"""How the order rows that arrive change over time: quartiles and distinct restaurants of recent loads.

Each load keeps a small summary of its rows for every day on which its files arrived.
Summaries merge, so any span of days is answered from them, and old order rows are not
read again. Quartiles come from quantile sketches, whose answers are values that did
arrive; distinct restaurants from HyperLogLog sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.schemas import FLAGGED_MEASURES

#: Size of the quantile sketches: ranks are off by about 0.3 % of the rows, with 99 % confidence.
QUANTILE_SIZE = 1000

#: Binary logarithm of the HyperLogLog registers: counts are off by about 0.8 %.
REGISTERS = 14

WINDOW_DAYS = (1, 7, 28)

SUMMARY_SCHEMA = ("arrived_on date, _batch_id long, rows long, "
                  + "".join(f"{c} binary, " for c in FLAGGED_MEASURES) + "restaurants binary")


def arrival_days(listing: DataFrame) -> DataFrame:
    """(file_path, arrived_on) of listed files: the UTC date of their last modification."""
    return listing.select("file_path", F.to_date("modified_at").alias("arrived_on"))


def arrival_summaries(rows: DataFrame, listing: DataFrame, *by: str) -> DataFrame:
    """Mergeable summary of bronze order rows for each day of arrival, and each group ``by``.

    Repeated rows count. A file that is not listed any more has no day, and takes no part.
    """
    arrived = rows.join(arrival_days(listing).withColumnRenamed("file_path", "_source_file"), "_source_file")
    return arrived.groupBy("arrived_on", *by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), QUANTILE_SIZE).alias(c) for c in FLAGGED_MEASURES],
        F.hll_sketch_agg("restaurant_id", REGISTERS).alias("restaurants"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(c, QUANTILE_SIZE).alias(c) for c in FLAGGED_MEASURES],
        F.hll_union_agg("restaurants").alias("restaurants"))


def rolling_load_profile(summaries: DataFrame, days: DataFrame, windows: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """One row for each day with arrivals and window: what arrived in the ``windows`` days that end with it.

    ``days`` (arrived_on) are the days on which files arrived, with or without rows. A window
    without rows has 0 rows and restaurants; quartiles are NULL where no row has a value.
    """
    lengths = F.array(*[F.lit(int(n)) for n in windows])
    ends = (days.select(F.col("arrived_on").alias("last_day")).where("last_day IS NOT NULL").distinct()
            .withColumn("window_days", F.explode(lengths)))
    # A day counts in every window that ends less than the window's length after it.
    reached = F.sequence("arrived_on", F.date_add("arrived_on", F.col("window_days") - 1))
    inside = (_merged(summaries, "arrived_on").withColumn("window_days", F.explode(lengths))
              .withColumn("last_day", F.explode(reached)).join(ends, ["last_day", "window_days"], "left_semi"))
    found = ends.join(_merged(inside, "last_day", "window_days"), ["last_day", "window_days"], "left")
    quartiles = [F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.lit(p)))
                 .alias(f"{c}_p{round(100 * p)}") for c in FLAGGED_MEASURES for p in (0.25, 0.75)]
    return found.select("last_day", "window_days", F.coalesce("rows", F.lit(0)).alias("rows"), *quartiles,
                        F.coalesce(F.hll_sketch_estimate("restaurants"), F.lit(0)).alias("restaurants_estimate"))
