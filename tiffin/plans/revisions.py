"""How what was published changes as further order files arrive.

Both reports follow the arrival of files without loading them one by one: each order's
versions are laid side by side once, and what every file adds and removes is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.columns import date_key, is_csv_path, parse_local_timestamp, round_half_up
from tiffin.operators.cleaning import flag_outside
from tiffin.operators.dedup import latest_per_key
from tiffin.plans.layers import DeliveryLayers
from tiffin.plans.pipelines import running_fences
from tiffin.schemas import FLAGGED_MEASURES, ORDER_COLUMNS

_VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]


def arrival_ranks(listing: DataFrame) -> DataFrame:
    """(file_path, arrival_rank) of the listed '.csv' files, from 1, by modification time and path."""
    arrival = Window.orderBy("modified_at", "file_path")  # over the files' names alone
    return listing.where(is_csv_path("file_path")).select("file_path", F.row_number().over(arrival).alias("arrival_rank"))


def _versions(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """The row that counts of each order in each file that carries it, with the file's arrival_rank."""
    ranked = rows.join(arrival_ranks(listing).withColumnRenamed("file_path", "landing_file"), "landing_file")
    return latest_per_key(ranked, ["arrival_rank", "order_id"], order_by=_VALUE_COLUMNS)


def daily_summary_revisions(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """One row for each file and day whose order count or mean delivery time the file changed.

    An order counts with its latest row so far, on that row's day; NULL is an order_id and a
    day like any other. A file's row of an order is an addition to its day, and ends with a
    removal from that day by the next file that carries the order. Their sums in order of
    arrival are the day's figures after each file.
    """
    later = Window.partitionBy("order_id").orderBy("arrival_rank")
    minutes = F.col("delivery_time_min").cast("long")
    versions = _versions(rows, listing).select(
        date_key(F.to_date(parse_local_timestamp("order_ts"))).alias("date_key"), minutes.alias("minutes"),
        "arrival_rank", F.lead("arrival_rank").over(later).alias("until"))
    steps = versions.select("date_key", "minutes", F.inline(F.filter(F.array(
        F.struct(F.col("arrival_rank"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("arrival_rank"), F.lit(-1).alias("sign"))), lambda x: x["arrival_rank"].isNotNull())))
    changes = steps.groupBy("date_key", "arrival_rank").agg(
        F.sum("sign").alias("orders"), F.coalesce(F.sum(F.col("sign") * F.col("minutes")), F.lit(0)).alias("minutes"),
        F.coalesce(F.sum(F.when(F.col("minutes").isNotNull(), F.col("sign"))), F.lit(0)).alias("timed"))
    # From here on there is at most one row for each day and file.
    day = Window.partitionBy("date_key").orderBy("arrival_rank")
    so_far = day.rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(so_far) for c in ("orders", "minutes", "timed")}
    figures = changes.select(
        "date_key", "arrival_rank", total["orders"].alias("orders"),
        round_half_up(F.try_divide(total["minutes"], total["timed"])).alias("avg_delivery_time_min"))
    figures = figures.withColumns({
        "previous_orders": F.coalesce(F.lag("orders").over(day), F.lit(0)).cast("long"),
        "previous_avg_delivery_time_min": F.lag("avg_delivery_time_min").over(day)})
    changed = ((F.col("orders") != F.col("previous_orders"))
               | ~F.col("avg_delivery_time_min").eqNullSafe(F.col("previous_avg_delivery_time_min")))
    return figures.where(changed).join(arrival_ranks(listing), "arrival_rank").select(
        "date_key", "arrival_rank", "file_path", "orders", "previous_orders", "avg_delivery_time_min",
        "previous_avg_delivery_time_min")


def stale_outlier_flags(rows: DataFrame, listing: DataFrame, stage) -> DataFrame:
    """Orders whose outlier flags would differ if all tables were built anew.

    Daily loads judge an order by the fences of all rows that had arrived with its last
    file; a rebuild judges it by the fences of all rows. Both look at the order's latest
    row. Orders of the last file that held rows are judged alike and never returned.
    """
    ranked = stage("ranked_rows", rows.join(
        arrival_ranks(listing).select(F.col("file_path").alias("landing_file"), F.col("arrival_rank").alias("_file_rank")),
        "landing_file"))
    fences = running_fences(ranked)
    schema = "_file_rank int, _d_lo double, _d_hi double, _t_lo double, _t_hi double"
    at_load = rows.sparkSession.createDataFrame([(k, *edges) for k, edges in fences.items()], schema)
    current = stage("current_orders", latest_per_key(ranked, "order_id", order_by=["_file_rank", *_VALUE_COLUMNS],
                                                     keep=["_file_rank", "landing_file", *FLAGGED_MEASURES]))
    distance, minutes = F.col("distance_km"), F.col("delivery_time_min")
    flagged = current.join(at_load, "_file_rank").withColumns({
        "is_distance_outlier": (distance < F.col("_d_lo")) | (distance > F.col("_d_hi")),
        "is_delivery_time_outlier": (minutes < F.col("_t_lo")) | (minutes > F.col("_t_hi"))})
    last = fences[max(fences)] if fences else (None,) * 4
    rebuilt = {"distance_km": "rebuilt_distance_outlier", "delivery_time_min": "rebuilt_delivery_time_outlier"}
    both = flag_outside(flagged, {"distance_km": last[:2], "delivery_time_min": last[2:]}, rebuilt)
    differs = [~F.col(FLAGGED_MEASURES[c]).eqNullSafe(F.col(rebuilt[c])) for c in rebuilt]
    return both.where(differs[0] | differs[1]).select(
        "order_id", F.col("landing_file").alias("_source_file"), *FLAGGED_MEASURES, *FLAGGED_MEASURES.values(),
        *rebuilt.values())


def run_daily_summary_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each landed file changed the days' order counts and mean delivery times."""
    lay = DeliveryLayers(spark, tables_dir)
    return daily_summary_revisions(lay.landed_orders, lay.listing)


def run_stale_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that daily loads flagged otherwise than a full rebuild would."""
    lay = DeliveryLayers(spark, tables_dir)
    return stale_outlier_flags(lay.landed_orders, lay.listing, lay.warehouse.stage)
