"""Revisions, stale flags, rank tests and withdrawn files against reference SQL or a file-by-file replay."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import assert_same, normalized_rows
from tiffin.plans import factors, loads, revisions, vehicles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (factors.run_delivery_time_factors, factors.DELIVERY_TIME_FACTORS_SQL),
    (loads.run_withdraw_landing_files, loads.WITHDRAW_LANDING_FILES_SQL),
    (vehicles.run_vehicle_like_for_like, vehicles.VEHICLE_LIKE_FOR_LIKE_SQL)], ids=["factors", "withdraw", "vehicles"])
def test_result_matches_sql(spark, data_root, scale, run, sql):
    assert_same(run(spark, f"{data_root}/{scale}"), sql, f"{data_root}/{scale}", digits=7)


def _day_figures(current):
    days = defaultdict(list)
    for day, minutes in current.values():
        days[day].append(minutes)
    figures = {}
    for day, minutes in days.items():
        timed = [m for m in minutes if m is not None]
        mean = (Decimal(sum(timed)) / len(timed)).quantize(Decimal("0.1"), ROUND_HALF_UP) if timed else None
        figures[day] = len(minutes), None if mean is None else float(mean)
    return figures


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revisions_equal_a_replay_file_by_file(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    files = [r[0] for r in duckdb.sql(f"SELECT file_path FROM '{tables}/landing_files.parquet' "
                                      "WHERE file_path LIKE '%.csv' ORDER BY modified_at, file_path").fetchall()]
    want, current, before = [], {}, {}
    for rank, path in enumerate(files, start=1):
        sql = loads.layers_sql("SELECT order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER), delivery_time_min "
                               "FROM silver_core", "landing_file = '" + path.replace("'", "''") + "'")
        con = duckdb.connect()
        for name in ("delivery_orders", "landing_files", "restaurant_listings", "order_reviews"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
        current |= {i: (day, minutes) for i, day, minutes in con.execute(sql).fetchall()}
        after = _day_figures(current)
        for day in before.keys() | after.keys():
            old, new = before.get(day, (0, None)), after.get(day, (0, None))
            if old != new:
                want.append((day, rank, path, new[0], old[0], new[1], old[1]))
        before = after
    got = [tuple(r) for r in revisions.run_daily_summary_revisions(spark, tables).collect()]
    assert normalized_rows(got) == normalized_rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_flags_are_those_of_the_replay(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    columns = ["order_id", "_source_file", "is_distance_outlier", "is_delivery_time_outlier"]
    loaded = {r[0]: tuple(r) for r in loads.run_replay_daily_batches(spark, tables).select(columns).collect()}
    rebuilt = {r[0]: tuple(r) for r in loads.run_silver_orders(spark, tables).select(columns).collect()}
    want = sorted((*loaded[i], *rebuilt[i][2:]) for i in loaded if loaded[i] != rebuilt[i])
    got = revisions.run_stale_outlier_flags(spark, tables).select(
        *columns, "rebuilt_distance_outlier", "rebuilt_delivery_time_outlier")
    assert sorted(map(tuple, got.collect())) == want


def test_effects_without_any_spread(spark):
    rows = spark.createDataFrame([(5, "a"), (5, None), (None, "b")], "minutes int, level string")
    stage = loads.Warehouse.fresh(spark, "effects").stage
    assert [tuple(r) for r in factors.condition_effects(rows, "minutes", ["level"], stage).collect()] == [("level", 2, 2, None, None)]
    nothing = factors.condition_effects(rows.limit(0), "minutes", ["level"], stage)
    assert [tuple(r) for r in nothing.collect()] == [("level", 0, 0, None, None)]


def test_files_withdrawn_one_by_one_stay_away(spark, sf001):
    files = [r[0] for r in duckdb.sql(f"SELECT landing_file FROM '{sf001}/delivery_orders.parquet' WHERE landing_file "
                                      "LIKE '%.csv' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2").fetchall()]
    jobs = loads.table_loads(spark, sf001, "one-by-one")
    jobs.full_load()
    for path in [*files, files[0], "landing/orders/never.csv"]:
        silver = jobs.withdraw_files(spark.createDataFrame([(path,)], "file_path string"))
    together = loads.run_withdraw_landing_files(spark, sf001, files)
    assert normalized_rows(map(tuple, silver.collect())) == normalized_rows(map(tuple, together.collect()))
    summary = normalized_rows(map(tuple, jobs.incremental_run().collect()))  # nothing is new to this run
    assert sum(r[1] for r in summary) >= silver.count()
    assert {r[0] for r in summary} == {None if d is None else int(d.strftime("%Y%m%d"))
                                       for d, in silver.select("order_date").distinct().collect()}
    assert jobs.bronze_orders().where(F.col("_source_file").isin(files)).isEmpty()
