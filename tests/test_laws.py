"""Jobs whose results are not fixed by SQL: checked by their laws or by a brute-force run."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tiffin.plans import loads, reports
from tiffin.plans.layers import DeliveryLayers, layers_sql
from tiffin.plans.pipelines import DeliveryLoads, TableOrderSource
from tiffin.sources import tables as TB
from tiffin.sources.warehouse import Warehouse


def test_replay_equals_one_run_per_file(spark, sf001):
    """The vectorized replay equals running the incremental load file by file."""
    listing = TB.read_table(spark, sf001, TB.LANDING)
    files = [r["file_path"] for r in listing.where(F.col("file_path").endswith(".csv"))
             .orderBy("modified_at", "file_path").collect()]
    arrived: list = []
    jobs = DeliveryLoads(
        spark, Warehouse.fresh(spark, "replay-check"), TableOrderSource(TB.landed_order_rows(spark, sf001)),
        listing=lambda: listing.where(F.col("file_path").isin(arrived)),
        reviews=lambda: TB.read_table(spark, sf001, TB.REVIEWS),
        restaurants=lambda: TB.read_table(spark, sf001, TB.RESTAURANTS))
    for path in files:
        arrived.append(path)
        batch, new_files, batch_id = jobs.incremental_bronze()
        jobs.incremental_silver(batch.drop("_batch_id"))
        jobs.record_files(new_files, batch_id)
    cols = loads.REPLAY_COLUMNS
    want = sorted((tuple(r) for r in jobs.wh.read("silver_orders").select(*cols).collect()), key=repr)
    got = sorted((tuple(r) for r in loads.run_replay_daily_batches(spark, sf001).select(*cols).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5]
        for a, b in zip(g[5:], w[5:]):
            assert (a is None and b is None) or abs(a - b) < 1e-12


def _silver_with_city(tables):
    return duckdb.sql(layers_sql(
        "SELECT r.city, o.delivery_time_min FROM silver_core o "
        "LEFT JOIN silver_restaurants r ON r.restaurant_id = o.restaurant_id"),
        connection=_con(tables)).fetchall()


def _con(tables):
    import glob
    import os
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_percentiles_within_rank_error(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    groups: dict = {}
    for city, value in _silver_with_city(tables):
        groups.setdefault(city, []).append(value)
    got = reports.run_approx_delivery_time_percentiles(spark, tables).collect()
    assert {r["city"] for r in got} == set(groups)
    for r in got:
        values = groups[r["city"]]
        assert r["orders"] == len(values)
        ordered = sorted(v for v in values if v is not None)
        n = len(ordered)
        for p, name in [(0.5, "p50_delivery_time_min"), (0.9, "p90_delivery_time_min"),
                        (0.99, "p99_delivery_time_min")]:
            if n == 0:
                assert r[name] is None
                continue
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(ordered) if v == r[name]]
            assert positions and min(abs(k - target) for k in positions) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_restaurants_estimate_within_five_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = dict(duckdb.sql(layers_sql(
        "SELECT order_date, count(DISTINCT restaurant_id) FROM silver_core "
        "WHERE order_date IS NOT NULL GROUP BY 1"), connection=_con(tables)).fetchall())
    got = reports.run_approx_distinct_restaurants_per_day(spark, tables).collect()
    assert {r["order_date"] for r in got} == set(exact)
    for r in got:
        assert abs(r["restaurants_estimate"] - exact[r["order_date"]]) <= 0.05 * exact[r["order_date"]]


def test_sample_reviews_exact_size_distinct_and_stable(spark, sf01):
    first = reports.run_sample_reviews(spark, sf01).collect()
    assert len(first) == 10 and len({r["review_id"] for r in first}) == 10
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = reports.run_sample_reviews(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r["review_id"] for r in again) == sorted(r["review_id"] for r in first)
    silver = {r["review_id"]: r for r in DeliveryLayers(spark, sf01).silver_reviews.collect()}
    for r in first:
        s = silver[r["review_id"]]
        assert s["review_text_clean"] and (r["review_text"], r["liked"]) == (s["review_text"], s["liked"])


def test_results_do_not_depend_on_partition_count(spark, sf01):
    base = sorted((tuple(r) for r in loads.run_daily_summary(spark, sf01).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted((tuple(r) for r in loads.run_daily_summary(spark, sf01).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_root, scale):
    from tiffin.plans import profiling
    tables = f"{data_root}/{scale}"
    row = profiling.run_approx_quartiles(spark, tables).first()
    for col in ("distance_km", "delivery_time_min"):
        values = sorted(v for (v,) in duckdb.sql(
            f"SELECT {col} FROM '{tables}/delivery_orders.parquet' "
            f"WHERE landing_file LIKE '%.csv' AND {col} IS NOT NULL").fetchall())
        n = len(values)
        for p in (0.25, 0.75):
            got = row[f"{col}_p{int(p * 100)}"]
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(k - math.ceil(p * n)) for k in positions) <= 0.01 * n
