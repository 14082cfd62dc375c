"""A small two-batch load worked out by hand: full load, one incremental run, and a rerun."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.plans.pipelines import DeliveryLoads, TableOrderSource
from tiffin.schemas import ORDER_FILE_SCHEMA, RESTAURANT_FILE_SCHEMA, REVIEW_FILE_SCHEMA
from tiffin.sources.warehouse import Warehouse

# Made-up orders, reviews and restaurants for this test.
DAY5 = "landing/orders/orders_2024-01-05.csv"
DAY6 = "landing/orders/orders_2024-01-06.csv"
DAY7 = "landing/orders/orders_2024-01-07.csv"
BATCH1 = [
    (1, 2.0, "Clear", "Low", "Morning", "Bike", 10, 1.0, 20, 1, "2024-01-05 08:00:00", DAY5),
    (2, 4.0, None, "High", "Afternoon", "Scooter", 15, 3.0, 30, 2, "2024-01-05 13:30:00", DAY5),
    (3, 6.0, "Rainy", None, "Evening", "Car", 20, None, 40, 1, "2024-01-05 18:15:00", DAY5),
    (4, 8.0, "Foggy", "Medium", None, "Bike", 25, 5.0, 45, 99, "2024-01-05 22:00:00", DAY5),
    (4, 8.0, "Foggy", "Medium", None, "Bike", 25, 5.0, 45, 99, "2024-01-05 22:00:00", DAY5),
    (5, 10.0, "Clear", "Low", "Morning", "Scooter", 30, 9.0, 50, 2, "2024-01-06 07:45:00", DAY6),
    (6, 42.0, "Snowy", "High", "Night", "Car", 10, 2.0, 220, 3, "2024-01-06 21:10:00", DAY6),
    (7, None, "Windy", "Medium", "Evening", "Bike", 20, 4.0, 35, 3, "2024-01-06 19:00:00", DAY6),
]
BATCH2 = [
    (2, 5.0, "Clear", "Low", "Morning", "Bike", 12, 3.0, 25, 2, "2024-01-07 09:00:00", DAY7),
    (8, 7.0, "Rainy", "High", "Night", "Car", 12, None, 55, 1, "2024-01-07 22:30:00", DAY7),
]
REVIEWS = [(1, 1, '  Said "wow", then left ', "Yes"), (2, 2, "Cold", "0"), (3, 3, "GOOD", " Liked "),
           (4, 4, "Unsure", "maybe"), (5, 6, "Very late", "not liked")]
RESTAURANTS = [(1, "Alder", "Northport", "Thai", 40, "Yes", 2, 4.5, 120),
               (2, "Birch", "Northport", "Italian", 60, "No", 3, 4.5, 80),
               (3, "Cedar", "Southport", "Thai", 25, "Yes", 1, 3.9, 15)]


def _listing(spark, files):
    base = dt.datetime(2024, 1, 6, 1, 0, 0)
    rows = [(p, 100, base + dt.timedelta(days=i)) for i, p in enumerate(files)]
    return spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp")


@pytest.fixture()
def jobs(spark):
    schema = T.StructType(ORDER_FILE_SCHEMA.fields + [T.StructField("landing_file", T.StringType())])
    landed = spark.createDataFrame(BATCH1 + BATCH2, schema)
    state = {"files": [DAY5, DAY6]}
    loads = DeliveryLoads(
        spark, Warehouse.fresh(spark, "golden"), TableOrderSource(landed),
        listing=lambda: _listing(spark, state["files"]),
        reviews=lambda: spark.createDataFrame(REVIEWS, REVIEW_FILE_SCHEMA),
        restaurants=lambda: spark.createDataFrame(RESTAURANTS, RESTAURANT_FILE_SCHEMA))
    loads.state = state
    return loads


def _summary(df):
    return [tuple(r) for r in df.orderBy("date_key").collect()]


def test_two_batches(jobs):
    summary = jobs.full_load()
    assert jobs.row_counts["bronze_orders"] == 8 and jobs.row_counts["silver_orders"] == 7
    assert _summary(summary) == [(20240105, 4, 33.8, 5.0, 66.7), (20240106, 3, 101.7, 26.0, 0.0)]
    rates = jobs.wh.read("profile_null_rates").first().asDict()
    assert rates["distance_km"] == rates["weather"] == rates["traffic_level"] == 0.125
    assert rates["courier_experience_yrs"] == 0.125 and rates["time_of_day"] == 0.25
    assert rates["order_id"] == 0.0
    assert jobs.saved_fences() == {"distance_km": (-5.0, 19.0), "delivery_time_min": (7.5, 67.5)}

    fact = {r["order_id"]: r for r in jobs.wh.read("gold_fact_orders").collect()}
    silver = {r["order_id"]: r for r in jobs.wh.read("silver_orders").collect()}
    expect = {1: (False, False, 0.0, "Thai", 1), 2: (False, False, 0.05, "Italian", 0),
              3: (False, False, 0.1, "Thai", 1), 4: (False, False, 0.15, None, None),
              5: (False, False, 0.2, "Italian", None), 6: (True, True, 1.0, "Thai", 0),
              7: (None, False, None, "Thai", None)}
    for oid, (fd, ft, norm, cuisine, liked) in expect.items():
        s = silver[oid]
        assert (s["is_distance_outlier"], s["is_delivery_time_outlier"]) == (fd, ft)
        assert (s["distance_km_norm"] is None and norm is None) or abs(s["distance_km_norm"] - norm) < 1e-12
        assert (fact[oid]["cuisine"], fact[oid]["liked"]) == (cuisine, liked)
    assert silver[2]["weather"] == "Unknown" and silver[3]["traffic_level"] == "Unknown"

    jobs.state["files"] = [DAY5, DAY6, DAY7]
    summary = jobs.incremental_run()
    assert _summary(summary) == [(20240105, 3, 35.0, 5.3, 100.0), (20240106, 3, 101.7, 26.0, 0.0),
                                 (20240107, 2, 40.0, 6.0, 0.0)]
    assert jobs.bronze_orders().count() == 10
    silver = {r["order_id"]: r for r in jobs.wh.read("silver_orders").collect()}
    assert len(silver) == 8
    assert (silver[2]["distance_km_norm"], silver[8]["distance_km_norm"]) == (0.0, 1.0)
    for oid in (2, 8):
        assert silver[oid]["prep_time_min_norm"] == 0.0 and silver[oid]["courier_experience_yrs_norm"] == 0.0
    dates = {r["order_date"]: (r["day_name"], r["is_weekend"]) for r in jobs.wh.read("gold_dim_date").collect()}
    assert dates == {dt.date(2024, 1, 5): ("Friday", False), dt.date(2024, 1, 6): ("Saturday", True),
                     dt.date(2024, 1, 7): ("Sunday", True)}
    ledger = jobs.ledger()
    assert ledger.where(F.col("batch_id") == 1).select("file_path").collect()[0][0] == DAY7

    before = sorted(tuple(r) for r in jobs.wh.read("silver_orders").collect())
    again = jobs.incremental_run()
    assert _summary(again) == _summary(summary)
    assert sorted(tuple(r) for r in jobs.wh.read("silver_orders").collect()) == before


def test_full_load_twice_gives_same_tables(jobs):
    first = _summary(jobs.full_load())
    silver = sorted(tuple(r) for r in jobs.wh.read("silver_orders").collect())
    assert _summary(jobs.full_load()) == first
    assert sorted(tuple(r) for r in jobs.wh.read("silver_orders").collect()) == silver
    assert jobs.bronze_orders().count() == 8


def test_order_moving_off_its_only_day_empties_that_day(spark):
    # Made-up orders: order 9 is alone on 2024-01-09 and is resent for 2024-01-10.
    day9 = "landing/orders/orders_2024-01-09.csv"
    day10 = "landing/orders/orders_2024-01-10.csv"
    rows = [(9, 3.0, "Clear", "Low", "Morning", "Bike", 10, 1.0, 20, 1, "2024-01-09 08:00:00", day9),
            (10, 4.0, "Clear", "Low", "Morning", "Bike", 10, 1.0, 25, 1, "2024-01-10 08:00:00", day10),
            (9, 3.0, "Clear", "Low", "Morning", "Bike", 10, 1.0, 30, 1, "2024-01-10 09:00:00", day10)]
    schema = T.StructType(ORDER_FILE_SCHEMA.fields + [T.StructField("landing_file", T.StringType())])
    state = {"files": [day9]}
    jobs = DeliveryLoads(
        spark, Warehouse.fresh(spark, "moved"), TableOrderSource(spark.createDataFrame(rows, schema)),
        listing=lambda: _listing(spark, state["files"]),
        reviews=lambda: spark.createDataFrame(REVIEWS, REVIEW_FILE_SCHEMA),
        restaurants=lambda: spark.createDataFrame(RESTAURANTS, RESTAURANT_FILE_SCHEMA))
    assert [r[:2] for r in _summary(jobs.full_load())] == [(20240109, 1)]
    state["files"] = [day9, day10]
    assert [r[:3] for r in _summary(jobs.incremental_run())] == [(20240110, 2, 27.5)]
    assert {r["order_date"] for r in jobs.wh.read("gold_dim_date").collect()} == {dt.date(2024, 1, 10)}
    assert jobs.wh.read("silver_orders").count() == 2
    assert jobs.wh.read("gold_fact_orders").count() == 2


# Made-up orders on nine days, one without a time; the second batch touches two days and moves order 3.
def _many_days():
    day = "landing/orders/orders_2024-02-0{}.csv".format
    first = [(k, 2.0 + k, "Clear", "Low", "Morning", "Bike", 10, 1.0, 20 + k, 1, f"2024-02-0{k} 08:00:00", day(k))
             for k in range(1, 9)] + [(20, 3.0, "Clear", "Low", None, "Bike", 10, 1.0, 25, 1, None, day(8))]
    second = [(3, 9.0, "Rainy", "Low", "Night", "Car", 10, 1.0, 40, 1, "2024-02-09 21:00:00", day(9)),
              (30, 4.0, "Clear", "Low", "Night", "Car", 10, 1.0, 30, 2, "2024-02-09 22:00:00", day(9))]
    return first, second, [day(k) for k in range(1, 10)]


def _tables(jobs):
    return {name: sorted(map(str, jobs.wh.read(name).select(*sorted(jobs.wh.read(name).columns)).collect()))
            for name in ("silver_orders", "gold_fact_orders", "gold_daily_summary", "gold_dim_date")} | {
        "ledger": sorted(r["file_path"] for r in jobs.ledger().collect())}


def test_rerun_after_a_failure_at_any_write_equals_a_clean_run(spark, tmp_path):
    first, second, files = _many_days()
    schema = T.StructType(ORDER_FILE_SCHEMA.fields + [T.StructField("landing_file", T.StringType())])
    landed = spark.createDataFrame(first + second, schema)

    def jobs_at(path, known):
        return DeliveryLoads(
            spark, Warehouse(spark, str(path)), TableOrderSource(landed), listing=lambda: _listing(spark, known),
            reviews=lambda: spark.createDataFrame(REVIEWS, REVIEW_FILE_SCHEMA),
            restaurants=lambda: spark.createDataFrame(RESTAURANTS, RESTAURANT_FILE_SCHEMA))

    jobs_at(tmp_path / "base", files[:8]).full_load()

    def run(name, fail_at):
        """Run on a copy of the loaded tables; the write numbered ``fail_at`` loses its table and stops the run."""
        shutil.copytree(tmp_path / "base", tmp_path / name)
        jobs, writes = jobs_at(tmp_path / name, files), []
        for method in ("overwrite", "append", "replace_partitions"):
            def write(table, *args, _real=getattr(jobs.wh, method), _method=method):
                writes.append(table)
                if len(writes) - 1 == fail_at:
                    if _method == "overwrite":
                        shutil.rmtree(tmp_path / name / table, ignore_errors=True)
                    raise OSError("the write failed")
                return _real(table, *args)
            setattr(jobs.wh, method, write)
        if fail_at is None:
            jobs.incremental_run()
            return _tables(jobs), len(writes)
        with pytest.raises(OSError):
            jobs.incremental_run()
        again = jobs_at(tmp_path / name, files)
        again.incremental_run()
        return _tables(again), len(writes)

    clean, writes = run("clean", None)
    assert len(clean["gold_daily_summary"]) == 9 and any("date_key=None" in r for r in clean["gold_daily_summary"])
    assert len(clean["silver_orders"]) == len(clean["gold_fact_orders"]) == 10
    for number in range(writes):
        assert run(f"failed-{number}", number)[0] == clean, number


def test_no_new_file_on_a_fresh_warehouse(jobs):
    jobs.wh.append("processed_files", jobs.spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 8), 0) for p in (DAY5, DAY6)], "file_path string, processed_at timestamp, batch_id long"))
    appended, new_files, batch_id = jobs.incremental_bronze()
    assert (appended.count(), batch_id) == (0, None) and "_source_file" in appended.columns
