"""Load profiles from stored summaries against the rows themselves."""

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from frames import duck
from tiffin.plans import loads

ARRIVALS = """
SELECT CAST(f.modified_at AS DATE) AS day, o.landing_file IS NOT NULL AS has_row, distance_km,
       CAST(delivery_time_min AS DOUBLE), restaurant_id
FROM landing_files f LEFT JOIN delivery_orders o ON o.landing_file = f.file_path WHERE f.file_path LIKE '%.csv'"""


def check(profile, tables_dir):
    rows = duck(ARRIVALS, tables_dir)[1]
    got = {(r["last_day"], r["window_days"]): r for r in profile.collect()}
    assert got.keys() == {(day, n) for day in {r[0] for r in rows} for n in (1, 7, 28)}
    for (day, n), found in got.items():
        inside = [r for r in rows if r[1] and day - dt.timedelta(n) < r[0] <= day]
        assert found["rows"] == len(inside)
        for nth, column in ((2, "distance_km"), (3, "delivery_time_min")):
            values = sorted(r[nth] for r in inside if r[nth] is not None)
            for p in (0.25, 0.75):
                value = found[f"{column}_p{round(100 * p)}"]
                if not values:
                    assert value is None
                    continue
                target, slack = math.ceil(p * len(values)), 0.01 * len(values)
                first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
                assert first <= last and first - slack <= target <= last + slack
        restaurants = len({r[4] for r in inside} - {None})
        assert abs(found["restaurants_estimate"] - restaurants) <= 0.05 * restaurants


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_describes_the_rows_of_each_window(spark, data_root, scale):
    check(loads.run_rolling_load_profile(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}")


def test_summaries_of_several_loads_merge_without_order_rows(spark, sf001):
    jobs = loads.table_loads(spark, sf001, "two-loads")
    for later in (False, True):
        half = jobs.listing().where((F.crc32("file_path") % 2 == 1) == F.lit(later))
        _, files, batch = jobs.incremental_bronze(half)
        jobs.record_files(files, batch)
    profile = jobs.load_profile()
    assert not any("bronze_orders" in path for path in profile.inputFiles())
    check(profile, sf001)


def test_nothing_landed_gives_an_empty_profile(spark, sf001):
    jobs = loads.table_loads(spark, sf001, "no-loads")
    assert jobs.load_profile().isEmpty()


def test_many_partitions_are_written_whole_without_a_sort(spark):
    from tiffin.sources.warehouse import OPEN_PARTITIONS, Warehouse, unsorted_partitions
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with unsorted_partitions(spark):
        assert int(spark.conf.get(setting)) == OPEN_PARTITIONS
    assert spark.conf.get(setting) == before
    rows = spark.range(0, 300, 1, 1).selectExpr("id", f"id % {OPEN_PARTITIONS + 20} AS part")  # more than stay open
    stored = Warehouse.fresh(spark, "partitions").overwrite("rows", rows, "part")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
