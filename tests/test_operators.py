"""Operators on small frames built here, against brute-force Python versions."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiffin.operators.dedup import latest_per_key
from tiffin.operators.numbering import global_row_number, seeded_sample
from tiffin.operators.quantiles import approx_quantiles, exact_lower_quantiles, running_quantiles
from tiffin.operators.upsert import upsert
from tiffin.sources.warehouse import Warehouse


def _rank_value(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(1, math.ceil(p * len(vals) - 1e-12))
    return vals[k - 1]


@pytest.mark.parametrize("bins", [1024, 16, 3])
def test_exact_quantiles(spark, bins):
    rng = random.Random(3)
    # A hot value holding a third of the rows, a long tail and NULLs.
    a = [5.0] * 300 + [rng.expovariate(0.1) for _ in range(600)] + [None] * 50
    b = [rng.randint(0, 40) for _ in range(900)] + [None] * 50
    df = spark.createDataFrame(list(zip(a, b)), "a double, b int")
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    got = exact_lower_quantiles(df, ["a", "b"], probs, bins=bins)
    for p in probs:
        assert got[("a", p)] == _rank_value(a, p)
        assert got[("b", p)] == _rank_value(b, p)


def test_exact_quantiles_empty_and_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_lower_quantiles(df, ["a"], [0.25]) == {("a", 0.25): None}
    empty = spark.createDataFrame([], "a double")
    assert exact_lower_quantiles(empty, ["a"], [0.75]) == {("a", 0.75): None}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=60),
       st.sampled_from([0.25, 0.5, 0.75]))
def test_exact_quantiles_property(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "a int")
    assert exact_lower_quantiles(df, ["a"], [p], bins=4)[("a", p)] == _rank_value(values, p)


def test_exact_quantiles_of_extreme_values(spark):
    values = [float("-inf"), -1.7e308, -5.0, 0.0, 5e-324, 3.0, 1.7e308, float("inf"), float("nan"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = exact_lower_quantiles(df, ["a"], [0.1, 0.3, 0.4, 0.6, 0.7, 0.8, 1.0])
    assert [got["a", p] for p in (0.1, 0.3, 0.4, 0.6, 0.7, 0.8)] == [values[i] for i in (0, 2, 3, 5, 6, 7)]
    assert math.isnan(got["a", 1.0])


def test_running_quantiles(spark):
    rng = random.Random(8)
    rows = [(rng.randint(1, 30), 0, round(rng.gauss(0, 40), 2), rng.randint(1, 3)) for _ in range(500)]
    steps = [0, *sorted({r[0] for r in rows})]
    got = running_quantiles(spark.createDataFrame(rows, "step int, m int, v double, count int"), steps, ["x", "y"],
                            [0.25, 0.75], bins=16)
    for k in steps:
        upto = [v for step, _, v, n in rows if step <= k for _ in range(n)]
        for p in (0.25, 0.75):
            assert got[k, "x", p] == _rank_value(upto, p)
            assert got[k, "y", p] is None


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(5)
    values = [rng.lognormvariate(2, 1) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    row = approx_quantiles(df, ["x"], [0.25, 0.75], 0.01).first()
    ordered = sorted(values)
    n = len(values)
    for p, name in [(0.25, "x_p25"), (0.75, "x_p75")]:
        k = ordered.index(row[name]) + 1
        assert abs(k - math.ceil(p * n)) <= 0.01 * n


def test_latest_per_key_same_winner_for_any_partitioning(spark):
    # Made-up versions of the same keys, including a NULL key and NULL ordering values.
    rows = [(k % 5 if k % 11 else None, k % 3 if k % 7 else None, f"v{k % 4}", k) for k in range(200)]
    df = spark.createDataFrame(rows, "key int, o int, s string, payload int")
    results = []
    for parts in (1, 3, 16):
        out = latest_per_key(df.repartition(parts), "key", order_by=["o", "s", "payload"],
                             keep=["o", "s", "payload"], count_versions=["o", "s"])
        results.append(sorted((tuple(r) for r in out.collect()), key=repr))
    assert results[0] == results[1] == results[2]
    want = {}
    for key, o, s, payload in rows:
        cand = (o is not None, o or 0, s, payload)
        if key not in want or cand > want[key][0]:
            want[key] = (cand, (o, s, payload))
    got = {r[0]: (r[1], r[2], r[3]) for r in results[0]}
    assert got == {k: v[1] for k, v in want.items()}


def test_global_row_number_and_running_sum(spark):
    wh = Warehouse.fresh(spark, "numbering")
    rows = [(i % 13, (i * 7) % 5, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, w int")
    out = global_row_number(df, [F.col("a").desc(), F.col("w")], wh.stage, name="rn",
                            running_sum="b", running_name="cum", buckets=6)
    got = sorted((r["rn"], r["w"], r["cum"]) for r in out.collect())
    ordered = sorted(rows, key=lambda r: (-r[0], r[2]))
    cum = 0
    want = []
    for i, (a, b, w) in enumerate(ordered, start=1):
        cum += b
        want.append((i, w, cum))
    assert got == want


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")
    once = upsert(target, source, "k")
    twice = upsert(once, source, "k")
    want = sorted([(1, "a"), (2, "B"), (3, "C"), (None, "N")], key=repr)
    assert sorted((tuple(r) for r in once.collect()), key=repr) == want
    assert sorted((tuple(r) for r in twice.collect()), key=repr) == want


def test_seeded_sample_exact_size_and_stable(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "id int")
    from tiffin.functions.columns import seeded_hash
    one = [r[0] for r in seeded_sample(df.repartition(1), 10, seeded_hash("s", "id"), [F.col("id")]).collect()]
    many = [r[0] for r in seeded_sample(df.repartition(9), 10, seeded_hash("s", "id"), [F.col("id")]).collect()]
    assert len(set(one)) == 10 and sorted(one) == sorted(many)
    small = seeded_sample(df.limit(4), 10, seeded_hash("s", "id"), [F.col("id")]).count()
    assert small == 4


def test_minmax_guarded_and_unguarded(spark):
    from tiffin.operators.cleaning import column_ranges, minmax_normalize
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, None)], "a double, b double")
    ranges = column_ranges(df, ["a", "b"])
    guarded = [tuple(r) for r in minmax_normalize(df, ranges).select("a_norm", "b_norm").collect()]
    assert guarded == [(0.0, 0.0), (1.0, 0.0), (None, 0.0)]
    plain = [tuple(r) for r in minmax_normalize(df, ranges, guarded=False).select("a_norm", "b_norm").collect()]
    assert plain == [(0.0, None), (1.0, None), (None, None)]


def test_register_tables_in_catalog(spark):
    wh = Warehouse.fresh(spark, "catalog")
    wh.overwrite("daily", spark.createDataFrame([(20240101, 3)], "date_key int, total_orders bigint"))
    names = wh.register("food_delivery_test", ["daily"])
    assert names == ["food_delivery_test.daily"]
    assert spark.sql("SELECT total_orders FROM food_delivery_test.daily").first()[0] == 3
    wh.register("food_delivery_test", ["daily"])


def test_order_concentration_by_cuisine(spark):
    from tiffin.plans.reports import order_concentration
    fact = spark.createDataFrame([("Thai",), ("Thai",), ("Lao",), (None,)], "cuisine string")
    out = [tuple(r) for r in order_concentration(fact, Warehouse.fresh(spark, "conc").stage, by="cuisine")
           .orderBy("rank").collect()]
    assert out == [(1, "Thai", 2, 0.5, 0.5), (2, "Lao", 1, 0.25, 0.75), (3, None, 1, 0.25, 1.0)]
