"""Models against brute-force fits of the same data in numpy and plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tiffin.plans import models
from tiffin.plans.layers import DeliveryLayers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_regression_matches_numpy_least_squares(spark, tables):
    silver = DeliveryLayers(spark, tables).silver_orders
    rows = silver.collect()
    train = [r for r in rows if r["is_distance_outlier"] is False and r["is_delivery_time_outlier"] is False
             and r["delivery_time_min"] is not None and all(r[c] is not None for c in models.NUMERIC_FEATURES)]
    levels = {c: sorted({r[c] for r in train}, key=lambda v: (v is not None, v or "")) for c in models.CATEGORICAL_FEATURES}

    def features(r):
        x = [1.0] + [float(r[c]) for c in models.NUMERIC_FEATURES]
        for c in models.CATEGORICAL_FEATURES:
            x += [1.0 if r[c] == v else 0.0 for v in levels[c][1:]]
        return x
    X = np.array([features(r) for r in train])
    y = np.array([float(r["delivery_time_min"]) for r in train])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    residuals = y - X @ beta
    assert abs(residuals.sum()) < 1e-6 * len(y)
    got = {r["order_id"]: r["predicted_delivery_time_min"] for r in models.run_delivery_time_regression(spark, tables).collect()}
    scored = [r for r in rows if all(r[c] is not None for c in models.NUMERIC_FEATURES)]
    assert len(got) == len(scored)
    for r in scored:
        unseen = any(r[c] not in levels[c] for c in models.CATEGORICAL_FEATURES)
        want = None if unseen else float(np.array(features(r)) @ beta)
        g = got[r["order_id"]]
        assert (g is None) == (want is None)
        if want is not None:
            assert abs(g - want) < 1e-6 * max(1.0, abs(want))


def test_backtest_fits_each_day_to_earlier_days(spark, tables):
    rows = [r for r in DeliveryLayers(spark, tables).silver_orders.collect() if r["order_date"] is not None
            and r["delivery_time_min"] is not None and all(r[c] is not None for c in models.NUMERIC_FEATURES)]
    want = {}
    for day in {r["order_date"] for r in rows}:
        train = [r for r in rows if r["order_date"] < day and r["is_distance_outlier"] is False
                 and r["is_delivery_time_outlier"] is False]
        levels = [{r[c] for r in train} for c in models.CATEGORICAL_FEATURES]
        lowest = [min(v, key=lambda x: (x is not None, x or ""), default=None) for v in levels]
        known = [r for r in rows if r["order_date"] == day
                 and all(r[c] in v for c, v in zip(models.CATEGORICAL_FEATURES, levels))]
        if not (train and known):
            continue

        def features(r):
            return [1.0, *[float(r[c]) for c in models.NUMERIC_FEATURES],
                    *[float(r[c] == x) for c, v, low in zip(models.CATEGORICAL_FEATURES, levels, lowest)
                      for x in v if x != low]]
        y = np.array([float(r["delivery_time_min"]) for r in train])
        beta, *_ = np.linalg.lstsq(np.array([features(r) for r in train]), y, rcond=None)
        actual = np.array([float(r["delivery_time_min"]) for r in known])
        want[day] = (len(train), len(known), np.abs(actual - np.array([features(r) for r in known]) @ beta).mean(),
                     np.abs(actual - y.mean()).mean())
    got = {r["order_date"]: tuple(r)[1:] for r in models.run_delivery_time_backtest(spark, tables).collect()}
    assert got.keys() == want.keys() and want
    for day, figures in want.items():
        assert got[day] == pytest.approx(figures, rel=1e-5), day


def test_naive_bayes_matches_brute_force(spark, tables):
    reviews = DeliveryLayers(spark, tables).silver_reviews.collect()
    word = re.compile(r"[^\W\d_]+")
    train = [r for r in reviews if r["liked"] is not None and r["review_text_clean"] is not None]
    prior = Counter(r["liked"] for r in train)
    counts = {0: Counter(), 1: Counter()}
    for r in train:
        counts[r["liked"]].update(word.findall(r["review_text_clean"]))
    vocab = set(counts[0]) | set(counts[1])
    totals = {c: sum(counts[c].values()) for c in (0, 1)}
    got = {r["review_id"]: r for r in models.run_review_sentiment_classifier(spark, tables).collect()}
    scored = [r for r in reviews if r["review_text_clean"] is not None]
    assert len(got) == len(scored)
    mismatched = 0
    for r in scored:
        s = {}
        for c in (0, 1):
            s[c] = math.log(prior[c] / len(train))
            for t in word.findall(r["review_text_clean"]):
                if t in vocab:
                    s[c] += math.log((counts[c][t] + 1) / (totals[c] + len(vocab)))
        pred = 1 if s[1] >= s[0] else 0
        prob = 1.0 / (1.0 + math.exp(s[0] - s[1]))
        g = got[r["review_id"]]
        if g["predicted_liked"] != pred and abs(s[1] - s[0]) > 1e-9:
            mismatched += 1
        assert abs(g["prob_liked"] - prob) < 1e-6
    assert mismatched == 0


def test_label_agreement_matches_grouping(spark, tables):
    from collections import defaultdict
    lay = DeliveryLayers(spark, tables)
    silver = {r["review_id"]: r for r in lay.silver_reviews.collect()}
    raw = {}
    for r in lay.table("order_reviews").collect():
        key = (r["order_id"] is not None, r["order_id"] or 0, r["review_text"] is not None,
               r["review_text"] or "", r["liked"] is not None, r["liked"] or "")
        if r["review_id"] not in raw or key > raw[r["review_id"]][0]:
            raw[r["review_id"]] = (key, r["liked"])
    preds = {r["review_id"]: r["predicted_liked"] for r in models.run_review_sentiment_classifier(spark, tables).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for rid, (_, label) in raw.items():
        parsed = silver[rid]["liked"]
        g = want[(label, parsed)]
        g[0] += 1
        if rid in preds:
            g[1] += 1
            g[2] += int(parsed is not None and parsed == preds[rid])
    got = {(r["raw_liked"], r["parsed"]): (r["reviews"], r["scored"], r["agreeing"], r["agreement"])
           for r in models.run_review_label_agreement(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (n, scored, agree) in want.items():
        share = agree / scored if key[1] is not None and scored else None
        g = got[key]
        assert g[:3] == (n, scored, agree)
        assert (g[3] is None and share is None) or abs(g[3] - share) < 1e-12
