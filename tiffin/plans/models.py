"""Two models trained and applied as Spark jobs.

Delivery-time regression: ordinary least squares of delivery time on the
normalized measures and one-hot order conditions. The data never leaves the
executors: one aggregate pass sums the numbers and their products for each
combination of conditions, which gives the normal equations; their minimum-norm
solution (by a pseudo-inverse of that small matrix) handles collinear features.
Predictions are a Spark expression over the coefficients.

Review sentiment: multinomial naive Bayes with add-one smoothing over word
tokens (maximal runs of Unicode letters). Token counts per class are a
grouped count of the exploded tokens; scoring joins each review's tokens to
the per-token log-probabilities and sums them per review.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.columns import parse_liked
from tiffin.operators.dedup import latest_per_key
from tiffin.plans.layers import DeliveryLayers
from tiffin.sources import tables as TB

#: Numeric regression inputs (already scaled to [0, 1]).
NUMERIC_FEATURES = ["distance_km_norm", "prep_time_min_norm", "courier_experience_yrs_norm"]
#: Categorical regression inputs, one-hot encoded without their lowest level.
CATEGORICAL_FEATURES = ["weather", "traffic_level", "vehicle_type", "time_of_day"]
TARGET = "delivery_time_min"


def _matches(column: str, value: str | None) -> Column:
    return F.col(column).eqNullSafe(F.lit(value))


def feature_columns(levels: dict) -> list:
    """(name, expression) per feature: intercept, numerics, then one indicator per non-base level."""
    feats = [("intercept", F.lit(1.0))]
    feats += [(c, F.col(c).cast("double")) for c in NUMERIC_FEATURES]
    return feats + [(f"{c}={v}", _matches(c, v).cast("double")) for c in CATEGORICAL_FEATURES for v in levels[c][1:]]


def training_sums(silver: DataFrame, *by: str) -> DataFrame:
    """Sums of the numbers and their products over training rows (both flags false, no NULL number).

    There is a row for each combination of category values, and of the columns ``by``; ``sums``
    holds the count, the sums of the numbers and then those of all products. These few
    rows are all that a fit needs.
    """
    train = silver.where((F.col("is_distance_outlier") == F.lit(False))
                         & (F.col("is_delivery_time_outlier") == F.lit(False))).dropna(subset=[TARGET, *NUMERIC_FEATURES])
    numbers = [F.col(c).cast("double") for c in [*NUMERIC_FEATURES, TARGET]]
    terms = [F.lit(1.0), *numbers, *[a * b for a in numbers for b in numbers]]
    return train.groupBy(*by, *CATEGORICAL_FEATURES).agg(F.array(*map(F.sum, terms)).alias("sums"))


def solve_least_squares(combinations: list[tuple], sums: np.ndarray) -> tuple[np.ndarray, dict]:
    """Coefficients and category levels from the combinations of category values and their training sums.

    NULL is a category value like any other, the lowest. Where features are collinear, the solution has the least norm.
    """
    levels = {c: sorted({values[i] for values in combinations}, key=lambda v: (v is not None, v or ""))
              for i, c in enumerate(CATEGORICAL_FEATURES)}
    k = len(NUMERIC_FEATURES)
    # One line for each combination: which indicators are 1 there (the intercept always is).
    ones = np.array([[1.0] + [float(values[i] == v) for i, c in enumerate(CATEGORICAL_FEATURES) for v in levels[c][1:]]
                     for values in combinations]).reshape(len(combinations), -1)
    count, totals = sums[:, 0], sums[:, 1:k + 2]
    crossed = sums[:, k + 2:].sum(axis=0).reshape(k + 1, k + 1)
    mixed = ones.T @ totals
    gram = np.block([[ones.T @ (ones * count[:, None]), mixed[:, :k]], [mixed[:, :k].T, crossed[:k, :k]]])
    coef = np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ np.append(mixed[:, k], crossed[:k, k])
    inner = ones.shape[1]
    return np.concatenate([coef[:1], coef[inner:], coef[1:inner]]), levels  # the intercept, numbers, indicators


def fit_least_squares(silver: DataFrame) -> tuple[list, np.ndarray, dict]:
    """Fit on all training rows; returns (names, coefficients, levels)."""
    rows = training_sums(silver).collect()
    coef, levels = solve_least_squares([tuple(r[c] for c in CATEGORICAL_FEATURES) for r in rows],
                                       np.array([r["sums"] for r in rows]).reshape(len(rows), -1))
    return [n for n, _ in feature_columns(levels)], coef, levels


def predict(silver: DataFrame, coef: np.ndarray, levels: dict) -> DataFrame:
    """Fitted delivery time for every order with non-NULL numbers; NULL for categories unseen in training."""
    value, seen = F.lit(0.0), F.lit(True)
    for (_, expr), b in zip(feature_columns(levels), coef):
        value = value + expr * F.lit(float(b))
    for c in CATEGORICAL_FEATURES:
        known = F.lit(False)
        for v in levels[c]:
            known = known | _matches(c, v)
        seen = seen & known
    return silver.dropna(subset=NUMERIC_FEATURES).select(
        "order_id", F.when(seen, value).alias("predicted_delivery_time_min"))


#: A model as columns: the numbers' weights (the intercept first) and the effect of each category value, named by _level_key.
MODEL_SCHEMA = ("order_date date, training_orders bigint, baseline double, weights array<double>, "
                "effects array<map<string,double>>")


def _level_key(value: str | None) -> str:
    """A map key for a category value; maps take no NULL."""
    return "" if value is None else "=" + value


def daily_models(silver: DataFrame) -> list[tuple]:
    """For each order date the model and the mean of the training rows of all earlier dates; rows of MODEL_SCHEMA.

    The sums of each date are added to those of the dates before it, so no order is read twice.
    """
    dated = silver.where(F.col("order_date").isNotNull())
    of_day: dict = {r[0]: [] for r in dated.select("order_date").distinct().collect()}
    for r in training_sums(dated, "order_date").collect():
        of_day[r["order_date"]].append((tuple(r[c] for c in CATEGORICAL_FEATURES), np.array(r["sums"])))
    models, upto = [], {}
    for day in sorted(of_day):
        if upto:
            sums = np.stack(list(upto.values()))
            coef, levels = solve_least_squares(list(upto), sums)
            k = 1 + len(NUMERIC_FEATURES)
            indicators = iter(coef[k:].tolist())
            effects = [{_level_key(v): next(indicators) if i else 0.0 for i, v in enumerate(levels[c])}
                       for c in CATEGORICAL_FEATURES]
            n, target = sums[:, 0].sum(), sums[:, k].sum()
            models.append((day, int(n), float(target / n), coef[:k].tolist(), effects))
        for values, sums in of_day[day]:
            upto[values] = upto.get(values, 0.0) + sums
    return models


def backtest(silver: DataFrame) -> DataFrame:
    """Per order date: how far predictions from earlier dates alone were off, beside always promising the mean.

    Orders with a NULL number or a category value that no earlier training row had are left out,
    and dates without a predicted order or an earlier training row.
    """
    models = F.broadcast(silver.sparkSession.createDataFrame(daily_models(silver), MODEL_SCHEMA))  # a row for each date
    value = F.col("weights")[0]
    for i, c in enumerate(NUMERIC_FEATURES):
        value = value + F.col("weights")[i + 1] * F.col(c)
    for i, c in enumerate(CATEGORICAL_FEATURES):
        value = value + F.try_element_at(F.col("effects")[i], F.coalesce(F.concat(F.lit("="), c), F.lit("")))
    predicted = (silver.dropna(subset=[TARGET, *NUMERIC_FEATURES]).join(models, "order_date")
                 .withColumn("predicted", value).where(F.col("predicted").isNotNull()))
    return predicted.groupBy("order_date").agg(
        F.first("training_orders").alias("training_orders"), F.count(F.lit(1)).alias("orders"),
        F.avg(F.abs(F.col(TARGET) - F.col("predicted"))).alias("mean_abs_error_min"),
        F.avg(F.abs(F.col(TARGET) - F.col("baseline"))).alias("baseline_mean_abs_error_min"))


def tokens(text_col: str = "review_text_clean"):
    """Maximal runs of Unicode letters, repeats kept."""
    return F.regexp_extract_all(F.col(text_col), F.lit(r"(\p{L}+)"), 1)


def naive_bayes_scores(reviews: DataFrame) -> DataFrame:
    """Train on labelled reviews and score every review with text: predicted label and P(liked)."""
    with_text = reviews.where(F.col("review_text_clean").isNotNull())
    train = with_text.where(F.col("liked").isNotNull())
    priors = {r["liked"]: r["n"] for r in train.groupBy("liked").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(priors.values())
    log_prior = {c: (math.log(priors[c] / total) if priors.get(c) else float("-inf")) for c in (0, 1)}

    train_tokens = train.select("liked", F.explode(tokens()).alias("token"))
    counts = train_tokens.groupBy("token").agg(
        F.count_if(F.col("liked") == 0).alias("n0"), F.count_if(F.col("liked") == 1).alias("n1"))
    totals = counts.agg(F.count(F.lit(1)).alias("v"), F.sum("n0").alias("t0"), F.sum("n1").alias("t1")).first()
    v, t0, t1 = totals["v"] or 0, totals["t0"] or 0, totals["t1"] or 0
    vocab = counts.select(
        "token",
        F.log((F.col("n0") + 1) / F.lit(float(t0 + v))).alias("lp0"),
        F.log((F.col("n1") + 1) / F.lit(float(t1 + v))).alias("lp1"))

    review_tokens = with_text.select("review_id", F.explode(tokens()).alias("token"))
    sums = review_tokens.join(vocab, "token").groupBy("review_id").agg(
        F.sum("lp0").alias("s0"), F.sum("lp1").alias("s1"))
    scored = with_text.select("review_id").join(sums, "review_id", "left").select(
        "review_id",
        (F.lit(log_prior[0]) + F.coalesce("s0", F.lit(0.0))).alias("score0"),
        (F.lit(log_prior[1]) + F.coalesce("s1", F.lit(0.0))).alias("score1"))
    return scored.select(
        "review_id",
        F.when(F.col("score1") >= F.col("score0"), F.lit(1)).otherwise(F.lit(0)).alias("predicted_liked"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("score0") - F.col("score1")))).alias("prob_liked"))


def label_agreement(raw_reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Per raw label spelling: how often the parsed label agrees with the model's prediction.

    ``raw_reviews`` holds one row per review_id with the label as typed;
    ``scores`` the model's predictions. ``agreement`` is the share of scored
    reviews whose parsed label equals the prediction, NULL for spellings that
    parse to no label.
    """
    joined = raw_reviews.select("review_id", F.col("liked").alias("raw_liked"),
                                parse_liked("liked").alias("parsed")).join(
        scores.select("review_id", "predicted_liked"), "review_id", "left")
    agg = joined.groupBy("raw_liked", "parsed").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("predicted_liked").alias("scored"),
        F.count_if(F.col("parsed") == F.col("predicted_liked")).alias("agreeing"))
    return agg.select("raw_liked", "parsed", "reviews", "scored", "agreeing",
                      F.when(F.col("parsed").isNotNull() & (F.col("scored") > 0),
                             F.col("agreeing") / F.col("scored")).alias("agreement"))


def run_delivery_time_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the delivery-time model on clean silver orders and predict every order."""
    silver = DeliveryLayers(spark, tables_dir).silver_orders
    _, coef, levels = fit_least_squares(silver)
    return predict(silver, coef, levels)


def run_delivery_time_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's delivery times as predicted from earlier days only."""
    return backtest(DeliveryLayers(spark, tables_dir).silver_orders)


def run_review_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train naive Bayes on labelled silver reviews and score every review."""
    return naive_bayes_scores(DeliveryLayers(spark, tables_dir).silver_reviews)


def run_review_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of each raw label spelling with the naive Bayes prediction."""
    lay = DeliveryLayers(spark, tables_dir)
    raw = latest_per_key(lay.table(TB.REVIEWS), "review_id", order_by=["order_id", "review_text", "liked"],
                         keep=["order_id", "review_text", "liked"])
    return label_agreement(raw, naive_bayes_scores(lay.silver_reviews))
