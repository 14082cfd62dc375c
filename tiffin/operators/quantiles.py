"""Exact and approximate discrete quantiles of numeric columns.

An exact quantile is the smallest value v with at least p of the non-NULL values
at or below it (the value at rank ceil(p * n)). No column is sorted: each pass is one
distributed aggregate that counts the values in equal bins of the range that holds
the target rank, and the next pass looks only between the least and the greatest value of
the bin it fell into. The search ends when these two are equal, so a value shared by
very many rows costs nothing extra. What reaches the driver is the bins' counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins in which each pass counts the values of a range.
BINS = 1024


def _target_rank(p: float, n: int) -> int:
    return max(1, math.ceil(Fraction(str(p)) * n))


def exact_lower_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], bins: int = BINS) -> dict:
    """Exact discrete quantiles: ``{(column, p): value or None}``."""
    return quantiles_from_counts(measure_values(df, columns).withColumn("count", F.lit(1)), columns, probs, bins)


def measure_values(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """One row (m = column index, v = value) for each non-NULL value, with the columns ``keep``."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(columns)])).alias("e")).select(*keep, "e.m", "e.v").where(F.col("v").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str], *by: str) -> DataFrame:
    """Mergeable exact summary: (m = column index, v = value, count) for non-NULL values, for each group ``by``."""
    return measure_values(df, columns, *by).groupBy("m", "v", *by).count()


def quantiles_from_counts(counts: DataFrame, columns: Sequence[str], probs: Sequence[float],
                          bins: int = BINS) -> dict:
    """Exact quantiles ``{(column, p): value or None}`` of values given as (m, v, count) rows."""
    found = running_quantiles(counts.withColumn("step", F.lit(0)), [0], columns, probs, bins)
    return {(c, p): value for (_, c, p), value in found.items()}


def running_quantiles(counts: DataFrame, steps: Sequence[int], columns: Sequence[str], probs: Sequence[float],
                      bins: int = BINS) -> dict:
    """Exact quantiles over all rows up to each step: ``{(step, column, p): value or None}``.

    ``counts`` has rows (step, m, v, count). All steps are searched together, so the number
    of passes depends on the values' spread, not on the number of steps.
    """
    steps = np.sort(np.array(steps, np.int64))
    result = {(int(k), c, p): None for k in steps for c in columns for p in probs}
    v = F.col("v")
    # Infinite and NaN values sort around the finite ones and have no place on a scale.
    kind = F.when(F.isnan(v), 3).when(v == math.inf, 2).when(v == -math.inf, 0).otherwise(1)
    every = [(i, p, None) for i in range(len(steps)) for p in probs]
    ranges = [(m, F.col("m") == m, kind, every) for m in range(len(columns))]
    while ranges:
        place = F.coalesce(*[F.when(inside, F.struct(F.lit(j).alias("range"), at.cast("int").alias("bin")))
                             for j, (_, inside, at, _) in enumerate(ranges)])
        tallies = (counts.select("step", "v", "count", place.alias("place")).where(F.col("place").isNotNull())
                   .groupBy("place.range", "place.bin", "step")
                   .agg(F.sum("count").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).toPandas())
        narrower: dict = {}
        for j, tally in tallies.groupby("range"):
            m, _, _, targets = ranges[j]
            places, nth = np.unique(tally["bin"], return_inverse=True)
            upto = np.zeros((len(steps), len(places)), np.int64)
            np.add.at(upto, (np.searchsorted(steps, tally["step"]), nth), tally["n"])
            upto = upto.cumsum(axis=0).cumsum(axis=1)
            edges = tally.groupby("bin").agg({"low": "min", "high": "max"}).to_numpy()
            for i, p, need in targets:
                if not upto[i, -1]:
                    continue
                need = need or _target_rank(p, int(upto[i, -1]))
                at = int(np.searchsorted(upto[i], need))
                low, high = map(float, edges[at])
                if low < high:
                    narrower.setdefault((m, low, high), []).append((i, p, need - int(upto[i, at - 1] if at else 0)))
                else:
                    result[int(steps[i]), columns[m], p] = low
        ranges = [(m, (F.col("m") == m) & v.between(low, high), _bin(v, low, high, bins), targets)
                  for (m, low, high), targets in narrower.items()]
    return result


def _bin(v: Column, low: float, high: float, bins: int) -> Column:
    """Equal bins from low to high; halves keep the widest ranges finite."""
    half = high / 2 - low / 2
    if not half:  # neighbours of zero
        return (v > low).cast("int")
    return F.least(F.floor((v / 2 - low / 2) / half * bins), F.lit(bins - 1))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     rank_error: float = 0.01) -> DataFrame:
    """One-row frame of sketch estimates ``<column>_p<NN>`` within ``rank_error`` of rank.

    The sketch is built per partition and merged, so this is one pass with no
    shuffle of the data. Its accuracy is set with a margin of two over the
    requested rank error.
    """
    accuracy = int(math.ceil(2.0 / rank_error))
    cols = []
    for c in columns:
        arr = F.percentile_approx(F.col(c), list(probs), accuracy)
        for i, p in enumerate(probs):
            cols.append(arr[i].alias(f"{c}_p{round(p * 100):02d}"))
    return df.agg(*cols)
