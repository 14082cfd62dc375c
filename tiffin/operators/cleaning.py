"""Column statistics and the cleaning steps that use them.

Statistics (quartile fences, minimum and maximum) are global aggregates that
come back as a handful of scalars; they are applied as literals, which lets
Catalyst fold them into the projection and push outlier filters down.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.quantiles import exact_lower_quantiles

#: Fence width in interquartile ranges (Tukey's rule).
IQR_MULTIPLIER = 1.5


def iqr_fences(df: DataFrame, columns: Sequence[str]) -> dict:
    """Exact quartile fences per column: ``{column: (q1, q3, lo, hi)}``, NULLs ignored.

    Quartiles are the smallest values with at least 25% / 75% of the non-NULL
    values at or below them; a column without values gets ``None`` bounds.
    """
    return fences_from_quartiles(exact_lower_quantiles(df, columns, [0.25, 0.75]), columns)


def fences_from_quartiles(q: dict, columns: Sequence[str]) -> dict:
    """``{column: (q1, q3, lo, hi)}`` from ``{(column, p): value}`` quartiles."""
    out = {}
    for c in columns:
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        if q1 is None or q3 is None:
            out[c] = (None, None, None, None)
            continue
        q1, q3 = float(q1), float(q3)
        iqr = q3 - q1
        out[c] = (q1, q3, q1 - IQR_MULTIPLIER * iqr, q3 + IQR_MULTIPLIER * iqr)
    return out


def flag_outside(df: DataFrame, bounds: Mapping[str, tuple], names: Mapping[str, str]) -> DataFrame:
    """Add boolean flags: true strictly below lo or above hi, NULL for a NULL value.

    ``bounds`` maps a column to ``(lo, hi)``; ``names`` maps it to the flag column.
    """
    cols = {}
    for c, flag in names.items():
        lo, hi = bounds.get(c, (None, None))
        value = F.col(c)
        if lo is None or hi is None:
            # No fences means the measure had no values at all.
            cols[flag] = F.lit(None).cast("boolean")
        else:
            cols[flag] = (value < F.lit(float(lo))) | (value > F.lit(float(hi)))
    return df.withColumns(cols)


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict:
    """Minimum, maximum and non-NULL count per column in one pass: ``{column: (min, max, n)}``."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"), F.count(c).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"mn{i}"], row[f"mx{i}"], row[f"n{i}"]) for i, c in enumerate(columns)}


def minmax_normalize(df: DataFrame, ranges: Mapping[str, tuple], suffix: str = "_norm",
                     guarded: bool = True) -> DataFrame:
    """Add ``<c>_norm = (c - min) / (max - min)``.

    Guarded (the default): when the range is empty (all NULL) or constant (max
    equals min) the whole column is 0.0, NULL inputs included, instead of a
    division by zero. Unguarded, such a column is NULL (a safe division).
    """
    cols = {}
    for c, rng in ranges.items():
        mn, mx = rng[0], rng[1]
        if not guarded and (mn is None or mx is None or mn == mx):
            zero = F.lit(0.0)
            cols[f"{c}{suffix}"] = F.try_divide(F.col(c).cast("double") - F.lit(mn).cast("double"), zero)
        elif mn is None or mx is None or mn == mx:
            cols[f"{c}{suffix}"] = F.lit(0.0)
        else:
            span = float(mx) - float(mn)
            cols[f"{c}{suffix}"] = (F.col(c).cast("double") - F.lit(float(mn))) / F.lit(span)
    return df.withColumns(cols)


def null_fractions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the fraction (0 to 1) of NULLs in each column; no row for empty input."""
    n = F.count(F.lit(1))
    aggs = [(F.sum(F.col(c).isNull().cast("long")) / n).alias(c) for c in columns]
    return df.agg(n.alias("_rows"), *aggs).where(F.col("_rows") > 0).select(*columns)
