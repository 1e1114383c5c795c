"""Estimate a figure of each row from its other figures, without looking at the row's own value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Penalty on all weights but the constant: one row's worth, so few rows give cautious estimates.
PENALTY = 1.0
# Figures further than this from the median, in quartile distances, count as this far.
FARTHEST = 4.0


def _weighted(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    return reduce(add, [c * float(w) for c, w in zip(columns, weights)])


def _features(df: DataFrame, numbers: Sequence[str], labels: Mapping[str, Sequence[str]]) -> list[Column]:
    """A constant, each number's distance from its median and the square of it, and a 1 per label.

    A missing number counts as the median, a missing label as none of those given.
    """
    quartiles = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75]) for c in numbers]).first()
    features = [F.lit(1.0)]
    for name, cuts in zip(numbers, quartiles):
        low, middle, high = cuts or (0.0, 0.0, 0.0)
        far = (F.col(name).cast("double") - middle) / ((high - low) or 1.0)
        far = F.coalesce(F.greatest(F.least(far, F.lit(FARTHEST)), F.lit(-FARTHEST)), F.lit(0.0))
        features += [far, far * far]
    for name, values in labels.items():
        features += [F.coalesce((F.col(name) == v).cast("double"), F.lit(0.0)) for v in values]
    return features


def estimate_from_others(
    df: DataFrame, target: str, numbers: Sequence[str], labels: Mapping[str, Sequence[str]], name: str = "estimate"
) -> DataFrame:
    """Add column ``name``: what ``target`` should be, judging by ``numbers`` and ``labels``.

    A least-squares fit over the rows that have a target.  Each row's estimate leaves out its own
    target and those of all rows equal to it in every other figure.  That takes no second fit: the
    share that these rows have in their own estimate is known and is taken out.  Null if a row lacks
    all figures, or no other row has a target.

    One pass adds up the products of the features; only these sums, a small matrix, reach the driver.
    """
    known = [*numbers, *labels]
    features = _features(df, numbers, labels)
    size, value = len(features), F.col(target).cast("double")
    # A generator of one row keeps Spark from writing each feature out again wherever it is used.
    rows = df.withColumn("__x", F.explode(F.array(F.array(*features))))
    x = [F.get("__x", F.lit(i)) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = (
        rows.where(F.col(target).isNotNull())
        .agg(*[F.sum(x[i] * x[j]) for i, j in pairs], *[F.sum(c * value) for c in x])
        .first()
    )
    products = np.zeros((size, size))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    n_known = products[0, 0]
    inverse = np.linalg.inv(products + np.diag([1e-9] + [PENALTY] * (size - 1)))
    weights = inverse @ np.array([t or 0.0 for t in sums[len(pairs) :]])

    same = df.where(F.col(target).isNotNull()).groupBy(*[F.col(c).alias(f"__{c}") for c in known])
    same = same.agg(F.count("*").alias("__n"), F.sum(value).alias("__sum"))
    equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in known])
    n, total = F.coalesce("__n", F.lit(0)), F.coalesce("__sum", F.lit(0.0))
    fitted = _weighted(x, weights)
    pull = reduce(add, [c * _weighted(x, row) for c, row in zip(x, inverse)])
    any_figure = reduce(Column.__or__, [F.col(c).isNotNull() for c in known])
    usable = any_figure & (n < float(n_known))
    # Six decimals hide the rounding that taking the own share out leaves.
    estimate = F.when(usable, F.round((fitted - total * pull) / (1 - n * pull), 6))
    return rows.join(same, equal, "left").select(*[F.col(c) for c in df.columns], estimate.alias(name))
