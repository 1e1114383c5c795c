"""Estimates learn from other rows only."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sluice.operators.estimate import estimate_from_others
from sluice.plans import cars

ROWS = "id long, a double, b long, kind string, y double"


def estimates(spark, rows):
    found = estimate_from_others(spark.createDataFrame(rows, ROWS), "y", ["a", "b"], {"kind": ["u"]})
    return {r.id: r.estimate for r in found.collect()}


def test_own_value_and_that_of_equal_rows_dont_count(spark):
    pick = random.Random(3)  # figures made up for the test
    rows = []
    for i in range(60):
        a, b, kind = pick.choice([None, *range(9)]), pick.randint(0, 5), pick.choice(["u", "v", None])
        rows.append((i, None if a is None else float(a), b, kind, 3.0 * (a or 4) - b + (kind == "u")))
    rows += [(60, *rows[0][1:4], 50.0), (61, None, None, None, 9.0), (62, 1.0, 1, "u", None)]
    before = estimates(spark, rows)
    assert before.keys() == set(range(63)) and [i for i, e in before.items() if e is None] == [61]
    changed = [(*r[:4], None if r[0] else 1e4) if r[1:4] == rows[0][1:4] else r for r in rows]
    after = estimates(spark, changed)
    same = [r[0] for r in rows if r[1:4] == rows[0][1:4]]
    assert [after[i] for i in same] == pytest.approx([before[i] for i in same], abs=1e-5)
    assert any(abs(after[i] - before[i]) > 1 for i in range(60) if i not in same)
    # A fit on all other rows gives the same estimate.
    without = estimates(spark, [(*r[:4], None) if r[0] in same else r for r in rows])
    assert without[same[0]] == pytest.approx(before[same[0]], abs=1e-5)


def test_few_rows(spark):
    assert estimates(spark, []) == {}
    assert estimates(spark, [(1, 2.0, 3, "u", 5.0), (2, 2.0, 3, "u", 6.0)]) == {1: None, 2: None}
    found = estimates(spark, [(1, 2.0, 3, "u", 5.0), (2, 4.0, 3, "v", 6.0), (3, 1.0, None, None, None)])
    assert found[1] == pytest.approx(6, abs=0.01) and found[2] == pytest.approx(5, abs=0.01) and 5 < found[3] < 6


def test_fuel_estimates_beat_the_mean(spark, data_dir):
    found = cars.cars_fuel_estimates(spark, str(data_dir / "sf0.01")).where("Miles_per_Gallon IS NOT NULL AND estimate IS NOT NULL")
    mean = found.agg(F.avg("Miles_per_Gallon")).first()[0]
    own, plain = found.agg(F.avg(F.abs(F.col("estimate") - F.col("Miles_per_Gallon"))), F.avg(F.abs(F.col("Miles_per_Gallon") - mean))).first()
    assert own < 0.6 * plain
