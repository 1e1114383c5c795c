"""Jobs that count words and list names, on whole tables."""

from __future__ import annotations

import re
import unicodedata

import pytest

from sluice.operators.projection import rename_columns
from sluice.plans import cars


def test_names_by_origin(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = [tuple(r) for r in cars.cars_distinct_names_by_origin(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(r.Origin, r.Name) for r in cars.more_cars_union(spark, folder).collect()}


def test_headings_with_spaces(spark, data_dir):
    table = cars.cars_report_columns(spark, str(data_dir / "sf0.001"))
    assert table.columns == ["line_id", "Name", "Weight in lbs", "Miles per gallon"]
    assert table.where("`Weight in lbs` > 0").count() > 0
    with pytest.raises(Exception, match="No such"):
        rename_columns(table, {"No such": "x"})
