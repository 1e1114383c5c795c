"""Physical plans: column pruning, filter pushdown, one parse per line and no Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from sluice.plans import cars, movies, stocks


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "job", [cars.european_cars, cars.cars_drop_malformed, movies.comedy_total_profit, movies.movies_total_profit]
)
def test_json_parsed_once_and_no_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_parsed_once_with_pushed_header_filter(spark, folder):
    plan = _plan(stocks.stock_symbols(spark, folder))
    assert plan.count("from_csv(") == 1
    assert "NOT (line_no" in plan or "Not(EqualTo(line_no,1))" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(movies.movies_title_gross(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "value" in scan and "line_id" in scan
    assert "landed_at" not in scan and "file_name" not in scan


def test_distinct_aggregates_before_the_shuffle(spark, folder):
    plan = _plan(stocks.stock_symbols(spark, folder))
    assert plan.count("HashAggregate") >= 2


def test_preview_keeps_top_rows_per_task(spark, folder):
    plan = _plan(cars.european_cars_preview(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_only_needed_fields_are_parsed(spark, folder):
    origins = _plan(cars.car_origins(spark, folder))
    assert "Origin" in origins and "Horsepower" not in origins and "_corrupt_record," not in origins
    assert "Release_Date" not in _plan(movies.comedy_total_profit(spark, folder))
