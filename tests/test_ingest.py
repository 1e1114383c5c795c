"""The line parsers against a row-by-row Python statement of their rules, on whole tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

import brute
from sluice.plans import cars, movies, stocks

# sf0.1 runs too when SLUICE_LARGE_TESTS is set.
SCALES = ["sf0.001", "sf0.01", "odd"] + (["sf0.1"] if os.environ.get("SLUICE_LARGE_TESTS") else [])


def _folder(data_dir, scale):
    return str(data_dir / scale)


def _landing(data_dir, scale, table):
    return pd.read_parquet(f"{_folder(data_dir, scale)}/{table}.parquet")


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _compare(got_rows, expected: dict[int, dict], columns):
    got = {r["line_id"]: r for r in got_rows}
    assert set(got) == set(expected)
    for line_id, exp in expected.items():
        row = got[line_id]
        for c in columns:
            assert _same(row[c], exp[c]), (line_id, c, row[c], exp[c])


def _expected_json(landing: pd.DataFrame, kinds) -> dict[int, dict]:
    out = {}
    for line_id, value in zip(landing["line_id"], landing["value"]):
        parsed = brute.parse_json_line(value, kinds)
        if parsed is not None:
            out[int(line_id)] = parsed
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_cars_ingest_matches_rules(spark, data_dir, scale):
    landing = _landing(data_dir, scale, "car_json")
    expected = _expected_json(landing, brute.CAR_KINDS)
    got = cars.cars_json_ingest(spark, _folder(data_dir, scale)).collect()
    _compare([r.asDict() for r in got], expected, [*brute.CAR_KINDS, "corrupt"])
    assert any(e["corrupt"] for e in expected.values())


@pytest.mark.parametrize("scale", SCALES)
def test_movies_ingest_matches_rules(spark, data_dir, scale):
    landing = _landing(data_dir, scale, "movie_json")
    expected = _expected_json(landing, brute.MOVIE_KINDS)
    got = movies.movies_json_ingest(spark, _folder(data_dir, scale)).collect()
    _compare([r.asDict() for r in got], expected, [*brute.MOVIE_KINDS, "corrupt"])


@pytest.mark.parametrize("scale", SCALES)
def test_more_cars_borrowed_schema_matches_rules(spark, data_dir, scale):
    landing = _landing(data_dir, scale, "more_car_json")
    expected = _expected_json(landing, brute.CAR_KINDS)
    got = cars.more_cars_borrowed_schema(spark, _folder(data_dir, scale)).collect()
    _compare([r.asDict() for r in got], expected, [*brute.CAR_KINDS, "corrupt"])


@pytest.mark.parametrize("scale", SCALES)
def test_stocks_ingest_matches_rules(spark, data_dir, scale):
    landing = _landing(data_dir, scale, "stock_csv")
    expected = {}
    for line_id, line_no, value in zip(landing["line_id"], landing["line_no"], landing["value"]):
        parsed = brute.parse_stock_line(int(line_no), value)
        if parsed is not None:
            expected[int(line_id)] = parsed
    got = stocks.stocks_csv_ingest(spark, _folder(data_dir, scale)).collect()
    _compare([r.asDict() for r in got], expected, ["symbol", "date", "price", "corrupt"])


@pytest.mark.parametrize("scale", SCALES)
def test_release_dates_match_rules(spark, data_dir, scale):
    landing = _landing(data_dir, scale, "movie_json")
    expected = {}
    for line_id, value in zip(landing["line_id"], landing["value"]):
        try:
            obj = brute.one_object(value)
        except brute.Bad:
            continue
        text = obj.get("Release_Date")
        if isinstance(text, str):
            date, pattern = brute.release_date(text)
            expected[int(line_id)] = {"release_text": text, "pattern": pattern, "release_date": date}
    got = movies.movies_release_dates(spark, _folder(data_dir, scale)).collect()
    _compare([r.asDict() for r in got], expected, ["release_text", "pattern", "release_date"])
    assert all(e["release_date"] is None or e["release_date"].year <= 2029 for e in expected.values())


def test_counts_do_not_depend_on_columns_read(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    parsed = cars.cars_drop_malformed(spark, folder)
    assert parsed.count() == len(parsed.collect()) == parsed.select("Name").count()
    rows = cars.cars_row_count(spark, folder).first()["rows"]
    assert rows == cars.cars_json_ingest(spark, folder).count()


@pytest.mark.parametrize("scale", SCALES)
def test_inferred_schemas_match_rules(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    for table, job in (("car_json", cars.cars_inferred_schema), ("movie_json", movies.movies_inferred_schema)):
        expected = brute.infer_types(_landing(data_dir, scale, table)["value"])
        got = [tuple(r) for r in job(spark, folder).orderBy("position").collect()]
        assert got == [(i, k, t) for i, (k, t) in enumerate(expected.items(), start=1)]


@pytest.mark.parametrize("scale", SCALES)
def test_row_counts_equal_parsed_rows(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    for count_job, ingest_job in (
        (cars.cars_row_count, cars.cars_json_ingest),
        (movies.movies_row_count, movies.movies_json_ingest),
        (stocks.stocks_row_count, stocks.stocks_csv_ingest),
    ):
        assert count_job(spark, folder).first()["rows"] == len(ingest_job(spark, folder).collect())
