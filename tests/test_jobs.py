"""Reshaping, combining and export jobs on whole tables, checked against direct statements."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from sluice.operators.projection import UnknownColumnError
from sluice.plans import cars, movies, quarantine, stocks


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_filters_are_exact(spark, folder):
    parsed = cars.parsed_cars(spark, folder).collect()
    eu = {r.line_id for r in parsed if r.Origin == "Europe"}
    us = {r.line_id for r in parsed if r.Origin == "USA"}
    strong = {r.line_id for r in parsed if r.Origin == "USA" and r.Horsepower is not None and r.Horsepower > 150}
    assert {r.line_id for r in cars.european_cars(spark, folder).collect()} == eu
    assert {r.line_id for r in cars.american_cars(spark, folder).collect()} == us
    assert {r.line_id for r in cars.powerful_american_cars(spark, folder).collect()} == strong
    assert us and eu and strong


def test_comedies_and_totals(spark, folder):
    parsed = movies.parsed_movies(spark, folder).collect()
    comedies = {r.line_id for r in parsed if r.Major_Genre == "Comedy" and r.IMDB_Rating is not None and r.IMDB_Rating > 6}
    assert {r.line_id for r in movies.well_rated_comedies(spark, folder).collect()} == comedies
    totals = {r.line_id: r.Total_Profit for r in movies.comedy_total_profit(spark, folder).collect()}
    by_id = {r.line_id: r for r in parsed}
    for line_id, total in totals.items():
        r = by_id[line_id]
        assert total == (r.US_Gross or 0) + (r.Worldwide_Gross or 0) + (r.US_DVD_Sales or 0)
    strict = {r.line_id: r.Gross_Sum for r in movies.movies_gross_sum_strict(spark, folder).collect()}
    for r in parsed:
        parts = [r.US_Gross, r.Worldwide_Gross, r.US_DVD_Sales]
        assert strict[r.line_id] == (None if None in parts else sum(parts))


def test_fill_and_regex_and_drop(spark, folder):
    filled = movies.movies_fill_gross_nulls(spark, folder)
    assert filled.schema == movies.parsed_movies(spark, folder).schema
    assert filled.where("US_Gross IS NULL OR Worldwide_Gross IS NULL OR US_DVD_Sales IS NULL").count() == 0
    assert movies.movies_gross_columns_regex(spark, folder).columns == ["line_id", "US_Gross", "Worldwide_Gross"]
    with pytest.raises(UnknownColumnError):
        movies.movies_gross_columns_regex(spark, folder, pattern=".*gross")
    assert "Cylinders" not in cars.cars_drop_columns(spark, folder).columns


def test_weights_and_year_text(spark, folder):
    rows = {r.line_id: r for r in cars.cars_weight_kg(spark, folder).collect()}
    dec = {r.line_id: r.Weight_in_kg_2 for r in cars.cars_weight_kg_decimal(spark, folder).collect()}
    for line_id, r in rows.items():
        if r.Weight_in_lbs is None:
            assert r.Weight_in_kg is None and dec[line_id] is None
        else:
            assert r.Weight_in_kg == r.Weight_in_lbs / 2.2
            exact = (decimal.Decimal(r.Weight_in_lbs) / decimal.Decimal("2.2")).quantize(
                decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP
            )
            assert dec[line_id] == exact
    text = {r.line_id: r.Year for r in cars.cars_year_as_text(spark, folder).collect()}
    for r in cars.parsed_cars(spark, folder).collect():
        assert text[r.line_id] == (r.Year.strftime("%d-%m-%Y") if r.Year else None)


def test_unions_and_distinct(spark, folder):
    first = cars.parsed_cars(spark, folder).count()
    second = cars.more_cars(spark, folder).count()
    union = cars.more_cars_union(spark, folder)
    assert union.count() == first + second
    by_name = cars.more_cars_union_by_name(spark, folder)
    assert by_name.columns[-1] == "Trim" and by_name.count() == first + second
    assert by_name.where("source = 'car_json' AND Trim IS NOT NULL").count() == 0
    assert by_name.where("Trim IS NOT NULL").count() > 0
    nine = [tuple(r)[2:] for r in union.collect()]
    assert _rows(cars.all_cars_distinct(spark, folder)) == sorted(set(nine), key=_key)
    origins = {r.Origin for r in cars.parsed_cars(spark, folder).collect()}
    assert {r.Origin for r in cars.car_origins(spark, folder).collect()} == origins
    assert cars.car_origins(spark, folder).count() == len(origins)
    all_origins = {t[-1] for t in nine}
    assert {r.Origin for r in cars.all_car_origins(spark, folder).collect()} == all_origins


def test_preview_is_first_five_by_name(spark, folder):
    eu = [r for r in cars.european_cars(spark, folder).collect()]
    eu.sort(key=lambda r: (r.Name is None, r.Name or "", r.line_id))
    got = cars.european_cars_preview(spark, folder).collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [r.line_id for r in got] == [r.line_id for r in eu[:5]]


def test_selected_columns(spark, folder):
    got = cars.cars_selected_columns(spark, folder)
    assert got.columns == ["line_id", "Name", "Acceleration", "Origin", "Miles_per_Gallon", "Displacement"]
    assert _rows(got) == _rows(cars.parsed_cars(spark, folder).select(*got.columns))


def test_file_round_trips_are_exact(spark, folder):
    parsed_cars = _multiset(cars.parsed_cars(spark, folder))
    assert _multiset(cars.cars_json_to_parquet(spark, folder)) == parsed_cars
    assert _multiset(cars.cars_json_roundtrip(spark, folder)) == parsed_cars
    assert _multiset(cars.cars_year_reencode(spark, folder)) == parsed_cars
    parsed_movies = _multiset(movies.parsed_movies(spark, folder))
    assert _multiset(movies.movies_json_to_parquet(spark, folder)) == parsed_movies
    assert _multiset(movies.movies_iso_json_export(spark, folder)) == parsed_movies
    assert _multiset(movies.movies_tsv_lossless_roundtrip(spark, folder)) == parsed_movies
    parsed_stocks = _multiset(stocks.parsed_stocks(spark, folder))
    assert _multiset(stocks.stocks_csv_to_parquet(spark, folder)) == parsed_stocks


def test_compression_codecs(spark, folder):
    n = cars.parsed_cars(spark, folder).count()
    got = {r.codec: (r.rows, r.same) for r in cars.json_compression_roundtrip(spark, folder).collect()}
    assert got == {c: (n, True) for c in ["uncompressed", "bzip2", "gzip", "lz4", "snappy", "deflate"]}


def test_save_modes(spark, folder):
    n = cars.parsed_cars(spark, folder).count()
    got = [tuple(r) for r in cars.save_mode_sequence(spark, folder).orderBy("step").collect()]
    assert got == [
        (1, "overwrite", False, n), (2, "append", False, 2 * n), (3, "ignore", False, 2 * n),
        (4, "errorIfExists", True, 2 * n), (5, "overwrite", False, n),
    ]


def test_manifest(spark, folder):
    got = cars.cars_output_manifest(spark, folder).collect()
    assert len({r.file_name for r in got}) == len(got) > 0
    assert all(r.size_bytes > 0 and r.rows > 0 for r in got)
    assert sum(r.rows for r in got) == cars.cars_json_ingest(spark, folder).count()


def test_quarantine_and_required_fields(spark, folder):
    q = quarantine.json_quarantine(spark, folder)
    flagged = (
        cars.cars_json_ingest(spark, folder).where("corrupt IS NOT NULL").count()
        + cars.more_cars(spark, folder).where("corrupt IS NOT NULL").count()
        + movies.movies_json_ingest(spark, folder).where("corrupt IS NOT NULL").count()
    )
    assert q.count() == flagged
    assert q.where("value IS NULL OR file_name IS NULL").count() == 0
    clean, held = stocks.required_fields_split(spark, folder)
    parsed = stocks.stocks_csv_ingest(spark, folder).collect()
    expect_clean = {r.line_id for r in parsed if r.corrupt is None and None not in (r.symbol, r.date, r.price)}
    assert {r.line_id for r in clean.collect()} == expect_clean
    reasons = {r.line_id: r.reason for r in held.collect()}
    assert set(reasons) | expect_clean == {r.line_id for r in parsed}
    assert not set(reasons) & expect_clean
    for r in parsed:
        if r.line_id in reasons:
            want = "malformed" if r.corrupt else next(
                f"missing {c}" for c in ("symbol", "date", "price") if getattr(r, c) is None
            )
            assert reasons[r.line_id] == want


def test_approx_symbols_within_error(spark, folder):
    exact = stocks.stock_symbols(spark, folder).where("symbol IS NOT NULL").count()
    estimate = stocks.stock_symbols_approx_count(spark, folder).first()["symbols"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_inferred_schemas(spark, folder):
    got = [tuple(r) for r in cars.cars_inferred_schema(spark, folder).orderBy("position").collect()]
    names = [n for _, n, _ in got]
    assert names == sorted(names) and "_corrupt_record" in names
    types = {n: t for _, n, t in got}
    assert types["Year"] == "string" and types["Weight_in_lbs"] == "bigint"
    assert types["Acceleration"] == "double"
    # Cylinders arrives quoted on some lines, which makes the column text.
    assert types["Cylinders"] == "string"
    movie_types = {r.name: r.type for r in movies.movies_inferred_schema(spark, folder).collect()}
    assert movie_types["Release_Date"] == "string" and movie_types["US_Gross"] == "string"


def test_release_date_pivot():
    from brute import release_date

    assert release_date("7-Aug-98") == (dt.date(1998, 8, 7), "d-MMM-yy")
    assert release_date("12-JUN-29") == (dt.date(2029, 6, 12), "d-MMM-yy")
    assert release_date("12-Jun-30") == (dt.date(1930, 6, 12), "d-MMM-yy")


def test_fill_nulls_rejects_unknown_columns(spark, folder):
    from sluice.operators.projection import fill_nulls

    with pytest.raises(UnknownColumnError):
        fill_nulls(movies.parsed_movies(spark, folder), 0, ["Worldwide_gross_typo"])


def test_distinct_movies(spark, folder):
    parsed = movies.parsed_movies(spark, folder).drop("line_id")
    assert _rows(movies.movies_distinct_rows(spark, folder)) == sorted(
        set(tuple(r) for r in parsed.collect()), key=_key
    )


def test_closing_prices_keep_latest_statement(spark, folder):
    parsed = stocks.stocks_csv_ingest(spark, folder).collect()
    latest = {}
    counts = {}
    for r in parsed:
        if r.corrupt is None and None not in (r.symbol, r.date, r.price):
            key = (r.symbol, r.date)
            counts[key] = counts.get(key, 0) + 1
            if key not in latest or r.line_id > latest[key][1]:
                latest[key] = (r.price, r.line_id)
    got = {(r.symbol, r.date): (r.price, r.line_id, r.statements) for r in stocks.stock_closing_prices(spark, folder).collect()}
    assert got == {k: (p, i, counts[k]) for k, (p, i) in latest.items()}
    assert any(c > 1 for c in counts.values())
