"""Jobs compared with the DuckDB SQL kept beside them, as multisets of rows."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from sluice.plans import audit, cars, movies, quarantine, stocks

TABLES = ["car_json", "more_car_json", "movie_json", "stock_csv", "sample_text", "employees"]


def _duck(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


def _spark(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_row_counts(spark, folder):
    assert _spark(cars.cars_row_count(spark, folder)) == _duck(folder, cars.CAR_LINE_COUNT_SQL)
    assert _spark(movies.movies_row_count(spark, folder)) == _duck(folder, movies.MOVIE_LINE_COUNT_SQL)
    assert _spark(stocks.stocks_row_count(spark, folder)) == _duck(folder, stocks.STOCK_LINE_COUNT_SQL)


def test_stock_symbols(spark, folder):
    assert _spark(stocks.stock_symbols(spark, folder)) == _duck(folder, stocks.STOCK_SYMBOLS_SQL)


def test_stock_rows(spark, folder):
    assert _spark(stocks.stocks_csv_ingest(spark, folder)) == _duck(folder, stocks.STOCK_ROWS_SQL)
    assert _spark(stocks.stocks_required_fields(spark, folder)) == _duck(folder, stocks.STOCK_CLEAN_SQL)
    assert _spark(stocks.stock_closing_prices(spark, folder)) == _duck(folder, stocks.STOCK_CLOSING_PRICES_SQL)
    assert _spark(stocks.stocks_csv_to_parquet(spark, folder)) == _duck(folder, stocks.STOCK_PARSED_SQL)
    assert _spark(stocks.stock_monthly_summary(spark, folder)) == _duck(folder, stocks.STOCK_MONTHLY_SUMMARY_SQL)
    assert _spark(stocks.stocks_quarantine(spark, folder)) == _duck(folder, stocks.STOCK_QUARANTINE_SQL)


JSON_JOBS = [
    (cars.cars_json_ingest, cars.CAR_ROWS_SQL),
    (cars.cars_drop_malformed, cars.WELL_FORMED_CARS_SQL),
    (cars.more_cars_borrowed_schema, cars.MORE_CAR_ROWS_SQL),
    (cars.european_cars, cars.EUROPEAN_CARS_SQL),
    (cars.american_cars, cars.AMERICAN_CARS_SQL),
    (cars.powerful_american_cars, cars.POWERFUL_AMERICAN_CARS_SQL),
    (cars.european_cars_preview, cars.EUROPEAN_CARS_PREVIEW_SQL),
    (cars.cars_selected_columns, cars.SELECTED_CAR_COLUMNS_SQL),
    (cars.cars_weight_kg, cars.CAR_WEIGHTS_KG_SQL),
    (cars.cars_weight_kg_decimal, cars.CAR_WEIGHTS_KG_DECIMAL_SQL),
    (cars.cars_year_as_text, cars.CAR_YEARS_AS_TEXT_SQL),
    (cars.cars_drop_columns, cars.CARS_WITHOUT_CYLINDERS_SQL),
    (cars.car_origins, cars.CAR_ORIGINS_SQL),
    (cars.more_cars_union, cars.BOTH_CAR_BATCHES_SQL),
    (cars.more_cars_union_by_name, cars.BOTH_CAR_BATCHES_BY_NAME_SQL),
    (cars.all_car_origins, cars.ALL_CAR_ORIGINS_SQL),
    (cars.all_cars_distinct, cars.ALL_DISTINCT_CARS_SQL),
    (cars.cars_json_to_parquet, cars.PARSED_CARS_SQL),
    (cars.cars_json_roundtrip, cars.PARSED_CARS_SQL),
    (cars.cars_year_reencode, cars.PARSED_CARS_SQL),
    (cars.json_compression_roundtrip, cars.COMPRESSION_ROUNDTRIP_SQL),
    (cars.save_mode_sequence, cars.SAVE_MODE_SEQUENCE_SQL),
    (movies.movies_json_ingest, movies.MOVIE_ROWS_SQL),
    (movies.well_rated_comedies, movies.WELL_RATED_COMEDIES_SQL),
    (movies.movies_title_gross, movies.MOVIE_TITLE_GROSS_SQL),
    (movies.movies_gross_columns_regex, movies.MOVIE_GROSS_COLUMNS_SQL),
    (movies.movies_fill_gross_nulls, movies.MOVIES_FILLED_GROSS_SQL),
    (movies.movies_gross_sum_strict, movies.MOVIE_GROSS_SUMS_SQL),
    (movies.movies_total_profit, movies.MOVIE_TOTAL_PROFITS_SQL),
    (movies.comedy_total_profit, movies.COMEDY_TOTAL_PROFITS_SQL),
    (movies.movies_distinct_rows, movies.DISTINCT_MOVIES_SQL),
    (movies.movies_release_dates, movies.RELEASE_DATES_SQL),
    (movies.movies_json_to_parquet, movies.PARSED_MOVIES_SQL),
    (movies.movies_iso_json_export, movies.PARSED_MOVIES_SQL),
    (movies.movies_tsv_lossless_roundtrip, movies.PARSED_MOVIES_SQL),
    (movies.movies_db_roundtrip, movies.PARSED_MOVIES_SQL),
    (movies.movies_export_fanout, movies.MOVIE_RECORDS_SQL),
    (quarantine.json_quarantine, quarantine.QUARANTINED_LINES_SQL),
    (cars.cars_inferred_schema, cars.CAR_INFERRED_SCHEMA_SQL),
    (movies.movies_inferred_schema, movies.MOVIE_INFERRED_SCHEMA_SQL),
    (audit.landed_file_reconciliation, audit.FILE_RECONCILIATION_SQL),
    (audit.json_field_profile, audit.FIELD_PROFILE_SQL),
    (cars.more_cars_incremental_append, cars.APPENDED_CARS_SQL),
    (movies.movies_genre_year_totals, movies.GENRE_YEAR_TOTALS_SQL),
]


@pytest.mark.parametrize("job, sql", JSON_JOBS, ids=[j.__name__ for j, _ in JSON_JOBS])
def test_json_jobs(spark, folder, job, sql):
    got = job(spark, folder)
    want = _duck(folder, sql)
    assert _spark(got) == want
