"""Price quantiles, price lists of the past and similar titles, on whole tables and made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.operators.similar import one_edit_pairs
from sluice.plans import audit, film_records, movies, price_history, stocks
from sluice.plans.common import landed


def test_prices_known_in_the_past(spark):
    # Prices made up for the test: (symbol, date, price, landing day, line).
    day = dt.date(2004, 1, 5)
    lines = [("A", day, 1.0, 1, 1), ("A", day, 1.0, 2, 2), ("A", day, 3.0, 3, 4), ("A", day, 2.0, 3, 3), ("A", day, 1.0, 5, 5), ("B", day, 7.0, 4, 6)]
    rows = [(s, d, p, dt.datetime(2024, 1, at), i) for s, d, p, at, i in lines]
    versions = price_history.price_versions(spark.createDataFrame(rows, "symbol string, date date, price float, landed_at timestamp, line_id long"))
    assert versions.count() == 4
    for at, want in [(1, {"A": 1.0}), (3, {"A": 3.0}), (4, {"A": 3.0, "B": 7.0}), (9, {"A": 1.0, "B": 7.0})]:
        known = price_history.prices_known_at(versions, F.lit(dt.datetime(2024, 1, at)))
        assert {r.symbol: r.price for r in known.collect()} == want


def test_quantiles_from_month_summaries(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    prices = stocks.stocks_required_fields(spark, folder).select(F.year("date").alias("year"), "price").toPandas()
    got = price_history.stock_price_quantiles(spark, folder).collect()
    assert sum(r.prices for r in got) == len(prices) and len(got) == prices["year"].nunique()
    for r in got:
        year = np.sort(prices.loc[prices["year"] == r.year, "price"].to_numpy())
        assert r.prices == len(year)
        for share, estimate in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert np.searchsorted(year, estimate) / len(year) <= share + 0.02
            assert np.searchsorted(year, estimate, "right") / len(year) >= share - 0.02


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b))) if len(b) == len(a) + 1 else False


def test_one_edit_pairs_equal_those_of_all_pairs(spark):
    pick = random.Random(9)
    texts = {"".join(pick.choices("ab é𝒳", k=pick.randint(0, 5))) for _ in range(150)} | {"x" * 300, "x" * 301}
    frame = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "title string")
    want = sorted((a, b) for a in texts for b in texts if a < b and one_edit(a, b))
    assert sorted(map(tuple, one_edit_pairs(frame, "title").collect())) == want
    assert one_edit_pairs(frame.limit(0), "title").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_title_variants(spark, data_dir, name):
    films = [r.Title for r in movies.movies_distinct_rows(spark, str(data_dir / name)).where("Title IS NOT NULL").collect()]
    by_size: dict[int, set[str]] = {}
    for t in films:
        by_size.setdefault(len(t), set()).add(t)
    want = {
        (a, b, films.count(a), films.count(b), [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"])
        for n, titles in by_size.items() for x in titles for y in titles | by_size.get(n + 1, set())
        if one_edit(x, y) for a, b in [sorted((x, y))]
    }
    got = movies.movies_title_variants(spark, str(data_dir / name)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_films_merged_in_several_runs(spark, data_dir, scratch):
    lines = landed(spark, str(data_dir / "sf0.001"), "movie_json")
    middle = lines.approxQuantile("line_id", [0.5], 0.01)[0]
    film_records.merge_films(lines.where(F.col("line_id") <= middle), f"{scratch}/first")
    film_records.merge_films(lines.where(F.col("line_id") > middle), f"{scratch}/second", f"{scratch}/first")
    again = film_records.merge_films(lines, f"{scratch}/third", f"{scratch}/second")
    once = film_records.merge_films(lines, f"{scratch}/once")
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
    assert spark.read.parquet(f"{scratch}/once_review").where("Title IS NOT NULL AND Release_Date IS NOT NULL").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_key_types(spark, data_dir, name):
    def type_of(value) -> str:
        if isinstance(value, brute.Num):
            return "integer" if value.is_int else "fraction"
        return {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}[type(value)]

    want: dict[tuple, list] = {}
    for table in ("car_json", "more_car_json", "movie_json"):
        for r in landed(spark, str(data_dir / name), table).collect():
            try:
                fields = brute.one_object(r.value or "")
            except brute.Bad:
                continue
            for field, value in fields.items():
                want.setdefault((table, field, type_of(value)), []).append((r.landed_at, r.line_id, r.file_name))
    got = {(r.source, r.field, r.type): (r.lines, r.first_file, r.last_landed_at) for r in audit.json_schema_drift(spark, str(data_dir / name)).collect()}
    assert got == {k: (len(v), min(v)[2], max(v)[0]) for k, v in want.items()}
