"""Edge cases on small tables built in the tests, and stream ingest across stops."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import landed_lines
from sluice import schemas
from sluice.functions.dates import DateRule, parse_date_text
from sluice.operators.projection import UnknownColumnError, drop_columns, unique_column_names
from sluice.operators.rows import append_positional, first_rows
from sluice.plans.common import embedded_database, parse_cars, parse_movies, parse_stocks
from sluice.sinks import files
from sluice.streaming.landing import (
    LandedIngest,
    LatestRows,
    read_latest_rows,
    read_output,
    start_landed_ingest,
    start_latest_rows,
)

# Car lines made up for the tests: good, odd and malformed shapes.
CAR_LINES = [
    '{"Name": "a", "Cylinders": 8, "Miles_per_Gallon": 20, "Year": "1976-07-29", "Origin": "USA"}',
    '{"Name": "b", "Cylinders": "8"}',
    "{'Name': 'c', 'Cylinders': 4}",
    '{Name: "d"}',
    '{"Name": "e", "Year": "01-01-1977"}',
    '{"Name": "f"}}',
    '{"Name": "g", "Horsepower": 75.5}',
    '{"Name": "h", "Cyl',
    "null",
    "   ",
    "",
    '{"Name": "i"} {"Name": "j"}',
    '{"Name": "k", "Origin": "USA "}',
    '{"Name": " l ", "Year": "1976-02-30"}',
    '{"Name": "m", "Cylinders": null}',
]


def test_car_line_rules(spark):
    got = {r.line_id: r for r in parse_cars(landed_lines(spark, CAR_LINES)).collect()}
    assert 10 not in got and 11 not in got
    assert got[1].corrupt is None and got[1].Miles_per_Gallon == 20.0 and got[1].Year == dt.date(1976, 7, 29)
    assert got[2].Cylinders is None and got[2].Name == "b" and got[2].corrupt
    assert got[3].corrupt is None and got[3].Cylinders == 4
    assert got[4].corrupt and got[4].Name is None
    assert got[5].Year is None and got[5].Name == "e" and got[5].corrupt
    assert got[6].corrupt and got[6].Name is None
    assert got[7].corrupt and got[7].Horsepower is None and got[7].Name == "g"
    assert got[8].corrupt and got[9].corrupt == "null"
    assert got[12].corrupt and got[12].Name is None
    assert got[13].Origin == "USA " and got[13].corrupt is None
    assert got[14].Name == " l " and got[14].Year is None and got[14].corrupt
    assert got[15].corrupt is None and got[15].Cylinders is None


def test_release_date_text(spark):
    # Release-date texts made up for the test.
    texts = ["7-Aug-98", "12-JUN-29", "12-jun-30", "16 Oct 05", "1998-08-07", "29-Oct", "TBD",
             "007-Aug-98", " 7-Aug-98", "30-Feb-98", "1998-8-7", "29-Feb-96", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(parse_date_text(F.col("t"), DateRule()).alias("p")).select("p.date", "p.pattern").collect()]
    assert got == [
        (dt.date(1998, 8, 7), "d-MMM-yy"), (dt.date(2029, 6, 12), "d-MMM-yy"),
        (dt.date(1930, 6, 12), "d-MMM-yy"), (dt.date(2005, 10, 16), "d MMM yy"),
        (dt.date(1998, 8, 7), "yyyy-MM-dd"), (None, None), (None, None), (None, None),
        (None, None), (None, None), (None, None), (dt.date(1996, 2, 29), "d-MMM-yy"), (None, None),
    ]


def test_movie_release_date_failure_flags_the_line(spark):
    # Film lines made up for the test, some deliberately malformed.
    lines = ['{"Title": "x", "Release_Date": "TBD"}', '{"Title": "y", "Release_Date": "7-Aug-98"}',
             '{"Title": "z", "IMDB_Votes": 3000000000}', '{"Title": "w", "IMDB_Rating": "7.5"}']
    got = {r.line_id: r for r in parse_movies(landed_lines(spark, lines)).collect()}
    assert got[1].corrupt and got[1].Release_Date is None and got[1].Title == "x"
    assert got[2].corrupt is None and got[2].Release_Date == dt.date(1998, 8, 7)
    assert got[3].corrupt and got[3].IMDB_Votes is None
    assert got[4].corrupt and got[4].IMDB_Rating is None


def test_stock_line_rules(spark):
    # Price lines made up for the test.
    lines = ["symbol,date,price", "KVRQ,Jun 24 2008,140.77\r", "KVRQ,Jun 24 2008,", "KVRQ,Jun 24 2008",
             "A,Jun 24 2008,1,x", "A;Jun 24 2008;1", '"KVRQ",JUN 4 2008,2.5', "k,Feb 30 2004,1",
             'k,Jun 4 2008,"1,212.34"', " kv ,Jun 4 2008,1.25", "\r", "symbol,date,price", "k,Jun 4 2008,1e3"]
    got = {r.line_id: r for r in parse_stocks(landed_lines(spark, lines, "p.csv")).collect()}
    assert 1 not in got and 11 not in got
    assert got[2].price == pytest.approx(140.77) and got[2].corrupt is None
    assert got[3].price is None and got[3].corrupt is None
    assert got[4].corrupt == "KVRQ,Jun 24 2008"
    assert got[5].corrupt and got[6].corrupt and got[6].symbol == "A;Jun 24 2008;1"
    assert got[7].symbol == "KVRQ" and got[7].date == dt.date(2008, 6, 4) and got[7].corrupt is None
    assert got[8].date is None and got[8].corrupt
    assert got[9].price is None and got[9].corrupt
    assert got[10].symbol == " kv " and got[10].corrupt is None
    assert got[12].corrupt and got[13].corrupt and got[13].price is None


def test_strict_column_helpers(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    with pytest.raises(UnknownColumnError):
        drop_columns(df, "z")
    wide = unique_column_names(df.select("y", "*"))
    assert wide.columns == ["y", "x", "y_2"]


def test_positional_union_keeps_duplicates_and_mixes_reordered_columns(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(20, 10), (20, 10)], "b int, a int")
    got = [tuple(r) for r in append_positional([("a", a), ("b", b)]).collect()]
    assert got == [("a", 1, 2), ("b", 20, 10), ("b", 20, 10)]


def test_first_rows_orders_nulls_last(spark):
    df = spark.createDataFrame([(3, None), (1, "b"), (2, "a"), (4, "a")], "id int, name string")
    got = [tuple(r) for r in first_rows(df, 3, [F.col("name").asc_nulls_last(), F.col("id")]).collect()]
    assert got == [(1, 2, "a"), (2, 4, "a"), (3, 1, "b")]


def test_lossless_tsv_keeps_edge_values(spark, scratch):
    # Values made up for the test: empty text, edge spaces, tabs, newlines, quotes, backslashes.
    rows = [(1, ""), (2, None), (3, " p "), (4, "a\tb"), (5, "line\nbreak"), (6, 'say "hi"'),
            (7, "back\\"), (8, "\\N"), (9, "\r\n"), (10, "\r"), (11, "x\r")]
    df = spark.createDataFrame(rows, "id int, s string")
    files.write_delimited(df, scratch, files.LOSSLESS_TSV)
    back = files.read_delimited(spark, scratch, df.schema, files.LOSSLESS_TSV)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_json_round_trip_keeps_all_null_column(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, gone string")
    files.write_json(df, scratch)
    assert sorted(tuple(r) for r in files.read_json(spark, scratch, df.schema).collect()) == [(1, None), (2, None)]


def _stage(spark, folder, lines_per_file):
    parts = []
    line_id = 0
    for f, lines in enumerate(lines_per_file):
        for n, v in enumerate(lines, start=1):
            line_id += 1
            parts.append((line_id, f"stocks/p{f}.csv", n, None, v))
    df = spark.createDataFrame(parts, schemas.LANDED_LINE)
    for f in range(len(lines_per_file)):
        df.where(F.col("file_name") == f"stocks/p{f}.csv").coalesce(1).write.mode("append").parquet(folder)
    return df


def test_stream_ingest_survives_stop_and_failed_batch(spark, scratch):
    # Price files made up for the test.
    files_lines = [
        ["symbol,date,price", "A,Jan 3 2000,1.5", "B,Jan 3 2000,2.5"],
        ["symbol,date,price", "A,Jan 4 2000,n/a", "", "C,Jan 4 2000,3"],
        ["symbol,date,price", "D,Jan 5 2000,4"],
    ]
    landed = _stage(spark, f"{scratch}/landing", files_lines)
    expected = sorted(tuple(r) for r in parse_stocks(landed).collect())
    failures = {"left": 1}

    def flaky_parse(batch):
        parsed = parse_stocks(batch, keep=("line_id", "file_name", "line_no", "value"))
        if failures["left"] and batch.count() > 0:
            failures["left"] -= 1
            raise RuntimeError("simulated crash in the middle of a batch")
        return parsed

    columns = ["line_id", "symbol", "date", "price", "corrupt"]
    job = LandedIngest(f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt", flaky_parse, columns)
    first = start_landed_ingest(spark, job)
    with pytest.raises(Exception):
        first.awaitTermination(120)
    for _ in range(2):
        again = start_landed_ingest(spark, job)
        again.awaitTermination(120)
        assert again.exception() is None
    got = sorted(tuple(r) for r in read_output(spark, job.output, columns).collect())
    assert got == expected


def test_inference_rules_on_made_up_lines(spark):
    from sluice.sources.json_inference import infer_json_lines_schema

    lines = ['{"i": 1, "f": 1.0, "b": true, "n": null, "s": "2001-01-01", "m": 1}',
             "{'i': 2, 'f': 2, 'b': false, 'n': null, 's': 'x', 'm': 'one'}",
             '{"i": 3000000000, "Z": 1, "z": 2}', "", "  ", '{"cut": 1']
    schema = infer_json_lines_schema(spark, landed_lines(spark, lines))
    assert [(f.name, f.dataType.simpleString()) for f in schema] == [
        ("Z", "bigint"), ("_corrupt_record", "string"), ("b", "boolean"), ("f", "double"),
        ("i", "bigint"), ("m", "string"), ("n", "string"), ("s", "string"), ("z", "bigint"),
    ]


def test_stream_quarantine_holds_flagged_lines(spark, scratch):
    # Film lines made up for the test, in two landed files.
    files_lines = [
        ['{"Title": "a", "Release_Date": "7-Aug-98"}', '{"Title": "b", "US_Gross": "12"}', ""],
        ['{"Title": "c"', '{"Title": "d", "Release_Date": "TBD"}', '{"Title": "e"}'],
    ]
    landed = _stage(spark, f"{scratch}/landing", files_lines)
    carry = ("line_id", "file_name", "line_no", "value")
    columns = ["line_id", "Title", "Release_Date", "corrupt"]
    job = LandedIngest(
        f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt",
        lambda batch: parse_movies(batch, keep=carry), columns,
        quarantine=f"{scratch}/quarantine", source="movie_json",
    )
    query = start_landed_ingest(spark, job)
    query.awaitTermination(120)
    assert query.exception() is None
    got = read_output(spark, job.output, columns)
    assert sorted(r.line_id for r in got.collect()) == [1, 2, 4, 5, 6]
    held = read_output(spark, job.quarantine, ["source", "line_id", "value"]).collect()
    assert sorted((r.source, r.line_id) for r in held) == [("movie_json", 2), ("movie_json", 4), ("movie_json", 5)]
    by_id = {r.line_id: r.value for r in landed.collect()}
    assert all(r.value == by_id[r.line_id] for r in held)


def test_latest_prices_survive_late_and_restated_rows(spark, scratch):
    from sluice.plans.stocks import well_formed_prices

    # Price files made up for the test: a restated price, then a late row and a malformed one.
    _stage(spark, f"{scratch}/landing", [
        ["symbol,date,price", "A,Jan 5 2000,1.5", "B,Jan 3 2000,2.5"],
        ["symbol,date,price", "A,Jan 5 2000,1.75", "A,Jan 3 2000,9"],
        ["symbol,date,price", "B,Jan 2 2000,4", "B,Jan 9 2000,n/a"],
    ])
    job = LatestRows(
        f"{scratch}/landing", f"{scratch}/prices", f"{scratch}/ckpt", well_formed_prices,
        key="symbol", order=["date", "landed_at", "line_id"], columns=["symbol", "price", "line_id"],
    )
    for _ in range(2):  # the second start finds nothing new
        start_latest_rows(spark, job).awaitTermination()
        got = sorted(tuple(r) for r in read_latest_rows(spark, job).collect())
        assert got == [("A", 1.75, 5), ("B", 2.5, 3)]


def test_export_fanout_rerun_replaces_every_output(spark, data_dir, scratch):
    from sluice.plans import movies

    folder = str(data_dir / "sf0.001")
    target = embedded_database("fanout_rerun")
    parsed = movies.parsed_movies(spark, folder).select(*schemas.MOVIE.fieldNames())
    n = parsed.count()
    for _ in range(2):
        back = movies.export_fanout(spark, parsed, scratch, target, table="fanout")
    assert back.count() == n
    assert spark.read.parquet(f"{scratch}/parquet").count() == n
    options = dict(files.LEGACY_TSV.read_options(), multiLine="true", mode="PERMISSIVE")
    tsv = spark.read.options(**options).schema(parsed.schema).csv(f"{scratch}/tsv")
    assert tsv.count() == n
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in parsed.collect())


def test_exported_films_are_read_back_in_even_parts(spark, scratch):
    from sluice.plans import movies

    # Made-up films: few have most of the votes, and a third have none.
    rows = [(f"f{i}", 10_000_000 if i % 50 == 0 else i % 7 * i if i % 3 else None, i * i if i % 2 else None) for i in range(2000)]
    films = spark.createDataFrame(rows, "Title string, IMDB_Votes int, Worldwide_Gross long")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.MOVIE if f.name not in films.columns]
    films = films.select("*", *missing).select(*schemas.MOVIE.fieldNames())
    back = movies.export_fanout(spark, films, scratch, embedded_database("even_parts"), table="films")
    sizes = back.rdd.glom().map(len).collect()
    assert sum(sizes) == 2000 and max(sizes) <= 2 * 2000 / 4, sizes
    assert sorted(r.Title for r in back.collect()) == sorted(r[0] for r in rows)


def test_release_dates_take_only_string_values(spark):
    from sluice.plans import movies

    # Film lines made up for the test.
    lines = ['{"Title": "a", "Release_Date": "7-Aug-98"}', '{"Title": "b", "Release_Date": 1998}',
             '{"Title": "c", "Release_Date": null}', '{"Title": "d"}', "{'Release_Date': '1 Jan 30'}",
             '{"Release_Date": "TBD"}', '{"Release_Date": "7-Aug-98"}}']
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/release-dates"
    landed_lines(spark, lines).write.mode("overwrite").parquet(f"{folder}/movie_json.parquet")
    got = sorted(tuple(r) for r in movies.movies_release_dates(spark, folder).collect())
    assert got == [
        (1, "7-Aug-98", "d-MMM-yy", dt.date(1998, 8, 7)),
        (5, "1 Jan 30", "d MMM yy", dt.date(1930, 1, 1)),
        (6, "TBD", None, None),
    ]


def test_text_files_read_back_as_landed_lines(spark, data_dir, tmp_path):
    import os

    from sluice.sources.text_files import read_text_files

    landing = spark.read.parquet(str(data_dir / "sf0.01" / "sample_text.parquet")).collect()
    by_file: dict[str, list] = {}
    for r in landing:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.value))
    root = tmp_path / "landed"
    expected = set()
    for name, rows in by_file.items():
        rows.sort()
        # The text of each landed file is its lines joined by \n; a last line that is empty
        # cannot be told apart from a final line end, so such a line is not expected back.
        path = root / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes("\n".join(v for _, v in rows).encode("utf-8"))
        last = len(rows) if rows[-1][1] != "" else len(rows) - 1
        expected |= {(name, n, v) for n, v in rows[:last]}
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_text_files(spark, str(root))
        assert got.rdd.getNumPartitions() > len(by_file)
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert {(r.file_name, r.line_no, r.value) for r in rows} == expected
    assert len(rows) == len(expected)
    assert len({r.line_id for r in rows}) == len(rows)


def test_parsing_landed_files_matches_the_landing_table(spark, data_dir, tmp_path):
    import os

    from sluice.sources.text_files import read_text_files

    folder = str(data_dir / "sf0.01")
    landing = spark.read.parquet(f"{folder}/car_json.parquet").collect()
    by_file: dict[str, list] = {}
    for r in landing:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.value))
    for name, rows in by_file.items():
        rows.sort()
        path = tmp_path / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes("\n".join(v for _, v in rows).encode("utf-8"))
    keep = ("file_name", "line_no")
    from_files = parse_cars(read_text_files(spark, str(tmp_path)), keep=keep)
    from_table = parse_cars(spark.read.parquet(f"{folder}/car_json.parquet"), keep=keep)
    assert Counter(tuple(r) for r in from_files.collect()) == Counter(tuple(r) for r in from_table.collect())


def test_stream_of_plain_text_files_across_a_stop(spark, data_dir, tmp_path):
    import os
    import time

    from sluice.sources.text_files import read_text_files

    folder = str(data_dir / "sf0.001")
    landing = spark.read.parquet(f"{folder}/stock_csv.parquet").collect()
    rows_by_file: dict[str, list] = {}
    for r in landing:
        rows_by_file.setdefault(r.file_name, []).append((r.line_no, r.value))
    root = tmp_path / "landing"
    for name, rows in sorted(rows_by_file.items()):
        rows.sort()
        for part in range(4):
            # Four made-up files per landed file: its lines dealt into four runs, each with
            # the header first, so every file parses on its own.
            chunk = rows[1:][part::4]
            path = root / f"{name}.{part}.csv"
            os.makedirs(path.parent, exist_ok=True)
            path.write_bytes("\n".join([rows[0][1]] + [v for _, v in chunk]).encode("utf-8"))
    keep = ("line_id", "file_name", "line_no", "value")
    columns = ["line_id", "file_name", "line_no", "symbol", "date", "price", "corrupt"]
    job = LandedIngest(
        str(root), str(tmp_path / "out"), str(tmp_path / "ckpt"),
        lambda batch: parse_stocks(batch, keep=keep), columns,
        files_per_batch=1, landing_format="text",
    )
    first = start_landed_ingest(spark, job)
    deadline = time.time() + 120
    while first.isActive and not first.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    again = start_landed_ingest(spark, job)
    again.awaitTermination(120)
    assert again.exception() is None
    got = read_output(spark, job.output, columns).collect()
    want = parse_stocks(read_text_files(spark, str(root)), keep=keep).select(*columns).collect()
    assert len({r.line_id for r in got}) == len(got)

    def without_ids(rows):
        return Counter(tuple(r)[1:] for r in rows)

    assert without_ids(got) == without_ids(want)


def test_legacy_tsv_export_writes_the_source_settings(spark, data_dir, tmp_path):
    import glob

    from sluice.plans import movies

    folder = str(data_dir / "sf0.001")
    out = str(tmp_path / "tsv")
    movies.movies_tsv_reference_export(spark, folder, out)
    parts = sorted(glob.glob(f"{out}/part-*"))
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    header = text.split("\n", 1)[0]
    assert header.split("\t") == schemas.MOVIE.fieldNames()
    parsed = movies.parsed_movies(spark, folder).collect()
    dated = [r for r in parsed if r.Release_Date is not None]
    for r in dated[:50]:
        assert r.Release_Date.strftime("%d %b %y") in text
    assert "\t\t" in text or "\t\n" in text


def test_command_line_runs_a_job(spark, data_dir, tmp_path, capsys):
    from sluice.__main__ import jobs, main
    from sluice.plans import movies

    assert {"comedy_total_profit", "cars_json_ingest", "stock_closing_prices"} <= set(jobs())
    assert "parse_cars" not in jobs() and "total_profit" not in jobs()
    main(["list"])
    assert "comedy_total_profit:" in capsys.readouterr().out
    folder = str(data_dir / "sf0.001")
    out = str(tmp_path / "comedies")
    main(["run", "comedy_total_profit", "--data", folder, "--out", out])
    stored = spark.read.parquet(out)
    assert Counter(tuple(r) for r in stored.collect()) == Counter(
        tuple(r) for r in movies.comedy_total_profit(spark, folder).collect()
    )


def test_integers_beyond_64_bits_are_inferred_as_text(spark):
    from sluice.sources.json_inference import infer_json_lines_schema

    # Numbers made up for the test.
    long = "9" * 60
    lines = [
        '{"wide":12345678901234567890,"mixed":12345678901234567890,"whole":1.0,"edge":9223372036854775807}',
        '{"wide":1,"mixed":0.5,"whole":2,"edge":null}',
        f'{{"long":-{long},"long and fraction":{long},"long fraction":{long}.5,"text":"{long}"}}',
        '{"long":1,"long and fraction":0.5,"long fraction":1,"text":"x"}',
    ]
    schema = infer_json_lines_schema(spark, landed_lines(spark, lines))
    types = {f.name: f.dataType.simpleString() for f in schema}
    assert types == {
        "wide": "string", "mixed": "double", "whole": "double", "edge": "bigint",
        "long": "string", "long and fraction": "double", "long fraction": "double", "text": "string",
    }


def test_numbers_out_of_range_are_flagged(spark):
    from sluice.plans.common import parse_cars, parse_stocks

    # Lines made up for the test.
    lines = ['{"Name": 5, "Acceleration": 1e400}', '{"Name": {"a": [1]}, "Displacement": -1e400}', '{"Acceleration": 1e300}']
    got = parse_cars(landed_lines(spark, lines)).orderBy("line_id").collect()
    assert [(r.Name, r.Acceleration, r.Displacement, r.corrupt) for r in got] == [
        ("5", None, None, lines[0]), ('{"a":[1]}', None, None, lines[1]), (None, 1e300, None, None),
    ]
    prices = ["symbol,date,price", "A,Jan 3 2000," + "9" * 50, "A,Jan 3 2000,1" + "0" * 38]
    got = parse_stocks(landed_lines(spark, prices)).orderBy("line_id").collect()
    assert [(r.price is None, r.corrupt) for r in got] == [(True, prices[1]), (False, None)]
