"""Property checks: random date texts and random JSON lines against the rules in brute.py.

Each example is a batch of generated lines evaluated by Spark in one job, then compared row
by row with the Python statement of the rules.  All inputs here are generated for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from conftest import landed_lines
from sluice.functions.dates import DateRule, parse_date_text
from sluice.plans.common import parse_cars

MONTHS = ["Jan", "FEB", "mar", "Apr", "May", "Jun", "jul", "Aug", "Sep", "Oct", "Nov", "DEC", "Foo"]

date_texts = st.one_of(
    st.builds(
        lambda d, m, y, sep: f"{d}{sep}{m}{sep}{y:02d}",
        st.integers(0, 32), st.sampled_from(MONTHS), st.integers(0, 99), st.sampled_from(["-", " ", "/"]),
    ),
    st.builds(
        lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
        st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32),
    ),
    st.text(alphabet="0123456789-aJnu ", max_size=10),
)

# More examples when SLUICE_PROPERTY_EXAMPLES is set.
SETTINGS = settings(
    max_examples=int(os.environ.get("SLUICE_PROPERTY_EXAMPLES", "6")),
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=300))
def test_date_texts_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.select("i", parse_date_text(F.col("t"), DateRule()).alias("p"))
    got = {r.i: (r.p.date, r.p.pattern) for r in parsed.collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.release_date(t), t


int_values = st.integers(-(2**64), 2**64)
float_values = st.floats(allow_nan=False, allow_infinity=False, width=64)
field_values = st.one_of(
    st.none(), int_values, float_values, st.booleans(),
    st.text(alphabet="abcXYZ 1.'\"\\é", max_size=8),
    int_values.map(str),
    st.dates(min_value=dt.date(1900, 1, 1)).map(lambda d: d.isoformat()),
)
car_fields = list(brute.CAR_KINDS)


def _line(fields: dict, style: str, junk: str) -> str:
    if style == "double":
        text = json.dumps(fields, ensure_ascii=False)
    else:
        parts = []
        for k, v in fields.items():
            if isinstance(v, str):
                v = "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
            else:
                v = json.dumps(v)
            parts.append(f"'{k}': {v}")
        text = "{" + ", ".join(parts) + "}"
    return text + junk


car_lines = st.builds(
    _line,
    st.dictionaries(st.sampled_from(car_fields + ["Extra", "name"]), field_values, max_size=6),
    st.sampled_from(["double", "single"]),
    st.sampled_from(["", "", "", " ", "}", "]", "],1", ",", " {}", "x"]),
)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    if isinstance(b, brute.Num):
        return float(a) == float(b.text)
    return a == b


@SETTINGS
@given(st.lists(car_lines, min_size=1, max_size=200))
def test_car_lines_follow_the_rules(spark, lines):
    got = {r.line_id: r.asDict() for r in parse_cars(landed_lines(spark, lines)).collect()}
    for i, line in enumerate(lines, start=1):
        expected = brute.parse_json_line(line, brute.CAR_KINDS)
        if expected is None:
            assert i not in got
            continue
        for column in [*brute.CAR_KINDS, "corrupt"]:
            assert _same(got[i][column], expected[column]), (line, column, got[i][column], expected[column])


plain_fields = st.text(alphabet="ABCkv .;$/-0123456789", max_size=12)
quoted_fields = st.text(alphabet='A1 ,."\\\\', max_size=8).map(lambda f: '"' + f.replace('"', '""') + '"')
stock_fields = st.one_of(
    plain_fields,
    quoted_fields,
    st.sampled_from(["9" * 50, "-" + "9" * 39 + ".5", "1" + "0" * 38]),  # beyond and within a float's range
    plain_fields.map(lambda f: f'"{f}"'),
    st.builds(lambda a, b: f'"{a},{b}"', plain_fields, plain_fields),
    st.builds(
        lambda m, d, y: f"{m} {d} {y}", st.sampled_from(MONTHS), st.integers(0, 32),
        st.integers(1999, 2021),
    ),
    st.builds(lambda whole, frac: f"{whole}.{frac}", st.integers(0, 999), st.integers(0, 9999)),
)
stock_lines = st.builds(
    lambda fields, cr: ",".join(fields) + ("\r" if cr else ""),
    st.lists(stock_fields, min_size=1, max_size=4),
    st.booleans(),
)


@SETTINGS
@given(st.lists(stock_lines, min_size=1, max_size=200))
def test_stock_lines_follow_the_rules(spark, lines):
    from sluice.plans.common import parse_stocks

    body = ["symbol,date,price", *lines]
    got = {r.line_id: r.asDict() for r in parse_stocks(landed_lines(spark, body, "p.csv")).collect()}
    for i, line in enumerate(body, start=1):
        expected = brute.parse_stock_line(i, line)
        if expected is None:
            assert i not in got
            continue
        for column in ("symbol", "date", "price", "corrupt"):
            assert _same(got[i][column], expected[column]), (line, column, got[i][column], expected[column])


movie_values = st.one_of(
    st.none(), st.integers(-(2**33), 2**33), float_values, st.booleans(), date_texts,
    st.text(alphabet="abcXYZ '\"", max_size=6),
)


movie_lines = st.builds(
    _line,
    st.dictionaries(st.sampled_from(list(brute.MOVIE_KINDS)), movie_values, max_size=8),
    st.sampled_from(["double", "single"]),
    st.sampled_from(["", "", "", "}", "]", ","]),
)


@SETTINGS
@given(st.lists(movie_lines, min_size=1, max_size=200))
def test_movie_lines_follow_the_rules(spark, lines):
    from sluice.plans.common import parse_movies

    got = {r.line_id: r.asDict() for r in parse_movies(landed_lines(spark, lines)).collect()}
    for i, line in enumerate(lines, start=1):
        expected = brute.parse_json_line(line, brute.MOVIE_KINDS)
        if expected is None:
            assert i not in got
            continue
        for column in [*brute.MOVIE_KINDS, "corrupt"]:
            assert _same(got[i][column], expected[column]), (line, column, got[i][column], expected[column])


# Text with every character that delimited text treats specially; NUL is left out, since the
# lossless preset reserves a NUL-led token for null.
tricky_text = st.one_of(st.none(), st.text(alphabet=' \t\n\r"\\,;abcé\u2028', max_size=12))


@SETTINGS
@given(st.lists(st.tuples(tricky_text, tricky_text), min_size=1, max_size=200))
def test_lossless_tsv_round_trip(spark, tmp_path_factory, values):
    from sluice.sinks import files

    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    path = str(tmp_path_factory.mktemp("tsv"))
    files.write_delimited(df, path, files.LOSSLESS_TSV)
    back = files.read_delimited(spark, path, df.schema, files.LOSSLESS_TSV)
    assert sorted(tuple(r) for r in back.collect()) == rows


small_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.sampled_from(["", "x", "y"]))),
    min_size=1, max_size=40,
)


@SETTINGS
@given(small_rows, st.randoms(use_true_random=False), st.sampled_from(["drop", "repeat", "change"]))
def test_fingerprints_tell_multisets_apart(spark, rows, rnd, damage):
    from sluice.operators.compare import compare_copies

    shuffled = list(rows)
    rnd.shuffle(shuffled)
    damaged = list(shuffled)
    k = rnd.randrange(len(damaged))
    if damage == "drop":
        damaged.pop(k)
    elif damage == "repeat":
        damaged.append(damaged[k])
    else:
        a, b = damaged[k]
        damaged[k] = (a, "changed" if b != "changed" else "other")
    schema = "a int, b string"
    original = spark.createDataFrame(rows, schema)
    copies = {"shuffled": spark.createDataFrame(shuffled, schema)}
    if damaged:
        copies["damaged"] = spark.createDataFrame(damaged, schema)
    got = {r.name: (r.rows, r.same) for r in compare_copies(original, copies).collect()}
    assert got["shuffled"] == (len(rows), True)
    if damaged:
        assert got["damaged"] == (len(damaged), False)


typed_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
        st.one_of(st.none(), st.floats(width=64)),
        st.one_of(st.none(), st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31))),
        tricky_text,
    ),
    min_size=1, max_size=100,
)


@SETTINGS
@given(typed_rows, st.sampled_from(["uncompressed", "gzip", "bzip2"]))
def test_json_round_trip(spark, tmp_path_factory, rows, codec):
    from sluice.sinks import files

    schema = "n bigint, x double, d date, s string"
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"id int, {schema}")
    path = str(tmp_path_factory.mktemp("json"))
    files.write_json(df, path, compression=codec)
    back = {r.id: r for r in files.read_json(spark, path, df.schema).collect()}
    assert len(back) == len(rows)
    for i, (n, x, d, s) in enumerate(rows):
        r = back[i]
        assert (r.n, r.d, r.s) == (n, d, s)
        assert _same(r.x, x) or (r.x is None and x is None)


file_lines = st.lists(st.text(alphabet="ab \r{}é", max_size=15), min_size=1, max_size=40)


@SETTINGS
@given(st.lists(file_lines, min_size=1, max_size=6), st.integers(8, 64))
def test_text_files_number_lines_exactly(spark, tmp_path_factory, files_lines, split_bytes):
    from sluice.sources.text_files import read_text_files

    root = tmp_path_factory.mktemp("landed")
    expected = set()
    for f, lines in enumerate(files_lines):
        (root / f"f{f}.txt").write_bytes("\n".join(lines).encode("utf-8"))
        # A last line that is empty reads as a final line end, so it is not expected back.
        last = len(lines) if lines[-1] != "" else len(lines) - 1
        expected |= {(f"f{f}.txt", n, v) for n, v in enumerate(lines[:last], start=1)}
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        rows = read_text_files(spark, str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert {(r.file_name, r.line_no, r.value) for r in rows} == expected
    assert len(rows) == len(expected)


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.text(alphabet="aAbZéÿ一 ", max_size=4)), min_size=1, max_size=60),
    st.integers(1, 8),
)
def test_first_rows_follow_code_point_order(spark, names, n):
    from sluice.operators.rows import first_rows

    df = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    got = [tuple(r) for r in first_rows(df, n, [F.col("name").asc_nulls_last(), F.col("id")]).collect()]
    ordered = sorted(enumerate(names), key=lambda r: (r[1] is None, r[1] or "", r[0]))[:n]
    assert got == [(k, i, name) for k, (i, name) in enumerate(ordered, start=1)]
