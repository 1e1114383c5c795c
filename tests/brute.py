"""Row-by-row Python statements of the parsing rules, used as the expected results in tests.

Deliberately simple and slow: a small JSON reader that also accepts single-quoted strings,
and direct applications of the field rules, one line at a time.
"""

from __future__ import annotations

import calendar
import csv
import datetime as dt
import re
import struct

import numpy as np

MONTHS = {m.lower(): i for i, m in enumerate(calendar.month_abbr) if m}


class Bad(Exception):
    pass


class Num:
    def __init__(self, text: str, is_int: bool):
        self.text, self.is_int = text, is_int


_NUM = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_WS = " \t\r\n"
_ESC = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


def _skip(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def _string(s: str, i: int) -> tuple[str, int]:
    q = s[i]
    i += 1
    out = []
    while True:
        if i >= len(s):
            raise Bad("cut")
        c = s[i]
        if c == q:
            return "".join(out), i + 1
        if c == "\\":
            e = s[i + 1] if i + 1 < len(s) else ""
            if e == "u":
                out.append(chr(int(s[i + 2 : i + 6], 16)))
                i += 6
                continue
            if e not in _ESC:
                raise Bad("escape")
            out.append(_ESC[e])
            i += 2
            continue
        if ord(c) < 32:
            raise Bad("control")
        out.append(c)
        i += 1


def _value(s: str, i: int):
    i = _skip(s, i)
    if i >= len(s):
        raise Bad("end")
    c = s[i]
    if c in "\"'":
        return _string(s, i)
    if c == "{":
        obj = {}
        i = _skip(s, i + 1)
        if i < len(s) and s[i] == "}":
            return obj, i + 1
        while True:
            i = _skip(s, i)
            if i >= len(s) or s[i] not in "\"'":
                raise Bad("key")
            k, i = _string(s, i)
            i = _skip(s, i)
            if i >= len(s) or s[i] != ":":
                raise Bad("colon")
            v, i = _value(s, i + 1)
            obj[k] = v
            i = _skip(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "}":
                return obj, i + 1
            raise Bad("object")
    if c == "[":
        arr = []
        i = _skip(s, i + 1)
        if i < len(s) and s[i] == "]":
            return arr, i + 1
        while True:
            v, i = _value(s, i)
            arr.append(v)
            i = _skip(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "]":
                return arr, i + 1
            raise Bad("array")
    for lit, val in (("true", True), ("false", False), ("null", None)):
        if s.startswith(lit, i):
            return val, i + len(lit)
    m = _NUM.match(s, i)
    if m and m.end() > i:
        t = m.group(0)
        return Num(t, m.group(2) is None and m.group(3) is None), m.end()
    raise Bad("token")


def one_object(s: str):
    """The dict of a line that is exactly one JSON object, or raise Bad."""
    v, i = _value(s, 0)
    if _skip(s, i) != len(s) or not isinstance(v, dict):
        raise Bad("not one object")
    return v


def _iso_date(t: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def release_date(t: str):
    """(date, pattern) for release-date text, or (None, None)."""
    m = re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})", t)
    if m:
        d = _dmy(m, "d-MMM-yy")
        if d:
            return d
    m = re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{2})", t)
    if m:
        d = _dmy(m, "d MMM yy")
        if d:
            return d
    d = _iso_date(t)
    return (d, "yyyy-MM-dd") if d else (None, None)


def _dmy(m, pattern):
    mon = MONTHS.get(m.group(2).lower())
    yy = int(m.group(3))
    year = 2000 + yy if yy < 30 else 1900 + yy
    try:
        return dt.date(year, mon, int(m.group(1))), pattern
    except (TypeError, ValueError):
        return None


def _float32(text: str) -> float:
    return float(np.float32(float(text)))


def _in_range(number: float):
    return (None, True) if abs(number) == float("inf") else (number, False)


def convert(value, kind: str):
    """(converted, failed) of one present JSON value under a declared kind."""
    if value is None:
        return None, False
    if kind == "string":
        if isinstance(value, str):
            return value, False
        if isinstance(value, bool):
            return str(value).lower(), False
        return (value.text if value.is_int else value), False  # a fraction may be written in another way
    if kind in ("bigint", "int"):
        if isinstance(value, Num) and value.is_int:
            n = int(value.text)
            limit = 2**63 if kind == "bigint" else 2**31
            if -limit <= n < limit:
                return n, False
        return None, True
    if kind == "double":
        return _in_range(float(value.text)) if isinstance(value, Num) else (None, True)
    if kind == "float":
        return _in_range(_float32(value.text)) if isinstance(value, Num) else (None, True)
    if kind == "date":
        d = _iso_date(value) if isinstance(value, str) else None
        return (d, d is None)
    if kind == "release":
        d = release_date(value)[0] if isinstance(value, str) else None
        return (d, d is None)
    raise ValueError(kind)


CAR_KINDS = {
    "Name": "string", "Miles_per_Gallon": "double", "Cylinders": "bigint",
    "Displacement": "double", "Horsepower": "bigint", "Weight_in_lbs": "bigint",
    "Acceleration": "double", "Year": "date", "Origin": "string",
}
MOVIE_KINDS = {
    "Title": "string", "US_Gross": "bigint", "Worldwide_Gross": "bigint",
    "US_DVD_Sales": "bigint", "Production_Budget": "bigint", "Release_Date": "release",
    "MPAA_Rating": "string", "Running_Time_min": "int", "Distributor": "string",
    "Source": "string", "Major_Genre": "string", "Creative_Type": "string",
    "Director": "string", "Rotten_Tomatoes_Rating": "int", "IMDB_Rating": "float",
    "IMDB_Votes": "int",
}


def parse_json_line(value: str, kinds: dict[str, str]):
    """Fields and corrupt flag of one non-blank line, or None for a blank line."""
    if value is None or value.strip(_WS + "\x0b\x0c") == "":
        return None
    try:
        obj = one_object(value)
    except Bad:
        return {**{k: None for k in kinds}, "corrupt": value}
    out, failed = {}, False
    for k, kind in kinds.items():
        v, bad = convert(obj.get(k), kind)
        out[k] = v
        failed |= bad
    out["corrupt"] = value if failed else None
    return out


def parse_stock_line(line_no: int, value: str):
    """Fields and corrupt flag of one stock CSV line, or None when it is skipped."""
    if line_no == 1:
        return None
    line = value[:-1] if value.endswith("\r") else value
    if line == "":
        return None
    fields = next(csv.reader([line]))
    failed = len(fields) != 3
    padded = (fields + [None, None, None])[:3]
    symbol, date_text, price_text = [f if f != "" else None for f in padded]
    date = None
    if date_text is not None:
        m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{4})", date_text)
        mon = MONTHS.get(m.group(1).lower()) if m else None
        try:
            date = dt.date(int(m.group(3)), mon, int(m.group(2))) if mon else None
        except ValueError:
            date = None
        failed |= date is None
    price = None
    if price_text is not None:
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", price_text):
            price, overflow = _in_range(_float32(price_text))
            failed |= overflow
        else:
            failed = True
    return {"symbol": symbol, "date": date, "price": price, "corrupt": line if failed else None}


def float32_bits(x: float) -> int:
    return struct.unpack("<I", struct.pack("<f", x))[0]


def infer_types(values) -> dict[str, str]:
    """Column types of landed JSON lines by the inference rules; keys sorted by code point."""
    seen: dict[str, set] = {}
    other_lines = False
    for value in values:
        if value is None or value.strip(_WS + "\x0b\x0c") == "":
            continue
        try:
            obj = one_object(value)
        except Bad:
            other_lines = True
            continue
        for k, v in obj.items():
            kinds = seen.setdefault(k, set())
            if v is None:
                continue
            if isinstance(v, bool):
                kinds.add("boolean")
            elif isinstance(v, Num):
                if not v.is_int:
                    kinds.add("double")
                else:
                    kinds.add("bigint" if -(2**63) <= int(v.text) < 2**63 else "wide integer")
            else:
                kinds.add("string")
    out = {}
    for k, kinds in seen.items():
        if kinds == {"bigint"}:
            out[k] = "bigint"
        elif "double" in kinds and kinds <= {"bigint", "double", "wide integer"}:
            out[k] = "double"
        elif kinds == {"boolean"}:
            out[k] = "boolean"
        else:
            out[k] = "string"
    if other_lines:
        out["_corrupt_record"] = "string"
    return {k: out[k] for k in sorted(out)}
