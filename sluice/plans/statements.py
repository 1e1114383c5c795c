"""DuckDB statements of what the JSON jobs return, built from the field kinds of each source.

The statements are the jobs' own cross-check: the same rules written as SQL over the landing
tables (registered as views under their names), evaluated by DuckDB and compared with the
Spark results in the tests.
"""

from __future__ import annotations

# Field kinds of the JSON sources, as the DuckDB statements below convert them.
CAR_KINDS = [
    ("Name", "string"), ("Miles_per_Gallon", "double"), ("Cylinders", "bigint"),
    ("Displacement", "double"), ("Horsepower", "bigint"), ("Weight_in_lbs", "bigint"),
    ("Acceleration", "double"), ("Year", "iso_date"), ("Origin", "string"),
]
MOVIE_KINDS = [
    ("Title", "string"), ("US_Gross", "bigint"), ("Worldwide_Gross", "bigint"),
    ("US_DVD_Sales", "bigint"), ("Production_Budget", "bigint"), ("Release_Date", "release_date"),
    ("MPAA_Rating", "string"), ("Running_Time_min", "int"), ("Distributor", "string"),
    ("Source", "string"), ("Major_Genre", "string"), ("Creative_Type", "string"),
    ("Director", "string"), ("Rotten_Tomatoes_Rating", "int"), ("IMDB_Rating", "float"),
    ("IMDB_Votes", "int"),
]

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _two_digit_year_date(text: str, sep: str) -> str:
    day = f"CAST(regexp_extract({text}, '^([0-9]+)', 1) AS INTEGER)"
    month = f"list_position({_MONTHS}, lower(regexp_extract({text}, '([A-Za-z]+)', 1)))"
    yy = f"CAST(regexp_extract({text}, '([0-9]+)$', 1) AS INTEGER)"
    year = f"(CASE WHEN {yy} < 30 THEN 2000 + {yy} ELSE 1900 + {yy} END)"
    shape = f"[0-9]{{1,2}}{sep}[A-Za-z]{{3}}{sep}[0-9]{{2}}"
    return (
        f"CASE WHEN regexp_full_match({text}, '{shape}') AND {month} > 0 THEN "
        f"CAST(try_strptime(printf('%04d-%02d-%02d', {year}, {month}, {day}), '%Y-%m-%d') AS DATE) END"
    )


def _iso_date(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    )


def release_date_sql(text: str) -> str:
    """DuckDB date of release-date text under d-MMM-yy, d MMM yy, yyyy-MM-dd in that order."""
    return (
        f"coalesce({_two_digit_year_date(text, '-')}, {_two_digit_year_date(text, ' ')}, "
        f"{_iso_date(text)})"
    )


def release_pattern_sql(text: str) -> str:
    return (
        f"CASE WHEN {_two_digit_year_date(text, '-')} IS NOT NULL THEN 'd-MMM-yy' "
        f"WHEN {_two_digit_year_date(text, ' ')} IS NOT NULL THEN 'd MMM yy' "
        f"WHEN {_iso_date(text)} IS NOT NULL THEN 'yyyy-MM-dd' END"
    )


def _typed(kind: str, t: str, s: str) -> str:
    numeric = f"{t} IN ('BIGINT', 'UBIGINT')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    if kind == "bigint":
        return f"CASE WHEN {numeric} THEN TRY_CAST({s} AS BIGINT) END"
    if kind == "int":
        return f"CASE WHEN {numeric} THEN TRY_CAST({s} AS INTEGER) END"
    if kind == "double":
        return f"CASE WHEN {numeric} OR {t} = 'DOUBLE' THEN CAST({s} AS DOUBLE) END"
    if kind == "float":
        return f"CASE WHEN {numeric} OR {t} = 'DOUBLE' THEN CAST({s} AS FLOAT) END"
    if kind == "iso_date":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {_iso_date(s)} END"
    if kind == "release_date":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {release_date_sql(s)} END"
    raise ValueError(kind)


def json_objects_sql(table: str) -> str:
    """DuckDB statement of the non-blank JSON lines with ``doc`` and ``is_object``.

    Lines blank after trimming are skipped.  A line that is not valid JSON is read again with
    single quotes turned into double quotes (escaped apostrophes kept, double quotes escaped),
    which is how a single-quoted line reads.  DuckDB's reader accepts a comma before a closing
    brace, which standard JSON does not, so such lines are rejected explicitly.
    """
    return f"""
WITH src AS (
  SELECT line_id, file_name, line_no, value FROM {table}
  WHERE NOT regexp_full_match(value, '\\s*')
), docs AS (
  SELECT *, CASE WHEN json_valid(value) THEN value ELSE
           replace(replace(replace(replace(value, '\\''', chr(1)), '"', '\\"'), '''', '"'),
                   chr(1), '''') END AS doc
  FROM src
)
SELECT *, CASE WHEN json_valid(doc) AND NOT regexp_matches(doc, ',\\s*[}}\\]]')
               THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
FROM docs
"""


def inferred_schema_sql(table: str) -> str:
    """DuckDB statement of the inferred schema of a JSON landing table: position, name, type.

    ``json_group_structure`` merges the value kinds of every one-object line per key.
    """
    return f"""
WITH lines AS ({json_objects_sql(table)}),
merged AS (SELECT json_group_structure(CAST(doc AS JSON)) AS s FROM lines WHERE is_object),
columns AS (
  SELECT k AS name, json_extract_string(s, '$."' || k || '"') AS kind
  FROM merged, unnest(json_keys(s)) AS u(k)
  UNION ALL
  SELECT '_corrupt_record', 'VARCHAR' WHERE EXISTS (SELECT 1 FROM lines WHERE NOT is_object)
)
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position, name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN 'bigint' WHEN kind = 'DOUBLE' THEN 'double'
            WHEN kind = 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS type
FROM columns
"""


def json_lines_sql(table: str, kinds: list[tuple[str, str]]) -> str:
    """DuckDB statement of the JSON line parse (see :func:`json_objects_sql` for the lines).

    Columns: line_id, file_name, line_no, value, the typed fields, corrupt, then is_object and
    each field's JSON kind and text (``t_<field>``, ``s_<field>``).  Fields must have the JSON
    kind their type needs.
    """
    parts = []
    fails = []
    for name, kind in kinds:
        t, s = f"t_{name}", f"s_{name}"
        parts.append(f"json_type(doc2, '$.\"{name}\"') AS {t}, doc2 ->> '$.\"{name}\"' AS {s}")
        value = _typed(kind, t, s)
        fails.append(f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({value}) IS NULL)")
    fields = ", ".join(
        f"CASE WHEN is_object THEN {_typed(kind, f't_{name}', f's_{name}')} END AS {name}"
        for name, kind in kinds
    )
    return f"""
WITH fields AS (
  SELECT line_id, file_name, line_no, value, is_object, {", ".join(parts)}
  FROM (SELECT *, CASE WHEN is_object THEN doc END AS doc2 FROM ({json_objects_sql(table)}))
)
SELECT line_id, file_name, line_no, value, {fields},
       CASE WHEN NOT is_object OR {" OR ".join(fails)} THEN value END AS corrupt,
       is_object, {", ".join(f"t_{n}, s_{n}" for n, _ in kinds)}
FROM fields
"""
