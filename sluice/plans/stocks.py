"""Jobs over the landed stock price CSV files (``stock_csv``), the largest landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import rows
from sluice.operators.quality import split_required
from sluice.plans.common import STOCK_FIELDS, landed, parse_stocks, stocks
from sluice.sources import delimited_lines
from sluice.sinks import files
from sluice.workspace import run_folder

PARSED_STOCK = ["line_id", *STOCK_FIELDS]

# Stock lines without the header line of each file and without lines that are empty once
# one trailing carriage return is removed (DuckDB SQL).
STOCK_BODY_LINES = """
SELECT line_id,
       CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
FROM stock_csv WHERE line_no <> 1
"""

# Number of parsed stock rows (DuckDB SQL).
STOCK_LINE_COUNT_SQL = f"""
SELECT count(*) AS rows FROM ({STOCK_BODY_LINES}) WHERE line <> ''
"""

# Distinct first fields of the stock lines: a field in double quotes loses them (a doubled
# quote inside stands for one), an empty field is null (DuckDB SQL).
STOCK_SYMBOLS_SQL = f"""
SELECT DISTINCT nullif(
         CASE WHEN starts_with(line, '"')
              THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE regexp_extract(line, '^([^,]*)', 1) END, '') AS symbol
FROM ({STOCK_BODY_LINES}) WHERE line <> ''
"""

# The parsed stock price lines, stated field by field (DuckDB SQL): fields split at commas
# outside double quotes, quotes removed (a doubled quote inside stands for one), empty
# fields null, dates as MMM d yyyy real dates, prices as plain decimals, and the line kept in
# corrupt when it has other than three fields or a non-empty date or price fails.
STOCK_ROWS_SQL = f"""
WITH split AS (
  SELECT line_id, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM ({STOCK_BODY_LINES}) WHERE line <> ''
), fields AS (
  SELECT line_id, line, len(raw) AS n,
         list_transform(raw, lambda f: nullif(
           CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
  FROM split
), typed AS (
  SELECT line_id, line, n, f[1] AS symbol, f[2] AS date_text, f[3] AS price_text,
         CASE WHEN regexp_full_match(f[2], '[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{4}}')
              THEN CAST(try_strptime(f[2], '%b %-d %Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(f[3] AS FLOAT) END AS price
  FROM fields
)
SELECT line_id, symbol, date, price,
       CASE WHEN n <> 3 OR (date_text IS NOT NULL AND date IS NULL)
                 OR (price_text IS NOT NULL AND price IS NULL) THEN line END AS corrupt
FROM typed
"""

# Parsed stock rows without the flag column (DuckDB SQL).
STOCK_PARSED_SQL = f"SELECT line_id, symbol, date, price FROM ({STOCK_ROWS_SQL})"

# Well-formed stock rows with all three fields present (DuckDB SQL).
STOCK_CLEAN_SQL = f"""
SELECT line_id, symbol, date, price FROM ({STOCK_ROWS_SQL})
WHERE corrupt IS NULL AND symbol IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
"""

# Stock rows held back by the required-field check, with the landed line and the first
# failing reason (DuckDB SQL).
STOCK_QUARANTINE_SQL = f"""
SELECT r.line_id, s.value AS raw_line,
       CASE WHEN r.corrupt IS NOT NULL THEN 'malformed' WHEN r.symbol IS NULL THEN 'missing symbol'
            WHEN r.date IS NULL THEN 'missing date' ELSE 'missing price' END AS reason
FROM ({STOCK_ROWS_SQL}) AS r JOIN stock_csv AS s ON s.line_id = r.line_id
WHERE r.corrupt IS NOT NULL OR r.symbol IS NULL OR r.date IS NULL OR r.price IS NULL
"""

# Latest landed price per symbol and day over the well-formed rows (DuckDB SQL).
STOCK_CLOSING_PRICES_SQL = f"""
SELECT symbol, date, arg_max(price, (landed_at, line_id)) AS price,
       arg_max(line_id, (landed_at, line_id)) AS line_id, count(*) AS statements
FROM ({STOCK_CLEAN_SQL}) JOIN (SELECT line_id, landed_at FROM stock_csv) USING (line_id)
GROUP BY symbol, date
"""

# Latest price of each symbol (DuckDB SQL).
STOCK_LATEST_PRICES_SQL = f"""
SELECT symbol, max(date) AS date, arg_max(price, date) AS price, arg_max(line_id, date) AS line_id
FROM ({STOCK_CLOSING_PRICES_SQL}) GROUP BY symbol
"""

# Closing prices by month, with the change on the symbol's month before (DuckDB SQL).
STOCK_MONTHLY_SUMMARY_SQL = f"""
WITH months AS (
  SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
         min(price) AS low, max(price) AS high, arg_max(price, date) AS close
  FROM ({STOCK_CLOSING_PRICES_SQL}) GROUP BY ALL
), placed AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY month) AS previous_close FROM months
)
SELECT *, (CAST(close AS DOUBLE) - previous_close) / nullif(CAST(previous_close AS DOUBLE), 0) AS change
FROM placed
"""

# Relative standard error asked of the distinct-symbol sketch.  The estimate must fall within
# 5% of the exact count in 95% of runs, so the error may be at most 5% / 1.96 = 2.55%.  Asking
# for 2% gives HyperLogLog++ 2^12 registers, an actual standard error of 1.73%, which puts 5%
# at 2.9 standard errors.
SYMBOL_SKETCH_RSD = 0.02


def stocks_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock line but headers and empty lines, parsed; ``corrupt`` flags bad lines."""
    return stocks(spark, folder)


def parsed_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed stock rows without the flag column (flagged rows kept as parsed)."""
    return stocks(spark, folder).select(*PARSED_STOCK)


def stocks_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of parsed stock rows, malformed ones included.

    The parser turns every line it keeps into exactly one row, so the count needs the line
    selection only (no header lines, no empty lines), not the parse.
    """
    lines = landed(spark, folder, "stock_csv")
    return rows.row_count(delimited_lines.lines_parsed(lines, header=True))


def stock_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct symbol values (exact text; null is one value)."""
    return rows.distinct_rows(parsed_stocks(spark, folder), ["symbol"])


def stock_symbols_approx_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct non-null symbols (HyperLogLog++ over every row)."""
    df = parsed_stocks(spark, folder)
    return df.agg(
        F.approx_count_distinct("symbol", rsd=SYMBOL_SKETCH_RSD).cast("double").alias("symbols")
    )


def stocks_csv_to_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parsed stock rows written as a Parquet folder (replacing it) and read back."""
    out = out or run_folder(spark, "stocks_csv_to_parquet")
    files.write_parquet(parsed_stocks(spark, folder), out, mode="overwrite")
    return spark.read.parquet(out)


def required_fields_split(
    spark: SparkSession, folder: str, out: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Clean stock rows and the quarantine (line_id, raw line, reason), both stored."""
    out = out or run_folder(spark, "stocks_required_fields")
    parsed = stocks(spark, folder, keep=("line_id", "value"))
    clean, quarantine = split_required(
        spark, parsed, ["symbol", "date", "price"], out, raw=F.col("value")
    )
    return clean.select(*PARSED_STOCK), quarantine


def stocks_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows with symbol, date and price all present and well-formed."""
    return required_fields_split(spark, folder)[0]


def stocks_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The stock rows held back by the required-field check: line_id, raw line and reason."""
    return required_fields_split(spark, folder)[1]


def well_formed_prices(lines: DataFrame) -> DataFrame:
    """Rows of landed price lines that parse and have all three fields, with ``landed_at``."""
    present = F.col("corrupt").isNull()
    for name in STOCK_FIELDS:
        present = present & F.col(name).isNotNull()
    return parse_stocks(lines, keep=("line_id", "landed_at")).where(present)


def stock_closing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One closing price per symbol and day: the price of the latest landed line.

    Repeated lines and restated prices collapse to one row.  Only well-formed rows with all three
    fields count.  The grouping is by (symbol, date), so a symbol held by a large share of
    all lines still spreads over many groups, and the latest row is picked partially in every
    task before the shuffle.
    """
    landing = F.struct(F.col("landed_at"), F.col("line_id"), F.col("price"))
    return (
        well_formed_prices(landed(spark, folder, "stock_csv"))
        .groupBy("symbol", "date")
        .agg(F.max(landing).alias("latest"), F.count(F.lit(1)).alias("statements"))
        .select("symbol", "date", "latest.price", "latest.line_id", "statements")
    )


def stock_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Low, high and month-end close of each symbol by month, with the change on its last month.

    ``previous_close`` comes from the symbol's nearest earlier month with a price.  The window
    orders one row per month, so even a very common symbol has few.
    """
    months = (
        stock_closing_prices(spark, folder)
        .groupBy("symbol", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.max_by("price", "date").alias("close"),
        )
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("month"))
    close, previous = F.col("close").cast("double"), F.col("previous_close").cast("double")
    return months.withColumn("previous_close", before).withColumn(
        "change", F.try_divide(close - previous, previous)
    )
