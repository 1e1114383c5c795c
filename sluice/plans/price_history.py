"""Jobs that follow stock prices through time: what was known when, what is missing, what looks wrong.

All start from well-formed price lines.  Work is split by symbol and day or by symbol and period, so
a symbol with a large share of all lines is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.common import landed
from sluice.plans.stocks import (
    STOCK_CLEAN_SQL,
    STOCK_CLOSING_PRICES_SQL,
    stock_closing_prices,
    well_formed_prices,
)
from sluice.sinks.files import write_parquet
from sluice.workspace import run_folder

# Days before a date whose prices its own is compared with, and how many prices they must hold.
OUTLIER_DAYS = 90
OUTLIER_PRICES = 5
# Days that one task compares; each part also gets the OUTLIER_DAYS before it.
PERIOD_DAYS = 720

# Size of a month's price summary.  The share of rows below an estimate is off by about 0.5%.
SKETCH_SIZE = 800

# Every price of a symbol and day that a differing one replaced, and when each was known (DuckDB SQL).
PRICE_VERSIONS_SQL = f"""
WITH landed AS (
  SELECT symbol, date, timezone('UTC', landed_at) AS known_from, arg_max(price, line_id) AS price
  FROM ({STOCK_CLEAN_SQL}) JOIN (SELECT line_id, landed_at FROM stock_csv) USING (line_id) GROUP BY ALL
), changed AS (
  SELECT *, lag(price) OVER (PARTITION BY symbol, date ORDER BY known_from) AS before FROM landed
)
SELECT symbol, date, known_from,
       lead(known_from) OVER (PARTITION BY symbol, date ORDER BY known_from) AS known_until, price
FROM changed WHERE before IS DISTINCT FROM price
"""

# Runs of market days without a price between a symbol's first and last one (DuckDB SQL).
TRADING_GAPS_SQL = f"""
WITH prices AS (SELECT DISTINCT symbol, date FROM ({STOCK_CLEAN_SQL})),
spans AS (SELECT symbol, min(date) AS first, max(date) AS last FROM prices GROUP BY symbol),
missing AS (
  SELECT s.symbol, d.date,
         (SELECT max(p.date) FROM prices p WHERE p.symbol = s.symbol AND p.date < d.date) AS before
  FROM spans s JOIN (SELECT DISTINCT date FROM prices) d ON d.date > s.first AND d.date < s.last
  ANTI JOIN prices p ON p.symbol = s.symbol AND p.date = d.date
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY symbol, before
"""

# Prices over twice or under half the median of the symbol's 90 days before (DuckDB SQL).
PRICE_OUTLIERS_SQL = f"""
WITH prices AS (SELECT symbol, date, line_id, price FROM ({STOCK_CLOSING_PRICES_SQL})),
compared AS (
  SELECT p.symbol, p.date, p.line_id, p.price, list_sort(list(CAST(q.price AS DOUBLE))) AS b
  FROM prices p JOIN prices q ON q.symbol = p.symbol AND q.date BETWEEN p.date - {OUTLIER_DAYS} AND p.date - 1
  GROUP BY ALL HAVING count(*) >= {OUTLIER_PRICES}
), medians AS (
  SELECT symbol, date, line_id, price, (b[(len(b) + 1) // 2] + b[len(b) // 2 + 1]) / 2 AS median FROM compared
)
SELECT * FROM medians WHERE median > 0 AND (price > 2 * median OR price < median / 2)
"""


def price_versions(prices: DataFrame) -> DataFrame:
    """Every version of the price of each ``symbol`` and ``date``, and the time in which it was the known one.

    ``prices`` also has ``price``, ``landed_at`` and ``line_id``.  Of lines landed together the one with
    the greatest ``line_id`` counts.  A repeated price starts no version.  ``known_until`` is null for the
    current one.
    """
    landings = prices.groupBy("symbol", "date", F.col("landed_at").alias("known_from")).agg(
        F.max_by("price", "line_id").alias("price")
    )
    in_order = Window.partitionBy("symbol", "date").orderBy("known_from")
    changed = landings.withColumn("before", F.lag("price").over(in_order)).where(~F.col("before").eqNullSafe(F.col("price")))
    return changed.select(
        "symbol", "date", "known_from", F.lead("known_from").over(in_order).alias("known_until"), "price"
    )


def prices_known_at(versions: DataFrame, time: Column) -> DataFrame:
    """The price list as it was known at ``time``: at most one price for a symbol and day."""
    known = (F.col("known_from") <= time) & (F.col("known_until").isNull() | (F.col("known_until") > time))
    return versions.where(known).select("symbol", "date", "price")


def stock_price_versions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All versions of the landed stock prices, stored as a table and read back."""
    out = out or run_folder(spark, "stock_price_versions")
    write_parquet(price_versions(well_formed_prices(landed(spark, folder, "stock_csv"))), out, mode="overwrite")
    return spark.read.parquet(out)


def trading_gaps(prices: DataFrame) -> DataFrame:
    """Runs of market days without a price of a ``symbol``, between its first and its last ``date``.

    A market day is one on which any symbol has a price.  A symbol has at most one row a market day, so
    ordering them is a small task even for the most frequent one.
    """
    prices = prices.select("symbol", "date").distinct()
    days = prices.select("date").distinct()
    calendar = Window.orderBy("date")  # one row for each market day in the whole history
    days = days.select(
        "date",
        F.row_number().over(calendar).alias("day"),
        F.lag("date").over(calendar).alias("day_before"),
        F.lead("date").over(calendar).alias("day_after"),
    )
    by_day = Window.partitionBy("symbol").orderBy("date")
    return (
        prices.join(F.broadcast(days), "date")
        .select(
            "symbol",
            F.lag("day_after").over(by_day).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day") - F.lag("day").over(by_day) - 1).cast("long").alias("missing_days"),
        )
        .where("missing_days > 0")
    )


def stock_trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in the landed stock prices, which hint at missing deliveries and trading halts."""
    return trading_gaps(well_formed_prices(landed(spark, folder, "stock_csv")))


def price_outliers(prices: DataFrame, days: int = OUTLIER_DAYS, least: int = OUTLIER_PRICES) -> DataFrame:
    """Rows of ``prices`` over twice or under half the median of the ``days`` before, as ``median``.

    ``prices`` has one row for each ``symbol`` and ``date``.  Dates with fewer than ``least`` prices
    before them, or with a median of 0 or less, are left out.  History is cut into periods that
    overlap by ``days``, so a symbol's whole history need not be in one task.
    """
    day = F.unix_date("date")
    period = F.floor(day / PERIOD_DAYS)
    next_needs = F.pmod(day, F.lit(PERIOD_DAYS)) >= PERIOD_DAYS - days
    placed = prices.select(
        "*", day.alias("day"), period.alias("own"),
        F.explode(F.when(next_needs, F.array(period, period + 1)).otherwise(F.array(period))).alias("period"),
    )
    before = Window.partitionBy("symbol", "period").orderBy("day").rangeBetween(-days, -1)
    compared = placed.withColumn("before", F.collect_list(F.col("price").cast("double")).over(before))
    compared = compared.where((F.col("own") == F.col("period")) & (F.size("before") >= least))
    compared = compared.withColumn("before", F.array_sort("before"))
    size = F.size("before")
    middle = F.get("before", F.floor((size - 1) / 2).cast("int")) + F.get("before", F.floor(size / 2).cast("int"))
    price = F.col("price").cast("double")
    return (
        compared.withColumn("median", middle / 2)
        .where((F.col("median") > 0) & ((price > 2 * F.col("median")) | (price < F.col("median") / 2)))
        .select(*prices.columns, "median")
    )


def stock_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Closing prices far from what their symbol cost in the three months before, for review."""
    prices = stock_closing_prices(spark, folder).select("symbol", "date", "line_id", "price")
    return price_outliers(prices)


def month_summaries(prices: DataFrame) -> DataFrame:
    """The number of ``prices`` in each ``month`` and a sketch of them, which merges with other months'."""
    return prices.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("prices"), F.kll_sketch_agg_float("price", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def price_quantiles(summaries: DataFrame, *groups: Column) -> DataFrame:
    """``prices``, ``p10``, ``p50`` and ``p90`` of the months in ``summaries``, for each of ``groups`` if given."""
    merged = summaries.groupBy(*groups).agg(
        F.sum("prices").alias("prices"), F.kll_merge_agg_float("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    estimates = {f"p{q}": F.kll_sketch_get_quantile_float("sketch", F.lit(q / 100)) for q in (10, 50, 90)}
    return merged.where("prices > 0").withColumns(estimates).drop("sketch")


def stock_price_quantiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Price quantiles of each year, made from stored summaries of its months."""
    out = out or run_folder(spark, "stock_price_summaries")
    write_parquet(month_summaries(well_formed_prices(landed(spark, folder, "stock_csv"))), out, mode="overwrite")
    return price_quantiles(spark.read.parquet(out), F.year("month").alias("year"))
