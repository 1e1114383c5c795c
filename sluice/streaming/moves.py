"""Keep a table of large price moves up to date while prices land late, twice or corrected.

A move compares a symbol's price with that of its nearest earlier date.  A late price can come between
two dates, and a restated one changes the moves on both sides, so the stream keeps the price of every
date of each symbol as keyed state.  That state grows with the calendar, not with the rows that land.

Each batch stores only what changed: moves that are new or different, and marks for those that no
longer hold.  Readers take the last entry of each symbol and date.  Needs numpy, pandas and pyarrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.streaming.landing import BATCH, landed_stream, last_committed_batch, write_batch

# One price of a symbol: the day (since 1970), when and in which line it landed, and the price.
PRICE = np.dtype([("day", "i4"), ("landed", "i8"), ("line", "i8"), ("price", "f4")])
# A symbol's price on a day, that of its nearest earlier day, and the change as a share of the earlier one.
MOVE = np.dtype([("day", "i4"), ("price", "f4"), ("previous_day", "i4"), ("previous_price", "f4"), ("change", "f8")])
CHANGES = "symbol string, day int, price float, previous_day int, previous_price float, change double, holds boolean"


@dataclass(frozen=True)
class PriceMoves:
    """Where prices land, and where the table of moves and the progress go.

    ``parse`` returns ``symbol``, ``date``, ``price``, ``landed_at`` and ``line_id``, all present.
    Moves of more than ``threshold``, as a share of the earlier price, are kept.
    """

    landing: str
    output: str
    checkpoint: str
    parse: Callable[[DataFrame], DataFrame]
    threshold: float = 0.1
    files_per_batch: int = 1


def with_later_prices(held: np.ndarray, landed: np.ndarray) -> np.ndarray:
    """One price per day, in order of days: the one that landed last."""
    both = np.concatenate([held, landed])
    both = both[np.lexsort([both[name] for name in ("price", "line", "landed", "day")])]
    return both[np.append(both["day"][1:] != both["day"][:-1], True)] if len(both) else both


def moves(held: np.ndarray, threshold: float) -> np.ndarray:
    """The moves above the threshold, in order of days."""
    price = held["price"].astype(np.float64)
    base = np.where(price[:-1] == 0, np.nan, price[:-1])
    change = (price[1:] - base) / base
    at = np.flatnonzero((change > threshold) | (change < -threshold))
    found = np.empty(len(at), dtype=MOVE)
    found["day"], found["price"] = held["day"][at + 1], held["price"][at + 1]
    found["previous_day"], found["previous_price"] = held["day"][at], held["price"][at]
    found["change"] = change[at]
    return found


def changed_moves(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The moves of ``new`` that ``old`` lacks or has differently, and those of ``old`` whose day ``new`` lacks."""
    _, in_old, in_new = np.intersect1d(old["day"], new["day"], assume_unique=True, return_indices=True)
    differs, gone = np.ones(len(new), dtype=bool), np.ones(len(old), dtype=bool)
    differs[in_new] = old[in_old] != new[in_new]
    gone[in_old] = False
    return new[differs], old[gone]


def _changes(threshold: float) -> Callable:
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = np.frombuffer(bytes(state.get[0]), dtype=PRICE) if state.exists else np.empty(0, dtype=PRICE)
        held = before
        for frame in frames:
            landed = np.empty(len(frame), dtype=PRICE)
            for name in PRICE.names:
                landed[name] = frame[name]
            held = with_later_prices(held, landed)
        state.update((held.tobytes(),))
        hold, gone = changed_moves(moves(before, threshold), moves(held, threshold))
        rows = np.concatenate([hold, gone])
        columns = {"symbol": np.full(len(rows), key[0], dtype=object), **{name: rows[name] for name in MOVE.names}}
        yield pd.DataFrame({**columns, "holds": np.arange(len(rows)) < len(hold)}, copy=False)

    return update


def start_price_moves(spark: SparkSession, job: PriceMoves) -> StreamingQuery:
    """Start (or resume from its checkpoint) the stream that keeps ``job``'s table up to date."""
    prices = job.parse(landed_stream(spark, job.landing, job.files_per_batch)).select(
        "symbol",
        F.unix_date("date").alias("day"),
        F.unix_micros("landed_at").alias("landed"),
        F.col("line_id").alias("line"),
        "price",
    )
    changes = prices.groupBy("symbol").applyInPandasWithState(
        _changes(job.threshold), CHANGES, "prices binary", "update", GroupStateTimeout.NoTimeout
    )
    return (
        changes.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, job.output, batch_id))
        .option("checkpointLocation", job.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_price_moves(spark: SparkSession, job: PriceMoves) -> DataFrame:
    """The moves that hold as of the last finished batch."""
    stored = spark.read.schema(f"{CHANGES}, {BATCH} long").parquet(job.output)
    finished = stored.where(F.col(BATCH) <= last_committed_batch(spark, job.checkpoint))
    entry = F.struct("price", "previous_day", "previous_price", "change", "holds")
    last = finished.groupBy("symbol", "day").agg(F.max_by(entry, BATCH).alias("last"))
    return last.where("last.holds").select(
        "symbol",
        F.date_from_unix_date("day").alias("date"),
        "last.price",
        F.date_from_unix_date("last.previous_day").alias("previous_date"),
        "last.previous_price",
        "last.change",
    )
