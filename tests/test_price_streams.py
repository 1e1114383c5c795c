"""Repeats and price moves of streams don't depend on how files are grouped into batches."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import pairwise

import numpy as np
import pytest

from sluice import schemas
from sluice.streaming.landing import VERSIONS, read_output
from sluice.streaming.moves import MOVE, PriceMoves, changed_moves, read_price_moves, start_price_moves
from sluice.streaming.repeats import RowsOnce, start_rows_once
from sluice.plans.stocks import well_formed_prices

START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Made-up price files of two symbols, landing a day or two apart, and their rows in order."""
    folder, pick, rows, landed = tmp_path_factory.mktemp("landing"), random.Random(4), [], START
    for i in range(9):
        landed += dt.timedelta(hours=pick.choice([24, 48, 168]))
        lines = [(i * 100, f"{i}.csv", 1, landed, "symbol,date,price")]
        for j in range(1, 15):
            symbol, day, price = pick.choice("AB"), dt.date(2004, 1, pick.randint(1, 9)), pick.choice([0.0, 10.0, 10.5, 12.0])
            lines.append((i * 100 + j, f"{i}.csv", j + 1, landed, f"{symbol},{day:%b} {day.day} 2004,{price}"))
            rows.append((i * 100 + j, landed, symbol, day, price))
        spark.createDataFrame(lines, schemas.LANDED_LINE).coalesce(1).write.parquet(f"{folder}/{i}")
        part = next((folder / str(i)).glob("part-*.parquet"))
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
    return f"{folder}/*", rows


@pytest.mark.parametrize("files_per_batch", [2, 100])
def test_rows_once(spark, landing, scratch, files_per_batch):
    folder, rows = landing
    job = RowsOnce(
        folder, f"{scratch}/out", f"{scratch}/memory", f"{scratch}/progress", well_formed_prices,
        ["symbol", "date", "price"], delay_hours=168, files_per_batch=files_per_batch,
    )
    start_rows_once(spark, job).awaitTermination()
    seen, want = {}, []
    for line, landed, *price in rows:
        last = seen.get(tuple(price))
        if last is None or landed - last > dt.timedelta(hours=168):
            want.append((line, landed, *price))
        seen[tuple(price)] = landed
    got = read_output(spark, job.output, ["line_id", "landed_at", "symbol", "date", "price"], job.checkpoint)
    assert sorted(map(tuple, got.collect())) == want
    remembered = spark.read.parquet(job.memory)
    assert remembered.select("batch_id").distinct().count() <= VERSIONS
    newest = remembered.where(f"batch_id = {-(-9 // files_per_batch) - 1}")
    assert newest.count() == sum(rows[-1][1] - at <= dt.timedelta(hours=168) for at in seen.values())


@pytest.mark.parametrize("files_per_batch", [2, 100])
def test_price_moves(spark, landing, scratch, files_per_batch):
    folder, rows = landing
    job = PriceMoves(folder, f"{scratch}/out", f"{scratch}/progress", well_formed_prices, files_per_batch=files_per_batch)
    start_price_moves(spark, job).awaitTermination()
    prices = {}
    for _, _, symbol, day, price in rows:
        prices.setdefault(symbol, {})[day] = price
    want = [
        (symbol, day, days[day], before, days[before], (days[day] - days[before]) / days[before])
        for symbol, days in prices.items() for before, day in pairwise(sorted(days))
        if days[before] and abs(days[day] - days[before]) / days[before] > 0.1
    ]
    assert sorted(map(tuple, read_price_moves(spark, job).collect())) == sorted(want)


def test_only_changed_moves_are_stored():
    kept, restated, undone = (3, 12.0, 1, 10.0, 0.2), (5, 9.0, 3, 12.0, -0.25), (8, 12.0, 5, 9.0, 1 / 3)
    corrected, late = (5, 6.0, 3, 12.0, -0.5), (9, 12.0, 5, 6.0, 1.0)
    old, new = np.array([kept, restated, undone], dtype=MOVE), np.array([kept, corrected, late], dtype=MOVE)
    hold, gone = changed_moves(old, new)
    assert hold.tolist() == new[1:].tolist()
    assert gone.tolist() == old[2:].tolist()
    assert [len(part) for part in changed_moves(old[:0], new)] == [3, 0]
    assert [len(part) for part in changed_moves(old, new[:0])] == [0, 3]
