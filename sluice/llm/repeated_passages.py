"""Remove every passage of at least ``MIN_BYTES`` bytes that also occurs elsewhere.

The exact test is a suffix array's: a backward search over the Burrows-Wheeler transform extends
intervals breadth first, which yields the common prefixes of neighbouring suffixes by increasing
length, and stops at the minimum length.  Suffixes that are still together share a passage.

One transform of a large corpus fits no machine, so the corpus is cut so that equal passages meet:

1. Each window of ``MIN_BYTES`` bytes is assigned to the gram in it with the smallest hash.  Equal
   windows have equal grams.  Consecutive windows of the same gram form a segment.
2. Segments that occur more than once as a whole are repeated, without further search.
3. The other segments whose gram occurs elsewhere go, gram by gram, through the suffix search.
4. A gram with very many different segments would overload one task.  Its windows are compared
   through their hashes instead, counted before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table, stored

MIN_BYTES = 200
GRAM_BYTES = 32
# Windows of one text that are hashed at once.
BLOCK_WINDOWS = 1_000_000
# Bytes of segments that one suffix search takes, unless a single gram has more.
SEARCH_BYTES = 400_000
# Different segments of one gram that a suffix search takes; beyond, windows are compared.
SEARCH_SEGMENTS = 1000

# Rows after which a task hands on what it has found.
ROWS_OUT = 100_000

BYTE_HASHES = np.random.default_rng(42).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every ``size`` consecutive bytes, modulo 2^64."""
    whole, done = None, 0
    power, width = BYTE_HASHES[data], 1
    while True:
        if size & width:
            part = power[done : done + len(data) - size + 1]
            whole = part if whole is None else whole * np.uint64(pow(BASE, width, 2**64)) + part
            done += width
        if width * 2 > size:
            return _mixed(whole)
        power = power[:-width] * np.uint64(pow(BASE, width, 2**64)) + power[width:]
        width *= 2


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def segments_of(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Gram hash, segment hash, first window and number of windows of each segment, by blocks."""
    text = np.frombuffer(data, dtype=np.uint8)
    for at in range(0, len(text) - MIN_BYTES + 1, BLOCK_WINDOWS):
        block = text[at : at + BLOCK_WINDOWS + MIN_BYTES - 1]
        grams = _window_hashes(block, GRAM_BYTES)
        # The hash above, the place below: the minimum is the leftmost gram of the least hash.
        least = (_mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        reach, width = MIN_BYTES - GRAM_BYTES + 1, 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        n = len(block) - MIN_BYTES + 1
        place = (np.minimum(least[:n], least[reach - width : reach - width + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=n)
        # All windows of a segment are known by the first, the last and the number between.
        windows = _window_hashes(block, MIN_BYTES)
        whole = _mixed(windows[first] * np.uint64(BASE) + windows[first + count - 1] + count.astype(np.uint64))
        yield grams[place[first]].view(np.int64), whole.view(np.int64), first + at, count


def shared_suffixes(text: np.ndarray, wanted: np.ndarray, length: int = MIN_BYTES) -> np.ndarray:
    """Which ``wanted`` positions begin a string of ``length`` bytes that begins at another one.

    The text counts as a circle; strings from wanted positions must not run over its end.
    ``length`` is at least 8: common prefixes below 8 bytes are known from the sort's first keys,
    so the expansion starts there.
    """
    n = len(text)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.roll(text, -i).astype(np.uint64)
    order = np.argsort(key)
    new = np.flatnonzero(np.diff(key[order], prepend=~key[order[0]]))
    first = key[order[new]] >> np.uint64(8)
    near = first[1:] == first[:-1]  # neighbours that share seven bytes
    low, high = new[:-1][near], new[1:][near] - 1
    together = np.ones(n + 1, dtype=bool)  # a suffix and the one before it
    together[new] = together[n] = False
    rank = np.empty(n, dtype=np.int64)
    sizes = np.diff(new, append=n)
    rank[order] = np.repeat(new, sizes)
    slots, sorted_to = np.flatnonzero(np.repeat(sizes > 1, sizes)), 8
    tied = order[slots]
    while len(tied) and sorted_to < length:  # sort what is still tied by the next bytes
        pair = rank[tied] * n + rank[(tied + sorted_to) % n]
        by = np.argsort(pair)
        tied, pair = tied[by], pair[by]
        order[slots] = tied
        group = np.flatnonzero(np.diff(rank[tied], prepend=-1))
        begins = np.repeat(group, np.diff(group, append=len(tied)))
        new = np.flatnonzero(np.diff(pair, prepend=-1))
        sizes = np.diff(new, append=len(tied))
        rank[tied] += np.repeat(new, sizes) - begins
        still = np.repeat(sizes > 1, sizes)
        tied, slots = tied[still], slots[still]
        sorted_to *= 2
    suffixes = order
    places = np.empty(n, dtype=np.int64)
    places[suffixes] = np.arange(n)
    initial = text[suffixes]
    # Where the suffix one byte longer lies: the transform's step backwards.
    backward = places[suffixes - 1]

    came_from, numbered = np.full(n + 1, -1), 0
    for _ in range(8, length):
        if not len(low):
            break
        sizes = high - low + 1
        within = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        longer = backward[within]
        came_from[longer] = np.repeat(np.arange(numbered, numbered + len(low)), sizes)
        numbered += len(low)
        after, before = np.minimum(longer + 1, n - 1), np.maximum(longer - 1, 0)
        ends = (longer == n - 1) | (came_from[after] != came_from[longer]) | (initial[after] != initial[longer])
        begins = (longer == 0) | (came_from[before] != came_from[longer]) | (initial[before] != initial[longer])
        low, high = np.sort(longer[begins]), np.sort(longer[ends])
        fresh = together[high + 1]
        together[high + 1] = False
        low, high = low[fresh], high[fresh]
    group = np.cumsum(~together[:n]) - 1
    shared = np.bincount(group, weights=wanted[suffixes])[group] > 1
    found = np.empty(n, dtype=bool)
    found[suffixes] = shared
    return found & wanted


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - edges[::2]


def _find_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["gram", "segment", "start", "n"]

    def rows() -> pd.DataFrame:
        sizes = [len(x[0]) for x in found]
        return pd.DataFrame(
            dict(zip(columns, map(np.concatenate, zip(*found)))) | {"key": np.repeat(keys, sizes), "rows": np.repeat(copies, sizes)}
        )

    for batch in batches:
        found, keys, copies, size = [], [], [], 0
        for key, text, n in zip(batch["key"], batch["text"], batch["rows"]):
            for segments in segments_of(text.encode("utf-8", "surrogatepass")):
                found.append(segments)
                keys.append(key)
                copies.append(n)
                size += len(segments[0])
            if size > ROWS_OUT:
                yield rows()
                found, keys, copies, size = [], [], [], 0
        if found:
            yield rows()


def _cut_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["gram", "segments", "copies", "start", "n"]
    for batch in batches:
        content = []
        for text, starts, counts in zip(batch["text"], batch["start"], batch["n"]):
            data = text.encode("utf-8", "surrogatepass")
            content += [data[s : s + n + MIN_BYTES - 1] for s, n in zip(starts.tolist(), counts.tolist())]
        rows = {c: np.concatenate(batch[c].to_list()) for c in columns} if len(batch) else dict.fromkeys(columns, [])
        keys = np.repeat(batch["key"].to_numpy(), batch["n"].map(len).to_numpy(dtype=int))
        yield pd.DataFrame(rows | {"content": content, "key": keys})


def _search_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows of segments that arrive sorted by gram."""

    def search(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts)
        text = np.frombuffer(b"".join(rows["content"]), dtype=np.uint8)
        n = rows["n"].to_numpy(dtype=np.int64)
        begins = np.cumsum(n + MIN_BYTES - 1) - n - MIN_BYTES + 1
        windows = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
        wanted = np.zeros(len(text), dtype=bool)
        wanted[windows] = True
        found = shared_suffixes(text, wanted)
        found[windows[np.repeat(rows["copies"].to_numpy() > 1, n)]] = False  # known already
        first, count = _runs(found)
        row = np.searchsorted(begins, first, "right") - 1
        start = rows["start"].to_numpy()[row] + first - begins[row]
        return pd.DataFrame({"key": rows["key"].to_numpy()[row], "start": start, "n": count})

    held, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        grams = batch["gram"].to_numpy()
        before = np.cumsum(batch["n"].to_numpy(dtype=np.int64) + MIN_BYTES - 1)
        done = taken = 0
        changes = np.flatnonzero(grams[1:] != grams[:-1]) + 1
        for at in ([0] if last is not None and grams[0] != last else []) + changes.tolist():
            upto = int(before[at - 1]) if at else 0
            if size + upto - taken > SEARCH_BYTES:
                yield search([*held, batch.iloc[done:at]])
                held, size, done, taken = [], 0, at, upto
        held.append(batch.iloc[done:])
        size += int(before[-1]) - taken
        last = grams[-1]
    if held:
        yield search(held)


def _hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            hashes = _window_hashes(np.frombuffer(row.content, dtype=np.uint8), MIN_BYTES)
            yield pd.DataFrame({"gram": row.gram, "window": hashes.view(np.int64), "copies": row.copies, "key": row.key, "start": np.arange(row.start, row.start + row.n)})


def _without(text: str | None, spans: list | None) -> tuple[int, int, int, str]:
    data = (text or "").encode("utf-8", "surrogatepass")
    kept, at, removed, runs, end = [], 0, 0, 0, -1
    for start, n in sorted((s["start"], s["n"]) for s in (spans if spans is not None else ())):
        stop = start + n + MIN_BYTES - 1
        runs += start > end
        if start > at:
            kept.append(data[at:start])
        removed += max(0, stop - max(at, start))
        at = end = max(at, stop)
    kept.append(data[at:])
    return len(data), removed, runs, hashlib.sha256(b"".join(kept)).hexdigest()


def _remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in batches:
        yield pd.DataFrame([_without(t, s) for t, s in zip(texts, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``key``, ``start``, ``n``: runs of windows of ``docs`` that also start elsewhere.

    ``docs`` has a ``text`` of at least ``MIN_BYTES`` for each distinct ``key``, and the number of ``rows`` it stands for.
    """
    texts = docs
    segments = stored(
        texts.mapInPandas(_find_segments, "key long, gram long, segment long, start int, n int, rows long"), "segments"
    )
    distinct = stored(
        segments.groupBy("gram", "segment").agg(
            F.sum("rows").alias("copies"), F.min(F.struct("key", "start", "n")).alias("at")
        ),
        "distinct_segments",
    )
    whole = segments.join(distinct.where("copies > 1").select("gram", "segment"), ["gram", "segment"], "left_semi")
    mixed = (
        distinct.groupBy("gram").agg(F.count("*").alias("segments"), F.min("copies").alias("fewest"))
        .where("segments > 1 AND fewest = 1").drop("fewest")
    )
    wanted = distinct.join(mixed, "gram").groupBy("at.key").agg(
        F.collect_list(F.struct("gram", "segments", "copies", "at.start", "at.n")).alias("wanted")
    )
    cut = stored(
        texts.join(wanted, "key")
        .select("key", "text", *[f"wanted.{c}" for c in ("gram", "segments", "copies", "start", "n")])
        .mapInPandas(
            _cut_segments, "gram long, segments long, copies long, start int, n int, content binary, key long"
        ),
        "cut_segments",
    )
    searched = (
        cut.where(F.col("segments") <= SEARCH_SEGMENTS).repartition("gram").sortWithinPartitions("gram")
        .mapInPandas(_search_segments, "key long, start int, n int")
    )
    windows = stored(
        cut.where(F.col("segments") > SEARCH_SEGMENTS)
        .mapInPandas(_hash_windows, "gram long, window long, copies long, key long, start int"),
        "windows",
    )
    repeated = windows.groupBy("gram", "window").agg(F.sum("copies").alias("all")).where("all > 1")
    compared = (
        windows.where("copies = 1").join(repeated, ["gram", "window"], "left_semi")
        .select("key", "start", F.lit(1).alias("n"))
    )
    return whole.select("key", "start", "n").unionByName(searched).unionByName(compared)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (``doc_id``, ``text``) what remains of each text without repeated passages.

    ``n_bytes`` is the text's size in UTF-8, ``n_removed`` the removed bytes, ``n_spans`` the
    number of removed runs and ``kept_sha256`` the hash of the remaining bytes.  Passages don't
    cross texts; they are judged on the input and may overlap.  A null text is empty.  Repeated
    rows repeat each other's passages.  Other columns stay as they are, but for those with the names
    of the four results, which are replaced.  An empty table gives no row.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in results]).alias("row")
    keyed = docs.select(row, "text", F.xxhash64("doc_id", "text").alias("key"))
    # Of rows that repeat each other as a whole one is searched, and nothing remains of any.
    long = keyed.where(F.octet_length("text") >= MIN_BYTES).select("key", "text")
    repeated = stored(long.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"), "repeated_rows")
    single = long.join(repeated, "key", "left_anti").withColumn("rows", F.lit(1).cast("long"))
    first = long.join(repeated, "key").dropDuplicates(["key"])
    spans = repeated_windows(single.unionByName(first)).groupBy("key").agg(
        F.collect_list(F.struct("start", "n")).alias("spans")
    )
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.octet_length("text") - MIN_BYTES + 1).alias("n")))
    found = keyed.join(repeated, "key", "left_anti").join(spans, "key", "left").select("row", "text", "spans").unionByName(
        keyed.join(repeated, "key", "left_semi").select("row", "text", whole.alias("spans"))
    )
    result = F.pandas_udf(_remove, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")("text", "spans")
    return found.select("row", result.alias("result")).select("row.*", "result.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).drop("text")
