"""Group words that are probably spelling variants: one edit apart, and one of them far more frequent.

Two words one edit apart have nearly the same letters: their letter counts differ by a squared
distance of at most two.  The distances of many words at once are products of matrices of their
letter counts, so only pairs that pass are compared letter by letter.

Words are compared in blocks.  Letters belong to a few groups, and a block holds the words with equal
numbers of letters of each group, hence of one length.  An edit moves a word to one of a few
neighbouring blocks, so the work doesn't grow with the square of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

MIN_LETTERS = 6
MIN_COUNT = 5
# A form occurs at least this many times as often as its variant.
FORM_RATIO = 5

# Different words that a task counts before it hands them on.
HELD = 500_000
# A block's number is the sum of its letters' weights; one weight for each group of letters.
WEIGHTS = [1000**i for i in range(5)]
# Words of a block on one side of a matrix product, about; larger blocks are cut into several.
TILE = 2048
# Letters that one step compares.
STEP_LETTERS = 10_000_000
# Columns of the letter counts.  Letters that share one only let more pairs through.
COLUMNS = 64


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in ``texts`` (``text``), with A-Z lower-cased."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(LETTERS.findall(text or ""))
                if len(found) > HELD:
                    yield lowered(found)
                    found.clear()
        yield lowered(found)

    def lowered(found: Counter) -> pd.DataFrame:
        words = [word.translate(ASCII_LOWER) for word in found]
        return pd.DataFrame({"word": words, "n": list(found.values())}, dtype=object)

    return texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, and the word that each belongs to."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    return codes, np.repeat(np.arange(len(words)), words.str.len().to_numpy(dtype=np.int64))


def _block_numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for words in batches:
        codes, word = _letters(words)
        numbers = np.zeros(len(words), dtype=np.int64)
        np.add.at(numbers, word, np.array(WEIGHTS)[codes % len(WEIGHTS)])
        yield pd.Series(numbers)


class _Words:
    """Words with their counts, code points, and how often each holds each letter."""

    def __init__(self, rows: pd.DataFrame):
        self.words, self.n = rows["word"].to_numpy(dtype=object), rows["n"].to_numpy()
        self.codes, word = _letters(rows["word"])
        self.sizes = np.bincount(word, minlength=len(rows))
        self.starts = np.cumsum(self.sizes) - self.sizes
        letters = np.bincount(word * COLUMNS + self.codes % COLUMNS, minlength=len(rows) * COLUMNS)
        self.letters = letters.reshape(len(rows), COLUMNS).astype(np.float32)
        self.squares = (self.letters**2).sum(axis=1)

    def part(self, low: int, high: int) -> _Words:
        found = object.__new__(_Words)
        for name, values in vars(self).items():
            setattr(found, name, values if name == "codes" else values[low:high])
        return found

    def with_more(self, more: _Words) -> _Words:
        return _Words(pd.DataFrame({"word": [*self.words, *more.words], "n": [*self.n, *more.n]}))

    def spelled(self, which: np.ndarray, size: int) -> np.ndarray:
        """The first ``size`` code points of each chosen word, a row each."""
        return self.codes[self.starts[which][:, None] + np.arange(size)]


def one_edit_apart(own: _Words, i: np.ndarray, others: _Words, j: np.ndarray) -> np.ndarray:
    """Whether one replaced letter makes ``own[i]`` into ``others[j]``, or one inserted letter does."""
    found = np.zeros(len(i), dtype=bool)
    for size in np.unique(own.sizes[i]).tolist():
        for longer in (0, 1):
            all_pairs = np.flatnonzero((own.sizes[i] == size) & (others.sizes[j] == size + longer))
            for pairs in np.array_split(all_pairs, len(all_pairs) * size // STEP_LETTERS + 1):
                a, b = own.spelled(i[pairs], size), others.spelled(j[pairs], size + longer)
                if longer:
                    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
                    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
                    found[pairs] = before + after >= size
                else:
                    found[pairs] = (a != b).sum(axis=1) == 1
    return found


def _near_in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs one edit apart.  Rows arrive block by block, a block's own words before its visitors."""
    place, own = None, None
    for batch in batches:
        words, found = _Words(batch), []
        places = batch[["block", "tile", "visits"]].to_numpy(dtype=np.int64)
        changes = np.flatnonzero(np.append(True, (places[1:] != places[:-1]).any(axis=1))) if len(batch) else []
        for low, high in zip(changes, [*changes[1:], len(batch)]):
            *here, visits = places[low].tolist()
            if here != place:
                place, own = here, None
            if not visits:
                own = own.with_more(words.part(low, high)) if own else words.part(low, high)
            elif own:
                found += near_pairs(own, words.part(low, high))
        yield pd.DataFrame(found, columns=["a", "n_a", "b", "n_b"])


def near_pairs(own: _Words, visitors: _Words) -> list[tuple[str, int, str, int]]:
    """Pairs one edit apart with their counts, the smaller word first."""
    squared = own.squares[:, None] + visitors.squares - 2 * own.letters @ visitors.letters.T
    i, j = np.nonzero(squared <= 2)
    near = one_edit_apart(own, i, visitors, j)
    found = []
    for i, j in zip(i[near].tolist(), j[near].tolist()):
        a, b = (own.words[i], own.n[i]), (visitors.words[j], visitors.n[j])
        found.append((*a, *b) if a[0] < b[0] else (*b, *a))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``n_a``, ``b``, ``n_b``: each pair of ``words`` (``word``, ``n``) that is one edit apart, once."""
    placed = stored(words.select("word", "n", F.pandas_udf(_block_numbers, "long")("word").alias("home")), "word_blocks")
    blocks = stored(
        placed.groupBy(F.col("home").alias("block")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")), "blocks"
    )
    # A pair meets in the block of the shorter word or, at equal lengths, in the one with the smaller number.
    moves = [0, *[-w for w in WEIGHTS], *[low - high for low, high in combinations(WEIGHTS, 2)]]
    tile = F.pmod(F.xxhash64("word"), "tiles").cast("int")
    own = placed.withColumnRenamed("home", "block").join(blocks, "block")
    visitors = placed.select("word", "n", "home", F.explode(F.array(*[F.col("home") + m for m in moves])).alias("block"))
    visitors = visitors.join(blocks, "block")
    # Words of the block itself needn't visit later tiles, where their partners visit them.
    last = F.when(F.col("home") == F.col("block"), tile).otherwise(F.col("tiles") - 1)
    rows = own.select("block", tile.alias("tile"), F.lit(False).alias("visits"), "word", "n").unionByName(
        visitors.select("block", F.explode(F.sequence(F.lit(0), last)).alias("tile"), F.lit(True).alias("visits"), "word", "n")
    )
    order = ["block", "tile", "visits"]
    return (
        rows.repartition("block", "tile").sortWithinPartitions(*order)
        .mapInPandas(_near_in_blocks, "a string, n_a long, b string, n_b long").distinct()
    )


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Find the usual form of each of ``words`` (``word``, ``n``), which must be distinct.

    ``n_near`` is the number of words one edit away.  ``form`` is the most frequent of them, the
    smallest in code-point order among equals, if it occurs at least ``ratio`` times as often;
    else it is null.  ``form_n`` is its count.  ``root`` is the last form when forms are followed from
    word to word.  Null words are left out, words may be of any length, and an empty table gives no row.
    Other columns are ignored.
    """
    words = stored(words.where("word IS NOT NULL").select("word", "n"), "counted_words")
    pairs = stored(near_words(words), "near_words")
    links = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))
    )
    best = links.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    usual = -F.col("best.order") >= ratio * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
        ),
        "word_forms",
    )
    # Each round doubles the steps followed.  Counts grow along the way, so it ends.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(further, "root", "left"), "word_roots")
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def text_variants(texts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Spelling variants among the words of ``texts`` (``text``) that are long and frequent enough.

    Null and empty texts have no words; texts are read whole and repeated rows count each time.
    """
    return spelling_variants(word_counts(texts).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)))
