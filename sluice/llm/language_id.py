"""Language identification by words first, character n-grams for words never seen.

A known word scores by its log frequency in each language.  An unseen word falls back to its
longest known character n-grams, from ``MAX_GRAM`` characters down to one.  The model is learned
from labelled documents; its numbers of words and n-grams are bounded for each language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table, stored

# Training reads at most this many labelled documents of each language, chosen by a hash.
DOCS_PER_LANGUAGE = 1000
# About the most words, and n-grams, that the model keeps of each language: the most frequent ones.
MODEL_WORDS = 100_000
MODEL_GRAMS = 100_000
MAX_GRAM = 5

LETTERS = re.compile(r"[^\W\d_]+")


class _Frequencies:
    """Log frequencies of items per language, held only where an item occurs.

    They are relative to that of an absent item, which is the same in all languages: otherwise
    a language with few training words would win every text of unknown words.
    """

    def __init__(self, counts: pd.DataFrame, languages: list[str]):
        counts = counts.sort_values(["item", "lang"])
        codes, items = pd.factorize(counts["item"])
        self.rows = {item: row for row, item in enumerate(items)}
        self.lang = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int32)
        self.first = np.searchsorted(codes, np.arange(len(items) + 1))
        n = counts["n"].to_numpy(dtype=float)
        totals = np.bincount(self.lang, n, len(languages)) + 0.5 * len(items)
        absent = 0.5 / totals.max(initial=1)
        self.gain = np.log(n / totals[self.lang] + absent) - np.log(absent)
        self.languages = len(languages)

    def score(self, rows: list[int], times: list[float]) -> np.ndarray:
        """Sum of the items' log frequencies, each taken ``times`` times, per language."""
        at, weights = np.array(rows, dtype=int), np.array(times, dtype=float)
        sizes = self.first[at + 1] - self.first[at]
        entries = np.arange(sizes.sum()) + np.repeat(self.first[at] - np.cumsum(sizes) + sizes, sizes)
        gains = np.repeat(weights, sizes) * self.gain[entries]
        return np.bincount(self.lang[entries], gains, self.languages)


class LanguageModel:
    """Log frequencies of words and n-grams per language."""

    def __init__(self, words: pd.DataFrame, grams: pd.DataFrame):
        """Both tables hold ``item``, ``lang`` and ``n``."""
        self.languages = sorted(set(words["lang"]))
        self.words, self.grams = _Frequencies(words, self.languages), _Frequencies(grams, self.languages)

    def longest_known(self, word: str) -> list[int]:
        """Rows of the word's longest known n-grams; empty if it has none."""
        padded = f" {word} "
        for size in range(min(MAX_GRAM, len(padded)), 0, -1):
            known = [
                row
                for i in range(len(padded) - size + 1)
                if (row := self.grams.rows.get(padded[i : i + size])) is not None
            ]
            if known:
                return known
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its posterior probability; ``und`` and 0 without a letter.

        An unseen word scores by the mean of its longest known n-grams.
        """
        words = Counter(LETTERS.findall((text or "").lower()))
        # Signs such as a half or a raised two count as parts of words but are no letters.
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return "und", 0.0
        rows, times, gram_rows, gram_times = [], [], [], []
        for word, n in words.items():
            row = self.words.rows.get(word)
            if row is not None:
                rows.append(row)
                times.append(n)
            elif known := self.longest_known(word):
                gram_rows += known
                gram_times += [n / len(known)] * len(known)
        total = self.words.score(rows, times) + self.grams.score(gram_rows, gram_times)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``); rows without text or lang don't count.

    Reads at most ``DOCS_PER_LANGUAGE`` documents of each language and collects about
    ``MODEL_WORDS`` words and ``MODEL_GRAMS`` n-grams of each at most.  Without labelled rows the model knows no
    language and predicts ``und``.
    """
    # The hash covers the text, so rows that lack or share an id are drawn like all others.
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").withColumn("pick", F.xxhash64("doc_id", "text"))
    # An even draw of about twice the needed documents goes before the exact ranking, so that a
    # language with a large share of the corpus is no burden for the task that ranks it.
    picks = stored(labelled.select("lang", "pick").distinct(), "language_picks")
    sizes = stored(picks.groupBy("lang").agg(F.count("*").alias("n")), "language_sizes")
    drawn = F.pmod("pick", F.lit(1 << 30)) / (1 << 30) * F.col("n") < 2 * DOCS_PER_LANGUAGE
    by_hash = Window.partitionBy("lang").orderBy(F.pmod("pick", F.lit(1 << 30)), "pick")
    chosen = stored(
        picks.join(sizes, "lang")
        .where(drawn)
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= DOCS_PER_LANGUAGE)
        .select("lang", "pick"),
        "language_choice",
    )
    words = stored(
        labelled.join(chosen, ["lang", "pick"], "left_semi")
        .dropDuplicates(["lang", "pick"])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("item"))
        .groupBy("lang", "item")
        .agg(F.count("*").alias("n")),
        "language_words",
    )
    sized = words.select(
        "lang", "n", F.concat(F.lit(" "), "item", F.lit(" ")).alias("padded")
    ).withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(MAX_GRAM), F.char_length("padded")))))
    starts = F.sequence(F.lit(1), F.char_length("padded") - F.col("size") + 1)
    grams = stored(
        sized.withColumn("start", F.explode(starts))
        .groupBy("lang", F.substring("padded", F.col("start"), F.col("size")).alias("item"))
        .agg(F.sum("n").alias("n")),
        "language_grams",
    )
    return LanguageModel(most_frequent(words, MODEL_WORDS).toPandas(), most_frequent(grams, MODEL_GRAMS).toPandas())


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows of each ``lang`` with the highest ``n``; a hash of the item decides ties.

    Ranks the few different values of ``n`` instead of all items.
    """
    higher = Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        counts.groupBy("lang", "n")
        .agg(F.count("*").alias("alike"))
        .withColumn("room", limit - F.coalesce(F.sum("alike").over(higher), F.lit(0)))
        .where("room > 0")
    )
    draw = F.pmod(F.xxhash64("item"), F.lit(1 << 30)) / (1 << 30)
    kept = counts.join(F.broadcast(levels), ["lang", "n"]).where(draw * F.col("alike") < F.col("room"))
    return kept.select("item", "lang", "n")


def predicted_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct ``lang``, ``score`` for each whole text.  The model's size is bounded by training."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that training never reads; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether training could read it."""
    docs = corpus_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        predicted_language(spark, model, F.col("text")).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
