"""Quality rules kept as a ledger of failure bits, so policies change without a rescan.

Every rule is evaluated once per document.  The ledger stores the measurements and one bit per
failed rule; a policy is a named, versioned set of rules, applied to the bits alone, and an
ablation of a policy is a bitwise aggregation over the ledger.  A rule's position in ``RULES``
is its bit and never changes; new rules are appended.

All work is row by row inside Spark's own expressions; only the ablation has a shuffle, of one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table

# A repeated passage is one of this many words.
WINDOW_WORDS = 8

# Name and SQL condition of each rule over the measurements; true means the document fails.
RULES = (
    ("too_few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbol_heavy", "3 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("stuttering", "10 * n_stutters > 3 * n_words"),
)

# Rules that each policy version enforces.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "symbol_heavy", "repeated_lines", "odd_word_length", "stuttering"),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often a lambda inside reads it."""
    return F.transform(F.array(value), body)[0]


def _repeated_windows(hashes: Column) -> Column:
    """Positions, ascending, of the windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(all_placed: Column) -> Column:
        n = F.size(all_placed)
        return F.sort_array(
            F.transform(
                F.filter(
                    F.transform(
                        all_placed,
                        lambda x, i: F.struct(
                            x["i"].alias("i"),
                            (
                                ((i > 0) & (F.get(all_placed, i - 1)["h"] == x["h"]))
                                | ((i < n - 1) & (F.get(all_placed, i + 1)["h"] == x["h"]))
                            ).alias("twin"),
                        ),
                    ),
                    lambda x: x["twin"],
                ),
                lambda x: x["i"],
            )
        )

    return _bound(placed, repeated)


def _covered_words(positions: Column) -> Column:
    """Words covered by the windows that start at the given ascending positions."""
    return F.aggregate(
        positions,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, p: F.struct(
            (p + WINDOW_WORDS).alias("end"),
            (acc["n"] + F.least(F.lit(WINDOW_WORDS), p + WINDOW_WORDS - acc["end"])).alias("n"),
        ),
        lambda acc: acc["n"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines``, ``n_repeat_words`` and ``n_stutters``
    (words equal to the word before them).

    A null text counts as empty: every measurement is zero.  Columns of the input with one of
    these names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters")
    value = F.coalesce(F.col(text), F.lit(""))
    measured = docs.withColumns(
        {
            "__words": F.filter(F.split(value, r"[ \t-\r]+"), lambda w: w != ""),
            "__lines": F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
            "__symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long"),
        }
    )
    n = F.size("__words")

    def window_hashes(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), n - (WINDOW_WORDS - 1)),
            lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS)),
        )

    windows = F.when(
        n >= WINDOW_WORDS,
        _bound(F.transform("__words", lambda w: F.xxhash64(w)), window_hashes),
    ).otherwise(F.array().cast("array<bigint>"))
    measured = measured.withColumn("__windows", windows)
    any_twin = F.size(F.array_distinct("__windows")) < F.size("__windows")
    measured = measured.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.aggregate(
                "__words", F.lit(0).cast("long"), lambda acc, w: acc + F.char_length(w)
            ),
            "n_symbols": F.col("__symbols"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_stutters": _bound(
                F.col("__words"),
                lambda words: F.size(F.filter(words, lambda w, i: (i > 0) & (F.get(words, i - 1) == w))),
            ).cast("long"),
            "n_repeat_words": F.when(
                any_twin, _covered_words(_repeated_windows(F.col("__windows")))
            ).otherwise(0).cast("long"),
        }
    )
    kept = [c for c in docs.columns if c not in names]
    return measured.select(*[F.col(f"`{c}`") for c in kept], *names)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measurements and ``failed_rules``, a bigint with one bit per failed rule."""
    bits = [
        F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0).cast("long")
        for bit, (_, condition) in enumerate(RULES)
    ]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed_rules", total)


def passes(policy: str) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does: documents that fail it, and documents that only it
    rejects, which would come back if the rule were dropped.  One row per rule; an empty
    ledger gives zeros."""
    mask = policy_mask(policy)
    enforced = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    rules = [(bit, name) for bit, (name, _) in enumerate(RULES) if mask >> bit & 1]
    counts = ledger.agg(
        *[F.count_if(enforced.bitwiseAND(F.lit(1 << bit).cast("long")) != 0).alias(f"f{bit}") for bit, _ in rules],
        *[F.count_if(enforced == (1 << bit)).alias(f"o{bit}") for bit, _ in rules],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"f{bit}").alias("failed"), F.col(f"o{bit}").alias("only_this"))
            for bit, name in rules
        ]
    )
    return counts.select(F.inline(rows))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document and the current policy's verdict."""
    ledger = rule_ledger(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
        "failed_rules",
    )
