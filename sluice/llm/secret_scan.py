"""Find secrets by their form, and by how random they look.

Three patterns name secrets of known form.  Every other long run of key characters goes through
a battery of randomness tests for its inferred encoding: uniform use of the alphabet
(chi-squared), runs above and below the alphabet's middle, and serial correlation.  Ordinary text
fails them, the more surely the longer it is, so each run gets the probability that ordinary text
of its length would look as random, and the tested runs of a document are reported under control of
the false-discovery rate.  Keys may be part of a path or a name, so parts of runs are tested too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
KEY_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
LETTER_BY_DIGIT = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")

# Order of the kinds where spans start together.
KINDS = ("assign", "access", "hex", "random")

# Encodings that a run may use, narrowest first; the first that holds all its characters counts.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_",
)
# The alphabet of runs of letters alone.  Those in one case are words far too often to be tested.
BOTH_CASES = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Chi-squared distance per character of ordinary text and identifiers from a uniform alphabet.
TEXT_DISTANCE = 1.5
# The same for joined words of letters alone, as in ``valueOfTheFirstRow``, from ``BOTH_CASES``.
WORDS_DISTANCE = 1.3
# Randomness tests reject a run below this p-value.
NOT_RANDOM = 0.001
# Share of reported random runs in a document that may be ordinary text.
FALSE_DISCOVERIES = 0.01


def _below(z: float) -> float:
    """Normal probability of a value below ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def encoding_of(run: str) -> str | None:
    """The alphabet that ``run`` may be written in; null if its characters fit none."""
    if not LETTER_BY_DIGIT.search(run):
        # Words and numbers carry no encoding, also when joined by hyphens or slashes.
        return BOTH_CASES if run.isalpha() and not run.islower() and not run.isupper() else None
    return next((a for a in ENCODINGS if set(run) <= set(a)), None)


def possible_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and alphabet of each long run that fits an encoding, and of its long parts.

    Parts lie between slashes or, where the whole run fits no encoding, between hyphens and underscores.
    """
    for m in KEY_RUN.finditer(text):
        run, spans = m[0], {m.span()}
        marks = ["/"] if "/" in run else []
        if ("/" in run or "+" in run) and ("-" in run or "_" in run):
            marks.append("_-")
        for mark in marks:
            spans.update((m.start() + x.start(), m.start() + x.end()) for x in re.finditer(f"[^{mark}]{{20,}}", run))
        for start, end in sorted(spans):
            if alphabet := encoding_of(text[start:end]):
                yield start, end, alphabet


def looks_ordinary(run: str, alphabet: str) -> float:
    """Probability that ordinary text of this length looks as random in ``alphabet`` as ``run``;
    1 if the battery rejects it."""
    n, size = len(run), len(alphabet)
    values = np.array([alphabet.index(c) for c in run], dtype=float)
    expected = n / size
    chi = float(((np.bincount(values.astype(int), minlength=size) - expected) ** 2 / expected).sum())
    free = size - 1
    uniform = 1 - _below((chi - free) / math.sqrt(2 * free))

    high = values >= size / 2
    ups, downs = int(high.sum()), int(n - high.sum())
    if not ups or not downs:
        return 1.0
    mean = 1 + 2 * ups * downs / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 2 * _below(-abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)

    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))
    correlation = 2 * _below(-abs(serial + 1 / n) * math.sqrt(n))
    if min(uniform, runs, correlation) < NOT_RANDOM / 3:  # the least of three tests
        return 1.0
    # Ordinary text has a chi-squared value that grows with its length.
    ordinary = free + n * (WORDS_DISTANCE if alphabet == BOTH_CASES else TEXT_DISTANCE * size / 16)
    return _below((chi - ordinary) / math.sqrt(2 * (free + 2 * (ordinary - free))))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, end exclusive, by start and then kind.

    Null and empty texts have none.  Time grows in proportion to the text.
    """
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6] if (
        "=" in text or ":" in text
    ) else []
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]

    taken = bytearray(len(text))  # characters that belong to a span
    for _, start, end in spans:
        taken[start:end] = b"\x01" * (end - start)
    ranked = sorted(
        (looks_ordinary(text[start:end], alphabet), start, end)
        for start, end, alphabet in possible_keys(text)
        if taken.find(1, start, end) < 0
    )
    # Benjamini-Hochberg: the largest k whose k-th probability is small enough for k reports.
    reported = max(
        (k for k, x in enumerate(ranked, 1) if x[0] <= FALSE_DISCOVERIES * k / len(ranked)), default=0
    )
    for _, start, end in sorted(ranked[:reported], key=lambda x: (x[1] - x[2], x[1])):
        if taken.find(1, start, end) < 0:  # not a part of a longer one
            taken[start:end] = b"\x01" * (end - start)
            spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _secret_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(
            [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts],
            dtype=object,
        )


def _redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(redact, na_action="ignore")


def redact(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mark``."""
    kept, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join(kept) + text[at:]


def secret_spans(text: Column) -> Column:
    """Array of ``kind``, ``start``, ``end`` for each whole text; empty for null or clean texts."""
    return F.pandas_udf(_secret_spans, "array<struct<kind string, start int, end int>>")(text)


def without_secrets(text: Column) -> Column:
    """The text with its secrets replaced; null stays null and clean texts stay as they are."""
    return F.pandas_udf(_redacted, "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = corpus_table(spark, folder, "documents").select(
        "doc_id", secret_spans(F.col("text")).alias("found")
    )
    known = F.filter("found", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
