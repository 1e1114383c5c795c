"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from sluice.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    return a != b and any(a[:i] + a[i + x :] == b[:i] + b[i + y :] for i in range(len(a) + 1) for x, y in ((1, 1), (1, 0), (0, 1)) if i < len(a) or not x)


@pytest.mark.parametrize("tile", [spelling_variants.TILE, 3])
def test_variants_equal_those_of_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    pick = random.Random(5)
    words = {"".join(pick.choices("abcé", k=pick.randint(1, 6))) for _ in range(250)} | {"w" * 3000, "w" * 3001, "w" * 2999 + "v", "日本語", "日本", "𝒳本"}
    counts = {w: pick.choice([5, 5, 30, 200, 2000]) for w in sorted(words)}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    rows = [(w, n, "clash") for w, n in counts.items()] + [(None, 9, "clash")]
    frame = spark.createDataFrame(rows, "word string, n long, block string")
    found = spelling_variants.spelling_variants(frame).select("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, found.collect())) == sorted((w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items())
    assert spelling_variants.spelling_variants(frame.limit(0)).count() == 0


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD", 2)
    texts = [(None,), ("",), ("The É thé the-THE 9th",), ("the " * 20_000,), ("Straße straße",), ("Straße straße",)]
    frame = spark.createDataFrame(texts, "text string")
    assert dict(spelling_variants.word_counts(frame).collect()) == {"the": 20_003, "É": 1, "thé": 1, "th": 1, "straße": 4}
    assert [r.word for r in spelling_variants.text_variants(frame, min_count=4).collect()] == ["straße"]
