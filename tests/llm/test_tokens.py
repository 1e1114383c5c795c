"""Token counts and alignments against the tokenizers' own results on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from sluice.llm import subwords, token_alignment, token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")

# Made-up texts with special tokens, odd spaces, rare signs and unusual lengths.
TEXTS = [
    None, "", " ", "one", "  two  spaces  ", "<s>x</s><unk> <0x0A> <|endoftext|>", "a▁b ▁ c", "²., x². y a²b³ 1.2.3_4",
    "\r\n;\r\n\r\n  foo \r", "\t\ttab\n\n\n end\n", "日本語 テスト ﬁ Ａ", "é é ​ \xa0　 x", "\x00a\x00 b", "'tis don't WE'LL",
    "🙂🙂 🙂👍🏽", "x" * 5000, " " * 300, "the same text again", "the same text again", "word " * 20_000,
]


def mixed_text(seed: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(["the", " of", " ", "\n", "\r", "\t", ",", ";", "▁", "é", "ß", "9", "²", "_", "Ж", "語", "'s", "🙂"]) for _ in range(60))


@pytest.fixture(scope="module")
def pieces() -> bytes:
    return subwords.vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return TEXTS + [mixed_text(i) for i in range(300)]


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 5])
def test_counts_equal_those_of_whole_texts(spark, pieces, texts, frequent, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    monkeypatch.setattr(token_counts, "HELD", 50)
    rows = [(None if i % 9 == 0 else i // 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest string")
    whole = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    want = Counter((i, len((t or "").encode()), len(whole.encode(t or ""))) for i, t, _ in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, pieces).collect())) == want
    assert token_counts.count_tokens(docs.limit(0), pieces).count() == 0


def alignments(rows: list[tuple], bytes_vocabulary: bytes, pieces: bytes) -> list[tuple]:
    """Alignments by comparing all tokens of whole texts."""
    first, second = tokenizers.Tokenizer.from_buffer(bytes_vocabulary), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    first.encode_special_tokens = True
    shown = subwords.byte_tokenizer(bytes_vocabulary).bytes
    found, count = [], Counter()
    for _, text in rows:
        a = [(i, shown[i]) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if any(b"".join(x[1] for x in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        spans = [[], []]
        for side, out in ((a, spans[0]), (b, spans[1])):
            at = 0
            for i, data in side:
                out.append((i, at, at + len(data)))
                at += len(data)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        count.update(links)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, _ in side if low <= s < high) for side in spans) for low, high in zip([0, *ends], ends)]
        found.append((len(a), len(b), groups, links))
    top = {j: max(n for (_, k), n in count.items() if k == j) for j in {j for _, j in count}}
    return [
        (doc_id, n_a, n_b, len(groups), len(links), sum(count[x] == top[x[1]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, found)
    ]


@pytest.mark.parametrize("indexed", [token_alignment.INDEXED, 7])
def test_alignments_equal_those_of_whole_texts(spark, pieces, texts, indexed, monkeypatch):
    monkeypatch.setattr(token_alignment, "INDEXED", indexed)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 500)
    monkeypatch.setattr(token_alignment, "FAN", 2)
    rows = [(None if i % 9 == 0 else i // 2, t) for i, t in enumerate(texts) if len(t or "") <= 5000]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, pair string").repartition(5)
    bytes_vocabulary = subwords.vocabulary("byte_bpe_50k.json")
    got = Counter(map(tuple, token_alignment.align_documents(docs, bytes_vocabulary, pieces).collect()))
    assert got == Counter(alignments(rows, bytes_vocabulary, pieces))
    assert token_alignment.align_documents(docs.limit(0), bytes_vocabulary, pieces).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**50, 20_000))
    index = token_alignment.PerfectHash(keys)
    assert sorted(index.lookup(keys).tolist()) == list(range(len(keys)))
    assert (index.lookup(np.setdiff1d(np.arange(2**50, 2**50 + 5000), keys)) == -1).all()
    assert token_alignment.PerfectHash(keys[:0]).lookup(keys).max() == -1
