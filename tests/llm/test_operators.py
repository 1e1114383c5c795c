"""Each corpus operator against plain Python, on small rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sluice.llm import (
    chat_perspectives,
    decontamination,
    html_text,
    language_id,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    source_mixing,
    web_archive,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Invented texts: missing, empty, blank, very long, repeated, nearly equal and accented."""
    long = words(30_000, 1)
    page = words(120, 2)
    return [
        None, "", " \n\t ", long, long, page, page + " end", page.replace(" ", "\n", 9), "Éa ß 語 𝒳 x",
        "line a\nline b\nline a\n\nline a", words(300, 3) + " " + page, "one", "a b c " * 40, "# $ % | <x>",
    ]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, "en" if i % 2 else None, "s", None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS)


def test_quality_measurements(docs, odd_texts):
    ledger = quality_rules.rule_ledger(docs.withColumn("n_words", F.lit("clash")))
    got = {r.doc_id: r for r in ledger.collect()}
    for i, text in enumerate(odd_texts):
        found = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(tuple(found[j : j + 8]) for j in range(len(found) - 7))
        covered = {j + k for j in range(len(found) - 7) if windows[tuple(found[j : j + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
    counts = {r.rule: r for r in quality_rules.ablation(ledger, "base").collect()}
    assert counts["too_few_words"].failed == sum(r.n_words < 20 for r in got.values())


def test_perspectives(spark):
    # Invented chat turns.
    turns = [
        (1, 0, "system", "Be kind"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "who"),
        (1, 4, "ann", "bye"), (2, 0, "system", "alone"), (None, 0, "ann", "lost"), (3, None, "ann", "x"), (3, None, "ann", "x"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective): r for r in chat_perspectives.rotate_perspectives(frame).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "unknown"), (3, "ann")}
    ann = got[1, "ann"]
    assert ann.n_turns == 5 and ann.rendered.count("<|im_end|>") == 5
    assert [ann.rendered[s.start : s.end] for s in ann.loss_spans] == ["hi <| im_end|><|im_end|>", "bye<|im_end|>"]
    assert "<|im_start|>user name=bob\n<|im_end|>" in ann.rendered
    assert got[3, "ann"].n_turns == 2
    parts = chat_perspectives.rotate_perspectives(frame, part_turns=2).where("conv_id = 1 AND perspective = 'ann'")
    parts = {r.part: r for r in parts.collect()}
    assert [parts[i].n_turns for i in range(3)] == [2, 3, 2]  # the system turn heads each part
    assert all(r.rendered.startswith("<|im_start|>system\nBe kind") for r in parts.values())
    assert chat_perspectives.rotate_perspectives(frame.limit(0)).count() == 0


def test_mixture_meets_targets(spark):
    rows = [(i, words(20 + i % 7, i), ["en", "de"][i % 5 == 0], ["a", "b", None][i % 3], 0) for i in range(600)]
    frame = spark.createDataFrame(rows, DOCS).withColumn("topic", F.lit("clash"))
    sample = source_mixing.sample_mixture(frame).toPandas()
    tokens = sample["tokens"] * sample["rate"]
    full = source_mixing.sample_mixture(frame, {"lang": 0.0}).toPandas()
    shares = (full["tokens"] * full["copies"]).groupby(full["lang"]).sum()
    assert abs(shares["de"] / shares.sum() - 0.5) < 0.05
    assert set(sample["topic"]) == {"prose"} and tokens.sum() > 0
    assert source_mixing.sample_mixture(frame.limit(0)).count() == 0


def test_mixture_meets_given_targets(spark):
    rows = [(i, words(20 + i % 7, i), ["en", "de", "fr"][i * i % 11 % 3], ["a", "b"][i % 7 < 2], 0) for i in range(3000)]
    frame = spark.createDataFrame(rows, DOCS).withColumn("subject", F.concat(F.lit("t"), F.col("doc_id") % 3))
    targets = {"source": {"a": 1, "b": 1}, "lang": {"en": 2, "de": 5, "fr": 3, "xx": 9}, "topic": {"t0": 0.6, "t1": 0.4}}
    sample = source_mixing.sample_mixture(frame, targets=targets, topic=F.col("subject")).toPandas()
    sample["used"] = sample["tokens"] * sample["copies"]
    for column, shares in [("source", [0.5, 0.5]), ("lang", [0.5, 0.2, 0.3]), ("topic", [0.6, 0.4])]:
        found = sample.groupby(column)["used"].sum() / sample["used"].sum()
        names = {"source": ["a", "b"], "lang": ["de", "en", "fr"], "topic": ["t0", "t1"]}[column]
        assert list(found.index) == names and np.allclose(found, shares, atol=0.04), found
    impossible = spark.createDataFrame([("a", "x", 1), ("b", "y", 1)], "source string, lang string, tokens long")
    shares = {"source": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 9}}
    with pytest.warns(UserWarning, match="off its target"):
        source_mixing.rake(impossible, {c: source_mixing.given_shares(impossible, c, w) for c, w in shares.items()}, max_sweeps=2)


def test_languages(spark):
    rows = [(i, " ".join(random.Random(i).choices(v, k=12)), lang, "s", 0)
            for i in range(200) for lang, v in [("aa", ["mono", "kata", "lima", "sora"]), ("bb", ["grund", "schtal", "wurz", "pfeld"])][i % 2 : i % 2 + 1]]
    model = language_id.train(spark.createDataFrame(rows, DOCS))
    assert [model.predict(t)[0] for t in ("kata MONO", "Wurz", "schtalwurz", None, "", "12 !", "½ ²")] == ["aa", "bb", "bb", "und", "und", "und", "und"]
    assert 0 <= model.predict("mono wurz")[1] <= 1
    assert language_id.train(spark.createDataFrame([], DOCS)).predict("mono") == ("und", 0.0)


def test_languages_of_rows_without_id(spark, monkeypatch):
    monkeypatch.setattr(language_id, "DOCS_PER_LANGUAGE", 20)
    rows = [(None, f"mono kata {words(3, i)}", "aa", "s", 0) for i in range(60)]
    rows += [(i, "grund wurz", "bb", "s", 0) for i in range(60)] + [(None, "lima", "bb", "s", 0)] * 60
    model = language_id.train(spark.createDataFrame(rows, DOCS))
    assert [model.predict(t)[0] for t in ("kata mono", "wurz")] == ["aa", "bb"]


def test_small_languages_stay_in_the_model(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MODEL_WORDS", 50)
    monkeypatch.setattr(language_id, "MODEL_GRAMS", 400)
    rows = [(i, words(40, i % 30), "aa", "s", 0) for i in range(200)] + [(900, "юшка мышка юшка", "zz", "s", 0)]
    model = language_id.train(spark.createDataFrame(rows, DOCS))
    assert model.languages == ["aa", "zz"]
    assert [model.predict(t)[0] for t in (words(30, 4), "юшка", "мышкам")] == ["aa", "zz", "zz"]


def test_secrets(spark):
    # Invented credentials.
    text = 'é Password = "hunter22" token:abc AKIA' + "Q7Z2" * 4 + " " + "0af3" * 6 + " key x9Kq2LmZ8vTr4WbN7cYp3HdF end"
    spans = secret_scan.find_secrets(text)
    assert [k for k, _, _ in spans] == ["assign", "access", "hex", "random"]
    assert text[slice(*spans[3][1:])] == "x9Kq2LmZ8vTr4WbN7cYp3HdF"
    assert secret_scan.redact(text).count("[SECRET]") == 4
    for plain in (None, "", "an-ordinary-file-name-of-2024/with-parts", "antidisestablishmentarianism"):
        assert secret_scan.find_secrets(plain) == []
    frame = spark.createDataFrame([(None,), ("secret=abcdef",), ("plain",)], "text string")
    got = [r[0] for r in frame.select(secret_scan.without_secrets(F.col("text"))).collect()]
    assert got == [None, "[SECRET]", "plain"]


def test_short_keys_in_long_documents():
    # Invented keys.
    pick = random.Random(8)
    slugs = " ".join(f"posts/{words(3, i).replace(' ', '-')}/a-page-of-the-year-{i}" for i in range(100))
    found = {"beside": 0, "path": 0}
    for _ in range(100):
        key = "".join(pick.choices("0123456789ABCDEF", k=32))
        for where, text in (("beside", f"{slugs} {key} end"), ("path", f"{slugs} my-files/of_mine/{key}/read-me end")):
            found[where] += "[SECRET]" in secret_scan.redact(text) and key not in secret_scan.redact(text)
    assert min(found.values()) >= 90, found
    assert secret_scan.find_secrets(slugs) == []


def test_archives_read_back(spark, tmp_path):
    pages = [(-7, "n", "shared"), (-9, "n", "shared"), (1, "http://a/b?c", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, None, None), (3, "http://a", ""), (5, "u", "same"), (4, "v", "same"), (5, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archives(frame, f"{tmp_path}/archives")
    captures = web_archive.assemble_transactions(web_archive.read_records(spark, f"{tmp_path}/archives")).collect()
    assert len(captures) == 8 and all(c.request and c.response and c.metadata for c in captures)
    page_of = {c.response.record_id: int(c.metadata.page) for c in captures}
    assert len(page_of) == 8
    got = sorted((int(c.metadata.page), c.response.type, page_of[c.response.refers_to] if c.response.refers_to else 0) for c in captures)
    assert got == [
        (-9, "revisit", -7), (-7, "response", 0), (1, "response", 0), (2, "revisit", 3), (3, "response", 0), (4, "revisit", 5), (5, "response", 0), (5, "response", 0)
    ]
    records = spark.read.text(f"{tmp_path}/archives", wholetext=True).agg(F.concat_ws("", F.collect_list("value"))).first()[0]
    for field, n in [("WARC-Type", 24), ("WARC-Record-ID", 24), ("WARC-Date", 24), ("Content-Length", 24 + 8), ("WARC-Profile", 3)]:
        assert len(re.findall(rf"^{field}: \S", records, re.M)) == n, field
    first = next(c.response for c in captures if c.metadata.page == "1")
    payload = pages[2][2].encode()
    assert bytes(first.payload) == payload and first.payload_bytes == len(payload)
    assert first.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    found = web_archive.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in found) == [(p, r) for p, _, r in got]


def test_page_text():
    tree = html_text.trained_tree()
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies on all of these pages</div>
    <article><h1>A &amp; B</h1><p>One<br>two  <b>three</b><p>Short.<div class="ad">Buy now</div>
    <p>Last</article><div id="comments"><p>I think this is a long comment by a reader of it</p></div><footer>End</footer>"""
    assert html_text.main_text(page, tree) == "A & B\nOne two three\nShort.\nLast"
    assert html_text.main_text(None, tree) == html_text.main_text("", tree) == ""
    loose = "<div>" + words(40, 5) + "</div><div>" + words(50, 6) + "</div><ul><li><a>x</a><li><a>y</a></ul>"
    assert html_text.main_text(loose, tree) == words(40, 5) + "\n" + words(50, 6)


def test_page_text_of_unseen_pages():
    tree = html_text.trained_tree()
    p = {n: words(n, n) for n in (1, 2, 4, 11, 17, 20, 23, 37, 41, 60, 64)}
    menu = "<ul><li><a href=a>Home</a><li><a href=b>About us</a><li><a href=c>Shop</a></ul>"

    def text(body: str) -> list[int]:
        """Sizes of the paragraphs kept."""
        found = html_text.main_text(body, tree).split("\n")
        assert not set(found) - set(p.values()) - {""}, found
        return [len(x.split()) for x in found if x]

    def divs(*sizes: int) -> str:
        return "".join(f"<div>{p[n]}</div>" for n in sizes)

    assert text(divs(60, 20)) == [60, 20]
    assert text(menu + divs(60, 64, 41, 4)) == [60, 64, 41, 4]
    assert text(menu + divs(4, 2, 60, 20, 4, 2, 11, 37) + menu) == [4, 2, 60, 20, 4, 2, 11, 37]
    assert text(menu + f"<h1>{p[4]}</h1><p>{p[23]}<p>{p[2]}<p><a href=x>{p[4]}</a><p>{p[17]}") == [4, 23, 2, 4, 17]
    assert text(menu + f"<p>{p[17]}") == [17]
    assert text(divs(41, 37) + menu + divs(64)) == [41, 37, 64]
    # Asides right before and after long paragraphs.
    notice = '<div class="cookie-notice">We use cookies here</div><aside>' + "Buy this now " * 9 + "</aside>"
    assert text(notice + divs(64, 41) + notice + divs(37) + "<footer>" + "All rights reserved " * 8 + "</footer>") == [64, 41, 37]
    assert text(f"<article><p>{p[41]}</article><div id=comments><div class=comment-body>{'I liked it ' * 20}</div></div>") == [41]
    # Names that only mention an aside, and asides' names on wrappers of the article.
    assert text(f"<body class='has-sidebar search'><article><header><h1>{p[4]}</h1></header><p>{p[20]}</article>") == [4, 20]
    assert text(f"<div class='share-price'>{p[41]}</div><div class='with-sidebar'>{p[20]}</div>") == [41, 20]
    assert text(f"<form><div class=sidebar><main><p>{p[11]}<p>{p[1]}</main></div></form>") == [11, 1]
    # A drawing closed by its own slash hides nothing.
    assert text(f"<article><p>{p[11]}<svg/><p>{p[20]}<svg><title/><path/></svg><p>{p[2]}</article>") == [11, 20, 2]


def test_near_duplicate_groups(spark, odd_texts, docs):
    for text in odd_texts:
        found = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + 4]), 42) for i in range(max(1, len(found) - 3))] if found else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text) == want
    pick = random.Random(4)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(260):  # chains and clusters around the first ones
        prints.append(prints[pick.randrange(len(prints))] ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 6))))
    values = np.array(prints, dtype=np.uint64)
    frame = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "doc_id long, print long")
    group = np.arange(len(values))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 4) for v in values]
    while (new := np.array([group[x].min() for x in near])).tolist() != group.tolist():
        group = new
    for size in (simhash.TREE_SIZE, 3):
        simhash.TREE_SIZE, before = size, simhash.TREE_SIZE
        got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(frame).collect()}
        simhash.TREE_SIZE = before
        assert [got[i] for i in range(len(values))] == group.tolist()
    assert simhash.near_duplicate_groups(frame.limit(0)).count() == 0


def test_benchmark_matches(spark):
    item, short = words(40, 11), "Only three words"
    changed = item.split()
    changed[0] = "other"
    texts = [words(90, 12) + " " + item.upper() + " " + words(30, 13), words(200, 14), " ".join(changed), f"x {short} y", None, ""]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = frame.select("doc_id", decontamination.benchmark_matches(spark, F.col("text"), items).alias("m"))
    got = {r.doc_id: [(m.item_id, m.position) for m in r.m] for r in found.collect()}
    assert got == {0: [(1, 90)], 1: [], 2: [(1, 0)], 3: [(2, 1)], 4: [], 5: []}


def test_changed_benchmark_items():
    missed = 0
    for i in range(1500):
        item = words(49, i).split()
        index = decontamination.ItemIndex([(1, " ".join(item))])
        item[:4] = ["other"] * 4  # 41 of 45 shingles stay, a similarity of 0.84
        missed += not index.search([" ".join(item)])[0]
    assert missed == 0


@pytest.mark.parametrize("run", [decontamination.RUN, 50])
def test_benchmark_search_equals_all_windows(run, monkeypatch):
    monkeypatch.setattr(decontamination, "RUN", run)
    pick = random.Random(8)  # texts and items made up for the test
    items = [words(n, 100 + n) for n in (5, 12, 12, 13, 30, 30, 60, 300)] + ["two words", "", None] + [words(20, i) for i in range(9)]
    texts = [None, "", "two words", *items[:8], words(3000, 5)]
    for _ in range(60):
        parts = [words(pick.randint(0, 50), pick.random())]
        for item in pick.sample(items[:8] + items[11:], 2):
            changed = item.split()
            for _ in range(pick.randint(0, 2)):
                changed[pick.randrange(len(changed))] = "other"
            parts += [" ".join(changed[pick.randint(0, 2) :]), words(pick.choice([0, 3, 40]), pick.random())]
        texts.append(" ".join(parts))

    def shingles(text, size):
        found = (text or "").lower().split()
        return [tuple(found[i : i + size]) for i in range(len(found) - size + 1)]

    got = decontamination.ItemIndex(list(enumerate(items))).search(texts)
    assert sum(map(len, got)) > 40
    for text, found in zip(texts, got):
        want = []
        for number, item in enumerate(items):
            size = min(5, len((item or "").split()))
            target, all_of_text = Counter(shingles(item, size) if size else []), shingles(text, size) if size else []
            best = (0.0, 0)
            for i in range(max(1, len(all_of_text) - target.total() + 1)):
                window = Counter(all_of_text[i : i + target.total()])
                score = (window & target).total() / max(1, (window | target).total())
                best = max(best, (score, -i))
            if best[0] >= 0.8:
                want.append((number, -best[1], best[0]))
        assert found == want


@pytest.mark.parametrize("longest", [1, 55, 127, 128, 300])
def test_window_fingerprints_are_majorities_of_bits(longest):
    pick = random.Random(longest)
    hashes = [pick.getrandbits(64) for _ in range(700)]
    sums = decontamination.bit_sums(np.array(hashes, dtype=np.uint64), longest)
    for length in {1, longest // 2 or 1, longest}:
        prints = decontamination.fingerprints(sums[:, :-length], sums[:, length:])
        for i in range(0, 701 - length, 23):
            window = hashes[i : i + length]
            assert prints[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in window) > length)


def test_benchmark_fingerprints_within_the_radius():
    pick = random.Random(2)
    items = [pick.getrandbits(64) for _ in range(8)]
    prints = [items[i % 8] ^ sum(1 << b for b in pick.sample(range(64), i % 30)) for i in range(3000)]
    found = decontamination.SameLength(9, list(range(8)), items).lookup(np.array(prints, dtype=np.uint64))
    for number, at in found:
        assert at.tolist() == [i for i, p in enumerate(prints) if (p ^ items[number]).bit_count() <= 23]


@pytest.mark.parametrize("most", [1000, 1])
def test_repeated_passages(docs, odd_texts, most, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SEARCH_SEGMENTS", most)
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs.select("doc_id", "text")).collect()}
    data = [(t or "").encode() for t in odd_texts]
    count = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for i, b in enumerate(data):
        cover = np.zeros(len(b) + 1, dtype=int)
        for j in range(len(b) - 199):
            if count[b[j : j + 200]] > 1:
                cover[j] += 1
                cover[j + 200] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        kept = np.frombuffer(b, dtype=np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(b), gone.sum(), runs, hashlib.sha256(kept).hexdigest())


def test_repeated_rows_lose_everything(spark):
    # Made-up rows: many equal ones, and columns with names that the search uses.
    passage = words(60, 31)
    long = words(2000, 30) + "!" + passage
    rows = [(1, long, 7, "k", 5)] * 500 + [(2, words(90, 32) + "?" + passage + words(40, 33), 8, None, 6), (3, "short", 9, "k", 7), (3, "short", 9, "k", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key long, result string, spans int")
    found = repeated_passages.remove_repeated_passages(frame.withColumn("n_bytes", F.lit("clash")))
    got = Counter((r.doc_id, r.n_bytes - r.n_removed, r.n_spans, r.key, r.result, r.spans) for r in found.drop("text").collect())
    kept = len(words(90, 32) + "?" + words(40, 33))
    assert len(passage) > 200 and got == {(1, 0, 1, 7, "k", 5): 500, (2, kept, 1, 8, None, 6): 1, (3, 5, 0, 9, "k", 7): 2}
    assert repeated_passages.remove_repeated_passages(frame.limit(0)).count() == 0


def fastest(find, text: str) -> float:
    times = []
    for _ in range(3):
        start = time.perf_counter()
        find(text)
        times.append(time.perf_counter() - start)
    return min(times)


def test_time_grows_with_the_text():
    # Made-up pages without end tags, and a list of invented keys.
    tree = html_text.trained_tree()
    pick = random.Random(6)
    keys = ["password=hunter%04d %s" % (i, "".join(pick.choices("0123456789ABCDEF", k=32))) for i in range(4000)]
    for find, parts in (
        (lambda t: html_text.main_text(t, tree), ["<tr><td>one cell<td>another<dt>x<dd>y"] * 6000),
        (lambda t: html_text.main_text(t, tree), ["<div>deeper <b>and</b> deeper"] * 6000),
        (secret_scan.find_secrets, keys),
    ):
        assert fastest(find, " ".join(parts)) < 6 * fastest(find, " ".join(parts[: len(parts) // 4])) + 0.05


def test_missing_end_tags():
    tree = html_text.trained_tree()
    a, b, c = words(30, 40), words(45, 41), words(25, 42)
    page = f"<article><p>{a}<button>Share<p>{b}<select><option>x<div>{c}</div></article>"
    assert html_text.main_text(page, tree) == "\n".join([a, b, c])
    table = f"<article><table><tr><td>{a}<td>{b}<tr><td>{c}</table></article>"
    assert html_text.main_text(table, tree) == "\n".join([a, b, c])


def test_keys_of_letters_alone():
    # Invented keys, and joined words that look like names in programs.
    pick = random.Random(12)
    letters = secret_scan.BOTH_CASES
    found = [bool(secret_scan.find_secrets("key " + "".join(pick.choices(letters, k=48)))) for _ in range(100)]
    names = ["".join(w.capitalize() for w in words(7, i).split()) for i in range(300)]
    assert sum(found) > 90 and sum(bool(secret_scan.find_secrets(f"a {n} b")) for n in names) <= 3
