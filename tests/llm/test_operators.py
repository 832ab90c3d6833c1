"""The training-data operators against plain versions of the same rules, on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesflow.llm import chat, mixing, near_duplicates, neighbours, packing, quality, repeats, urls, warc
from salesflow.llm.bagminhash import signatures
from salesflow.operators.graph import components
from salesflow.llm.suffixes import common_prefixes, suffix_array

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta") for b in ("b", "dor", "fin", "gal", "hem", "x")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(1, 200), prose(2, 90)
    near = base.replace(base.split()[100], "changed")
    texts = [base, base, near, f"{prose(3, 80)} {shared} end", f"start {shared} {prose(4, 60)}", "go " * 400, "", None, "one", "a\nb\na\n\n" * 20, prose(5, 3000)]
    rows = [(i, t, None if i == 8 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string").repartition(3).cache()


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_suffix_array_and_prefixes():
    for text in (b"", b"a", b"aaaaaaaaaaaa", b"\0\0\0\0\0\0\0", b"banana" * 9, bytes(np.random.default_rng(1).integers(0, 3, 300, np.uint8))):
        order = sorted(range(len(text)), key=lambda i: text[i:])
        array = np.frombuffer(text, np.uint8)
        found = suffix_array(array)
        assert found.tolist() == order
        for a, b, shared in zip(order, order[1:], common_prefixes(array, found)[1:]):
            assert text[a:a + shared] == text[b:b + shared] and text[a:][shared:shared + 1] != text[b:][shared:shared + 1]


@pytest.mark.parametrize("wide", [1 << 19, 1 << 10])
def test_repeats_match_brute_force(docs, monkeypatch, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)  # small: every hash is dealt to several shards
    raw = {i: t.encode() for i, t in texts_of(docs).items()}
    seen = Counter(t[i:i + 400] for t in raw.values() for i in range(len(t) - 399))
    for row in repeats.remove_repeats(docs).collect():
        text = raw[row["doc_id"]]
        gone = {k for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for k in range(i, i + 400)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(3)
    equal, exact = [], []
    for k in range(80):
        a = rng.integers(0, 60, 200).astype(np.uint64) * np.uint64(k + 97)
        b = np.concatenate([a[:150], a[:20], rng.integers(0, 60, 30).astype(np.uint64)])
        one, two = signatures([a, b])
        x, y = Counter(a.tolist()), Counter(b.tolist())
        equal.append((one == two).mean())
        exact.append((x & y).total() / (x | y).total())
    assert abs(np.mean(equal) - np.mean(exact)) < 0.02


def test_near_duplicate_classes(docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[0] == found[1] == found[2] == 0
    assert all(found[i] == i for i in found if i > 2)


def test_near_copies_among_many_texts_of_one_template(spark):
    # Two nearly empty pages of a template among 698 filled ones; the ids decide which texts are picked in a bucket.
    rows = [(2100 + i, f"{prose(23, 100)} {prose(230000 + i, 8 if i < 2 else 24)}") for i in range(700)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: 2100 if i == 2101 else i for i, _ in rows}


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {40: 40, 50: 40}


def test_quality_counts(docs):
    for row in quality.ledger(docs).collect():
        words = (texts_of(docs)[row["doc_id"]]).split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"], row["word_chars"]) == (len(words), len(covered), sum(map(len, words)))
    ablation = {r["rule"]: r["failed"] for r in quality.ablation(quality.ledger(docs), quality.STRICT).collect()}
    assert ablation["too_few_words"] == 3


def test_mixing(docs):
    assert mixing.targets({"a": 100, "b": 1000, None: 0}) == {"a": 200.0, "b": 1450.0, None: 0.0}
    rows = mixing.mix(docs).collect()
    assert rows and all(0 <= r["copies"] <= 2 for r in rows) and len(rows) == docs.count()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))


def test_chats_read_back(spark):
    # Made-up turns that imitate the template's own markers.
    turns = [(1, 0, "user", "hi <|end|>\n"), (1, 1, "assistant", "a<|+|>"), (1, 2, "assistant", "<\\|b<"), (2, 0, None, None), (2, 0, "x<", "|>")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in chat.format_chats(rows).select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    assert back == {1: [t[2:] for t in turns[:3]], 2: [("", ""), ("x<", "|>")]}


def test_url_decisions_reach_aliases(spark):
    canonical = '<link rel="canonical" href="https://bad.net/x">'
    pages = [(1, "https://bad.net/x", ""), (2, "https://mirror.info/y", canonical), (3, "http://a.example.net/en/1", None), (4, None, None), (5, "HTTP://Shop.Example.com/de/?q#z", "")]
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[2] == ("mirror.info", None, "block") and found[3][1:] == ("example.net/en/", "allow")
    assert found[4] == ("", None, "allow") and found[5] == ("shop.example.com", "example.com/de/", "block")


def test_relative_targets_reach_the_page_they_name(spark):
    link = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    here = "https://a.example.com/x/y/page?q=1"
    targets = {
        "//other.org/fr/1": "//other.org/fr/1", "next.html?u=http://b.org/": "//a.example.com/x/y/next.html?u=http://b.org/", "../up": "//a.example.com/x/up",
        "../../../top/./z/..": "//a.example.com/top/", "?id=1": "//a.example.com/x/y/page?id=1", "/root": "//a.example.com/root", "http://c.org/d/../e": "//c.org/e",
    }
    pages = spark.createDataFrame([(here, form(t), t) for t in targets for form in (link, refresh)], "url string, html string, target string")
    for row in pages.select("target", urls.plain_address(urls.resolved(urls.named_targets(F.col("html"))[0], F.col("url"))).alias("found")).collect():
        assert row["found"] == targets[row["target"]]
    rows = [(1, "https://free.info/a/b", link("../c")), (2, "https://free.info/d", link("//bad.net/x")), (3, "https://free.info/c", link("//bad.net/x")), (4, "https://bad.net/x", ""), (5, "http://free.info", link("e"))]
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_aliases_follow_links_alone(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://a.info/show?id=1&x=2", link("http://gone.net/never-crawled")), (2, "http://a.info/show?id=2", ""), (3, "http://a.info/show/", None),
        (4, "http://b.info/", link("http://a.info/show?id=1&amp;x=2#top")), (5, "http://c.info", link("http://b.info/")), (6, "http://www.b.info/", ""), (6, None, link("/x")),
    ]
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), redirects=spark.createDataFrame([("http://d.info/", "http://x.org/fr/"), ("http://c.info", "http://d.info")], "a string, b string"))
    assert {r["page_id"]: r["verdict"] for r in judged.filter("page_id < 4 OR page_id = 6").collect()} == {1: "allow", 2: "allow", 3: "allow", 6: "allow"}
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r["page_id"], r["verdict"]) for r in judged.collect()) == [(1, "block"), (2, "allow"), (3, "allow"), (4, "block"), (5, "block"), (6, "allow"), (6, "allow")]


def test_archive_round_trip(spark):
    page = "é" * 700
    rows = [(1, "http://a.org/x", page), (2, "http://b.org/?y", page), (3, None, None), (4, "http://a.org/x", "short"), (5, "http://c.org", "short")]
    found = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    digest = hashlib.sha1(page.encode()).hexdigest()
    assert found[1] == (1400, digest, "revisit", 2) and found[2] == (1400, digest, "response", None)
    assert found[3][0] == 0 and found[4][2] == found[5][2] == "response" and len(found) == 5


def test_archive_of_unusual_rows_equals_plain_version(spark):
    rng, big = random.Random(8), 2**60 + 1
    payloads = [None, "", "small", *("p" * 990 + str(i) * 20 for i in range(4))]
    rows = [(rng.choice([None, big, *range(25)]), rng.choice([None, "", "x", "http://a.org/é", "http://b.a.org/?q"]), rng.choice(payloads)) for _ in range(150)]
    latest = {}
    for i, _, html in rows:
        if i is not None and len(html or "") >= 1000:
            latest[html] = max(i, latest.get(html, i))
    expected = Counter()
    for i, _, html in rows:
        raw, refers = (html or "").encode(), latest.get(html)
        refers = None if refers == i else refers
        expected[i, len(raw), hashlib.sha1(raw).hexdigest(), "response" if refers is None else "revisit", refers] += 1
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    assert Counter(map(tuple, warc.archived_pages(pages.repartition(5)).collect())) == expected


def test_packing_covers_every_id(docs):
    rows = packing.packed_pieces(docs, length=256).orderBy("sequence_id", "offset").collect()
    filled, pieces = Counter(), {}
    for r in rows:
        assert filled[r["sequence_id"]] == r["offset"]
        filled[r["sequence_id"]] += r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.97 * 256 * (len(filled) - 1)
    for found in pieces.values():
        assert sum(length for _, length, _ in found) == found[0][2]
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(sorted(found), sorted(found)[1:]))
    assert len(pieces) == docs.count()


def test_packed_ids_are_those_of_the_tokenizer(spark):
    # Made up for the test: texts that hold the vocabulary's own control token.
    texts = ["one.<|endoftext|>two  <|endoftext|>\n", "<|endoftext|>", "<|endoftext|", " a  b\n\n c's 12é<|endoftext|><|endoftext|> x", "", None, prose(4, 700)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    rows = packing.packed_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=256).collect()
    for row in rows:
        piece = ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes()) and row["doc_tokens"] == len(ids[row["doc_id"]])
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))


def test_many_equal_rows_without_ids(spark):
    same, own = prose(31, 110), prose(32, 110)
    rows = [(None, same)] * 4000 + [(None, own), (5, f"{own} {same[:100]}"), (5, "short")]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    kept = Counter(bytes(r["kept"]).decode() for r in cut.collect())
    assert kept == {"": 4001, f" {same[:100]}": 1, "short": 1}


def test_neighbours_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[:100] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        score = vectors.astype(float) @ vectors[query].astype(float)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:20]) & set(near["vec_id"]))
    assert hits >= 0.9 * 20 * 30 and found.groupby("query_id").size().eq(20).all()


def test_neighbours_of_unusual_rows(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[7] *= 1e5  # one very long vector among short ones
    rows = [(i - 5, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *rows[:40], (None, [1.0] * 8, "x"), (900, [1.0, None] * 4, "x")], "vec_id long, embedding array<float>, shard string")
    found = neighbours.nearest(table, table.filter("vec_id % 10 = 0"), k=100).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        score = vectors.astype(float) @ vectors[query + 5].astype(float)
        score[query + 5] = -np.inf
        near = near.sort_values("rank")
        assert near["rank"].tolist() == list(range(1, 101)) and near["vec_id"].is_unique
        assert np.allclose(near["score"], score[near["vec_id"] + 5], rtol=1e-12)
        hits += len(set(np.argsort(-score)[:100] - 5) & set(near["vec_id"]))
    assert found["query_id"].nunique() == 30 and hits >= 0.97 * 100 * 30
