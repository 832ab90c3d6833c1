"""Equal texts, spelling variants and whitened vectors against plain versions of the same rules, on made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import recipes, spelling, whitening
from salesflow.llm.bidiagonal import principal_directions
from salesflow.llm.common import stored
from tests.llm.test_operators import prose

UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("fingerprint", [recipes.identifier, lambda chunk: F.char_length(chunk).cast("long")])
def test_equal_texts_match_brute_force(spark, fingerprint):
    long, sentences = prose(1, 3000), ". ".join(prose(i, 12) for i in range(80))
    texts = [long, long.upper(), long + "x", long[:-1] + "Q", sentences, sentences.replace("x", "b", 1), "É a", "é A", "É A",
             "", None, " ", long, "a\nb", "a b", sentences + ". ", sentences]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(3, "A", None), (3, "a", None), (None, "a", None), (None, None, None), (None, "zz", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hashes string").repartition(4)
    found = recipes.equal_texts(docs, fingerprint).collect()
    assert len(found) == len(rows)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[hashlib.sha256((text or "").translate(UPPER).encode()).hexdigest()].append(doc_id)
    assert sorted((r["doc_id"] or -1, r["sha256"]) for r in found) == sorted((i or -1, d) for d, ids in groups.items() for i in ids)
    for digest, ids in groups.items():
        mine = [r for r in found if r["sha256"] == digest]
        keep = max((i for i in ids if i is not None), default=None)
        assert {(r["keep_id"], r["group_size"]) for r in mine} == {(keep, len(ids))}
        assert [r["doc_id"] for r in mine if r["kept"]] == [keep]
    assert recipes.equal_texts(docs.limit(0), fingerprint).count() == 0


def test_chunks_cover_texts_and_meet_again_after_a_change():
    text = ". ".join(prose(i, 9) for i in range(200))
    cut = [m.group() for m in re.finditer(recipes.CHUNK, text)]
    moved = [m.group() for m in re.finditer(recipes.CHUNK, "A new beginning" + text)]
    assert "".join(cut) == text and max(map(len, cut)) <= recipes.MOST
    assert len(set(cut) & set(moved)) > len(cut) * 0.8


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    rng = np.random.default_rng(5)
    stems = ["".join(rng.choice(list("abcé"), 8)) for _ in range(12)] + ["internationally", "Überschrift", "x" * 3000, "aaaaaaa"]
    texts = []
    for i, stem in enumerate(stems):
        texts += [f"{stem} " * (400 if i % 3 == 0 else 30)]
        for _ in range(25):
            at, letter = int(rng.integers(0, len(stem) + 1)), str(rng.choice(list("abcé")))
            changed = [stem[:at] + letter + stem[at:], stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at + 1:]][int(rng.integers(3))]
            texts.append(f"1{changed},{changed.upper() if changed.isascii() else changed}. short " * int(rng.integers(1, 4)))
    texts += ["", None]
    docs = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string").repartition(4)
    counts = Counter(w.translate(UPPER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert found.keys() == counts.keys() and sum(map(bool, form.values())) > 50
    for word, row in found.items():
        assert tuple(row)[1:] == (form[word], root(word), counts[word], len(near[word]), counts.get(form[word])), word
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_roots_follow_long_chains(spark):
    chain = [(str(i), str(i + 1)) for i in range(21)]
    assert {r["root"] for r in spelling.roots(spark.createDataFrame(chain, "word string, form string")).collect()} == {"21"}


@pytest.mark.parametrize("name", ["full", "clustered", "repeated", "deficient"])
def test_directions_match_numpy(name):
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    matrix = {
        "full": rng.normal(size=(24, 24)), "clustered": np.diag([5] * 3 + [5 - 1e-9] * 3 + [1] * 18) @ turned,
        "repeated": np.eye(24), "deficient": rng.normal(size=(24, 3)) @ rng.normal(size=(3, 24)),
    }[name]
    values, directions = principal_directions(matrix, 5)
    assert len(values) == (3 if name == "deficient" else 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix.T @ matrix)[::-1][:len(values)], rtol=1e-12)
    assert np.allclose(directions @ directions.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions.T), directions.T * values, atol=1e-11 * values[0])


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12)).tolist()
    odd = [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(7, vectors[7], "x"), (None, vectors[8], "x")] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(20)
    found = whitening.whiten(docs).collect()
    x = np.floor(np.array(vectors) * 256)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert Counter(r["vec_id"] for r in found) == Counter([*range(300), 7, None] * 4)
    for row in found:
        k = row["component"]
        i = 8 if row["vec_id"] is None else row["vec_id"]
        expected = centred[i] @ directions[:, -k] / np.sqrt(values[-k])
        assert abs(abs(row["whitened"]) - abs(expected)) < 1e-9 and row["n"] == 300
        assert int(row["deviation"]) == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(0)))
        assert abs(row["explained"] / (values[-k] / values.sum()) - 1) < 1e-9 and row["identity_error"] < 1e-9
    signs = {r["component"]: set() for r in found}
    for row in found:
        if row["vec_id"] is not None:
            signs[row["component"]].add(np.sign(row["whitened"] * (centred[row["vec_id"]] @ directions[:, -row["component"]])))
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance_or_in_huge_numbers(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)).count() == 0
    found = whitening.whiten(spark.createDataFrame([(i, [8e6 * (-1) ** i, float(i)]) for i in range(4)], schema)).collect()
    assert len(found) == 8 and int(found[0]["deviation"]) == (4 * 8 * 10**6 * 256) ** 2 + (4 * 256 * found[0]["vec_id"] - 6 * 256) ** 2


def test_growing_vocabulary_is_not_broadcast(spark, capsys):
    words = stored(spark.createDataFrame([("harbour", 30), ("harbor", 2)], "word string, n long"), "words")
    spelling.near_pairs(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
