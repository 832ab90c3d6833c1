"""Chances of words, spelled byte by byte by a mixture of contexts.

A word is its bytes and an end.  Four contexts predict every next byte: the whole
word so far, by how often its continuations occur in the texts, and the last three,
two and one bytes, by how many different words they occur in.  A fifth prediction is
even, so that no word is impossible.  How much each of them counts is learned, by how
often the word so far and the last three bytes have been seen.  For learning, a
word's own occurrence is first taken out of the counts.

All counts are exact and grow with the words.  Words are put in order, so those with
the same beginning lie together and a task counts beginnings by itself; only
beginnings that go on in the next stretch of words are added up afterwards.  The
counts of the last bytes are a table of the different strings of four bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.bagminhash import mix
from salesflow.llm.common import stored

#: Words of one ordered stretch, and of one step of learning or scoring.
STRETCH, STEP = 100_000, 20_000
CONTEXTS, GATES, ROUNDS = 5, 16 * 8, 4
#: No word holds a space, so it stands for a word's end and for what lies before its start.
END = 32
_BASE = 0x9E3779B97F4A7C15


class Spelled:
    """The bytes of some words with their ends, in one row, and what lies before each."""

    def __init__(self, words: list[bytes]):
        self.text = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
        self.sizes = np.array([len(w) + 1 for w in words])
        self.ends = np.cumsum(self.sizes) - 1
        self.starts = self.ends - self.sizes + 1
        self.place = np.arange(len(self.text)) - np.repeat(self.starts, self.sizes)

    def beginnings(self) -> np.ndarray:
        """A fingerprint of the word so far, at every byte."""
        powers = np.full(int(self.sizes.max()), _BASE, np.uint64)
        powers[0] = 1
        total = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum((self.text + 1).astype(np.uint64) * np.multiply.accumulate(powers)[self.place], out=total[1:])
        return mix((total[:-1] - np.repeat(total[self.starts], self.sizes)) * np.uint64(_BASE))

    def strings(self) -> np.ndarray:
        """Every byte with the three before it, as one number."""
        out = self.text.copy()
        for k in (1, 2, 3):
            before = np.full(len(out), END)
            before[k:] = self.text[:-k]
            out += np.where(self.place >= k, before, END) << (8 * k)
        return out


def count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ordered words with the counts of all their beginnings within a stretch; its first and last word bear its number."""
    stretch = TaskContext.get().partitionId() << 32

    def counted(words: pd.DataFrame) -> pd.DataFrame:
        spelled = Spelled(words["word"].tolist())
        _, which = np.unique(spelled.beginnings(), return_inverse=True)
        raw = np.bincount(which, np.repeat(words["n"].to_numpy(), spelled.sizes))[which].astype("<i8").tobytes()
        counts = [raw[a * 8:b * 8 + 8] for a, b in zip(spelled.starts.tolist(), spelled.ends.tolist())]
        edge = np.full(len(words), -1)
        edge[[0, -1]] = stretch
        return words.assign(counts=counts, edge=edge)

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= STRETCH:
            yield counted(pd.concat(held, ignore_index=True))
            held, stretch = [], stretch + 1
    if sum(map(len, held)):
        yield counted(pd.concat(held, ignore_index=True))


def across(edges: list) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and full counts of the beginnings that may lie in several stretches."""
    stretches: dict[int, dict[int, int]] = {}
    for row in edges:
        found = zip(Spelled([bytes(row["word"])]).beginnings().tolist(), np.frombuffer(row["counts"], "<i8").tolist())
        stretches.setdefault(row["edge"], {}).update(found)
    total: Counter = Counter()
    for counts in stretches.values():
        total.update(counts)
    keys = np.array(sorted(total), np.uint64)
    return keys, np.array([total[k] for k in keys.tolist()], np.int64)


def count_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            strings, n = np.unique(Spelled(batch["word"].tolist()).strings(), return_counts=True)
            yield pd.DataFrame({"string": strings, "n": n})


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(keys, return_inverse=True)
    return found, np.bincount(which, n, len(found))


def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Counts of ``keys``, 0 for those that the table does not hold."""
    known, n = table
    if not len(known):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, n[at], 0)


def tables_of(strings: np.ndarray, n: np.ndarray) -> dict:
    """Counts of strings of four, three, two and one bytes, from those of four."""
    four = _summed(strings, n)
    two, one = np.zeros(1 << 16), np.zeros(1 << 8)
    np.add.at(two, strings & 0xFFFF, n)
    np.add.at(one, strings & 0xFF, n)
    return {"four": four, "three": _summed(strings & 0xFFFFFF, n), "two": two, "one": one}


def predictions(words: pd.DataFrame, tables: dict, leave_out: bool = False):
    """For every byte of the words: its gate, its chance by context, and which contexts have been seen."""
    spelled = Spelled(words["word"].tolist())
    strings, n = spelled.strings(), words["n"].to_numpy()
    whole = np.frombuffer(b"".join(words["counts"]), "<i8").astype(float)
    keys, full = tables["across"]
    begun = spelled.beginnings()
    at = np.minimum(np.searchsorted(keys, begun), len(keys) - 1)
    whole = np.where(keys[at] == begun, full[at], whole)
    after = np.append(whole[1:], 0)
    after[spelled.ends] = n
    counts = [after, _found(tables["four"], strings), _found(tables["three"], strings & 0xFFFFFF), tables["two"][strings & 0xFFFF]]
    # A string has been followed by something as often as it occurs, unless it ended the word.
    shorter = [counts[2], counts[3], tables["one"][strings & 0xFF]]
    seen = [whole]
    for column in shorter:
        before = np.append(0, column[:-1])
        before[spelled.starts] = tables["one"][END]
        seen.append(before)
    counts, seen = np.stack(counts, 1), np.stack(seen, 1)
    if leave_out:
        # Without one occurrence; a word that has no other is no longer among the words.
        own = np.ones((len(strings), 4))
        own[:, 1:] = np.repeat(n == 1, spelled.sizes)[:, None]
        counts, seen = np.maximum(counts - own, 0), np.maximum(seen - own, 0)
    gate = np.minimum(np.log2(seen[:, 0] + 1), 15).astype(int) * 8 + np.minimum(np.log2(seen[:, 1] + 1) / 2, 7).astype(int)
    chance = np.column_stack([counts / np.maximum(seen, 1), np.full(len(strings), 1 / 256)])
    return spelled, gate, chance, np.column_stack([seen > 0, np.ones(len(strings), bool)])


def _mixed(weights: np.ndarray, gate: np.ndarray, chance: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each context's part in the chance of every byte, and the whole chance."""
    share = weights[gate] * there
    parts = share * chance / share.sum(1, keepdims=True)
    return parts, parts.sum(1)


def _weights(credit: np.ndarray) -> np.ndarray:
    """Weights by gate from what each context has contributed; even ones where nothing was learned."""
    credit = credit + 0.1
    return credit / credit.sum(1, keepdims=True)


def _learner(tables):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        credit = np.zeros((GATES, CONTEXTS))
        for batch in batches:
            for start in range(0, len(batch), STEP):
                part = batch.iloc[start:start + STEP]
                spelled, gate, chance, there = predictions(part, tables.value, leave_out=True)
                times = np.repeat(part["n"].to_numpy(), spelled.sizes)
                new = np.zeros_like(credit)
                for _ in range(ROUNDS):
                    parts, whole = _mixed(_weights(credit + new), gate, chance, there)
                    parts *= (times / whole)[:, None]
                    new = np.stack([np.bincount(gate, parts[:, c], GATES) for c in range(CONTEXTS)], 1)
                credit += new
        yield pd.DataFrame({"cell": np.arange(credit.size), "credit": credit.ravel()})

    return run


def _scorer(tables, weights: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), STEP):
                part = batch.iloc[start:start + STEP]
                spelled, *seen = predictions(part, tables.value)
                score = np.add.reduceat(np.log10(_mixed(weights, *seen)[1]), spelled.starts)
                yield part[["word", "n"]].assign(score=score)

    return run


def spelled(words: DataFrame) -> DataFrame:
    """Distinct words with ``n``, their count in the training texts, and ``score``, the log10 of their chance."""
    spark = words.sparkSession
    ordered = words.select("word", "n").orderBy("word").mapInPandas(count_beginnings, "word binary, n long, counts binary, edge long")
    counted = stored(ordered, "scoring-beginnings")
    edges = counted.filter("edge >= 0").collect()
    if not edges:
        return words.select("word", "n", F.lit(0.0).alias("score"))
    known = counted.filter("n > 0")
    strings = known.select("word").mapInPandas(count_strings, "string long, n long").groupBy("string").agg(F.sum("n").alias("n")).toPandas()
    tables = tables_of(strings["string"].to_numpy(np.int64), strings["n"].to_numpy(np.int64))
    shared = spark.sparkContext.broadcast({**tables, "across": across(edges)})
    learned = known.mapInPandas(_learner(shared), "cell int, credit double").groupBy("cell").agg(F.sum("credit").alias("credit")).toPandas()
    credit = np.zeros(GATES * CONTEXTS)
    credit[learned["cell"]] = learned["credit"]
    return counted.mapInPandas(_scorer(shared, _weights(credit.reshape(GATES, CONTEXTS))), "word binary, n long, score double")
