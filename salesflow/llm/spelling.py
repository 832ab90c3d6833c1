"""Spelling variants: words that differ by one letter, and the form they stand for.

Comparing all words with each other is out of the question, so words meet by
chunks.  One edit to a word leaves one of its two halves intact, and of the
damaged half, cut in two again, one quarter.  A word is therefore filed four
times, each time without one quarter.  The other word, equally long or one letter
longer, is filed under its letters at the same positions, and for the longer one
also with those behind the damage shifted by one.  Words that meet agree in three
quarters of their letters, so that a common beginning or ending gathers no crowd,
and their distance is then checked.

All tables here grow with the vocabulary, so every join asks for a merge: a small
file can hold many words, and Spark would copy what becomes of them to every task.

A *form* is the most frequent near word, if it is at least ``RATIO`` times as
frequent; of equally frequent ones the first in code-point order.  Null and empty
texts have no words; repeated rows count again; other columns are ignored; an
empty table gives no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored
from salesflow.llm.recipes import folded

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Least length and number of occurrences of a word, and how much more frequent its form must be.
LENGTH, TIMES, RATIO = 7, 2, 10


def frequent_words(docs: DataFrame, length: int = LENGTH, times: int = TIMES) -> DataFrame:
    """``word`` and its occurrences ``n``: runs of letters, with A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{length},}}"), F.lit(0))).alias("run"))
    return runs.groupBy(folded(F.col("run")).alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= times)


def _without_quarter(word: Column, length: Column, shift: int) -> Column:
    """Four hashes: of the word without each quarter in turn.

    Quarters are those of a word of ``length``; ``word`` is longer by ``shift``,
    and so is the part left out.
    """
    bound = lambda i: F.floor(length * i / 4).cast("int")
    parts = [F.concat(F.substring(word, F.lit(1), bound(i)), F.lit("_"), F.substring(word, bound(i + 1) + 1 + shift, length)) for i in range(4)]
    return F.array(*[F.xxhash64(length, F.lit(i), part) for i, part in enumerate(parts)])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, once: ``a``, ``a_n``, ``b`` and ``b_n``."""
    word, size = F.col("word"), F.char_length("word")
    chunks = words.select(F.explode(_without_quarter(word, size, 0)).alias("key"), word.alias("a"), F.col("n").alias("a_n"))
    grams = words.select(
        F.explode(F.concat(_without_quarter(word, size, 0), _without_quarter(word, size - 1, 1))).alias("key"), word.alias("b"), F.col("n").alias("b_n"))
    longer = F.char_length("b") > F.char_length("a")
    met = chunks.join(grams.hint("merge"), "key").filter((longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "a_n", "b", "b_n").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words with a ``form``.

    Every pass doubles the steps taken; frequencies grow along a chain, so it
    has an end, and a short one.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = stored(reached.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling-roots")
        reached = further.drop("moved")
        if further.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, length: int = LENGTH, times: int = TIMES, ratio: int = RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent word."""
    words = stored(frequent_words(docs, length, times), "spelling-words")
    pairs = stored(near_pairs(words), "spelling-pairs")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    known = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")), "spelling-forms")
    ends = roots(known.filter("form IS NOT NULL"))
    return known.join(ends.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
