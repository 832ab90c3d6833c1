"""Quality rules kept as a ledger: measure once, decide later.

``ledger`` measures every text once and stores which rules it fails as bits of
one number.  A ``Policy`` is a named, versioned choice of rules; applying one,
or asking what a rule contributes to it, only reads the stored bits.

Null texts count as texts without words.  Rows are judged one by one, so
repeated rows, ties and empty tables need no special treatment; other columns
are passed through, and one that has a measurement's name is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import WORD, let, words

MIN_WORDS = 50
MAX_REPEATED_WORDS_PCT = 50


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Number of words in ``width``-word windows that occur twice or more in ``tokens``.

    Windows are sorted by hash together with their positions, so a text of n
    words costs n log n steps whatever repeats in it.
    """
    windows = F.when(
        F.size(tokens) > width,
        F.transform(
            F.sequence(F.lit(1), F.size(tokens) - (width - 1)),
            lambda i: F.struct(F.xxhash64(*[F.get(tokens, i + (k - 1)) for k in range(width)]).alias("h"), i.alias("i")),
        ),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    repeated = let(
        F.sort_array(windows),
        lambda s: F.filter(
            s,
            lambda x, j: F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False)),
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(
        starts,
        start,
        lambda acc, i: F.struct(i.alias("last"), (acc["covered"] + F.least(F.lit(width), i - acc["last"])).alias("covered")),
        lambda acc: acc["covered"].cast("long"),
    )


def measurements(text: Column) -> Column:
    """One struct of counts for a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_words(w: Column) -> Column:
        return let(
            F.array_join(w, ""),
            lambda joined: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(joined).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.length(F.regexp_replace(joined, r"\P{L}+", "")).cast("long").alias("n_letters"),
                repeated_window_words(w).alias("n_repeat_words"),
            ),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )

    return F.struct(let(words(text), of_words).alias("of_words"), let(lines, of_lines).alias("of_lines"))


#: Every rule with the condition under which a text fails it.  A rule's bit is
#: its position: append new rules at the end, never reorder them.
RULES: list[tuple[str, Column | str]] = [
    ("too_few_words", f"n_words < {MIN_WORDS}"),
    ("repeated_windows", f"100 * n_repeat_words > {MAX_REPEATED_WORDS_PCT} * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines >= 2 AND 10 * n_dup_lines > 3 * n_lines"),
    ("odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    ("few_letters", "10 * n_letters < 6 * word_chars"),
]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
STRICT = Policy("strict", 1, tuple(name for name, _ in RULES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failures``, a bit per failed rule."""
    measured = docs.withColumn("measured", measurements(F.col(f"`{text}`")))
    fields = ["n_words", "word_chars", "n_symbols", "n_letters", "n_repeat_words"]
    measured = measured.withColumns(
        {name: F.col(f"measured.of_words.{name}") for name in fields}
        | {name: F.col(f"measured.of_lines.{name}") for name in ("n_lines", "n_dup_lines")}
    ).drop("measured")
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: Policy, failures: Column | str = "failures") -> Column:
    """Whether a ledger row passes ``policy``."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: rows that fail it, and rows that only it rejects."""
    seen = F.col("failures").bitwiseAND(F.lit(policy.mask))
    by_failures = entries.groupBy(seen.alias("seen")).agg(F.count("*").alias("rows"))
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in policy.rules])
    each = by_failures.select("seen", "rows", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("seen").bitwiseAND(F.col("bit")) != 0, F.col("rows")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("seen") == F.col("bit"), F.col("rows")).otherwise(0)).alias("failed_alone"),
    )
