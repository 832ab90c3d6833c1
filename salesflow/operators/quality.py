"""Named row rules ("expectations"), their counts, and row routing.

A rule is a boolean Column with a name and an action: ``drop`` removes rows
that break it, ``report`` only counts them.  A NULL result counts as broken.
Rules are evaluated on the projected output, before any row is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column | str
    action: str = "drop"

    def holds(self) -> Column:
        """True only when the rule holds; NULL is a violation."""
        pred = F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate
        return F.coalesce(pred, F.lit(False))


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep only rows that hold every ``drop`` rule."""
    cond = None
    for rule in rules:
        if rule.action == "drop":
            cond = rule.holds() if cond is None else cond & rule.holds()
    return df if cond is None else df.filter(cond)


def rule_metrics(rules: list[Rule]) -> list[Column]:
    """Aggregate columns counting, per rule, the rows that pass it."""
    return [F.count_if(r.holds()).alias(f"passed__{r.name}") for r in rules] + [
        F.count(F.lit(1)).alias("rows__")
    ]


def expectation_counts(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """Passes and failures per rule over every row of ``df``, in one aggregate.

    Returns ``table_name, rule_name, action, passed, failed``.
    """
    wide = df.agg(*rule_metrics(rules))
    entries = [
        F.struct(
            F.lit(r.name).alias("rule_name"),
            F.lit(r.action).alias("action"),
            F.col(f"passed__{r.name}").alias("passed"),
            (F.col("rows__") - F.col(f"passed__{r.name}")).alias("failed"),
        )
        for r in rules
    ]
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def split_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """Route each row to exactly one side; a NULL predicate routes to rejected."""
    ok = F.coalesce(valid, F.lit(False))
    return df.filter(ok), df.filter(~ok)


def first_reason(reasons: list[tuple[Column, str]], default: str = "otro") -> Column:
    """Name of the first matching reason, in the order given."""
    out = None
    for cond, label in reasons:
        out = (F.when if out is None else out.when)(cond, label)
    return F.lit(default) if out is None else out.otherwise(default)
