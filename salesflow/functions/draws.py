"""Repeatable uniform draws keyed by (seed, field, row id).

A draw is a hash of its key, not a call to ``rand()``: it does not depend on
how rows are partitioned, and a task recomputed after an executor is lost
draws exactly the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, field: str, row_id: Column | str) -> Column:
    """A draw in [0, 1) from ``xxhash64(seed, field, row_id)``."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.xxhash64(F.lit(seed), F.lit(field), rid)
    return h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))


def weighted_choice(u: Column, choices: list[tuple[str, float]]) -> Column:
    """Pick by cumulative weights: the first choice whose running total exceeds ``u``."""
    total = sum(w for _, w in choices)
    out, running = None, 0.0
    for value, weight in choices[:-1]:
        running += weight / total
        out = (F.when if out is None else out.when)(u < F.lit(running), F.lit(value))
    last = F.lit(choices[-1][0])
    return last if out is None else out.otherwise(last)


def pick_from(u: Column, values: list) -> Column:
    """Uniform pick from a pool; a repeated value counts as extra weight."""
    return F.array(*[F.lit(v) for v in values])[F.floor(u * F.lit(len(values))).cast("int")]


def skewed_int(u: Column, power: float, n: int) -> Column:
    """``1 + floor(u^power * n)``: small values are most likely."""
    return (F.lit(1) + F.floor(F.pow(u, F.lit(power)) * F.lit(n))).cast("int")
