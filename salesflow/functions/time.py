"""Calendar windows over timestamps.

The jobs run with the session time zone set to UTC (see
``salesflow.session.use_utc``), so ``date_trunc`` gives UTC-aligned hours and
days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import as_column

# Window lengths accepted by the monitoring operators, in seconds.
GRANULARITY_SECONDS = {"1 hour": 3600, "1 day": 86400}
_TRUNC_UNIT = {"1 hour": "hour", "1 day": "day"}


def window_start(ts: Column | str, granularity: str) -> Column:
    return F.date_trunc(_TRUNC_UNIT[granularity], as_column(ts))


def previous_window(start: Column | str, granularity: str) -> Column:
    return as_column(start) - F.make_dt_interval(secs=F.lit(GRANULARITY_SECONDS[granularity]))


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", as_column(ts))


def utc_day(ts: Column | str) -> Column:
    return F.to_date(as_column(ts))
