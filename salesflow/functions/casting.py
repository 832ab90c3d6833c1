"""Typing of raw text columns.  Every reading returns NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import as_column

# A plain decimal number: optional sign, digits with an optional fraction,
# surrounding white space allowed.  Exponents, thousands separators, currency
# signs and NaN are not plain decimals.
PLAIN_DECIMAL = "^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$"

# Sale time as loaded: English month, day, year, two spaces, 12-hour clock.
SALE_TIME_PATTERN = "MMM d yyyy  h:mma"

# Load-run time as written by the loader.
RUN_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def safe_int(col: Column | str) -> Column:
    """Whole number text, surrounding spaces allowed, to int; NULL otherwise."""
    return as_column(col).try_cast("int")


def safe_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text, rounded half-up to ``scale``; NULL if unreadable or too large."""
    c = as_column(col)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def safe_cast(df, types: dict[str, str]):
    """Cast several text columns at once with the readings above."""
    out = df
    for name, type_name in types.items():
        t = type_name.replace(" ", "").lower()
        if t.startswith("decimal("):
            p, s = (int(x) for x in t[len("decimal("):-1].split(","))
            out = out.withColumn(name, safe_decimal(name, p, s))
        else:
            out = out.withColumn(name, F.col(name).try_cast(t))
    return out


def parse_timestamp(col: Column | str, pattern: str | None = None) -> Column:
    """Timestamp in the session time zone from text; NULL when it does not parse.

    Without a pattern the default timestamp forms are accepted (a date, or a
    date and a time).
    """
    c = as_column(col)
    if pattern is None:
        return F.try_to_timestamp(c)
    return F.try_to_timestamp(c, F.lit(pattern))


def parse_sale_time(col: Column | str) -> Column:
    return parse_timestamp(col, SALE_TIME_PATTERN)


def parse_run_time(col: Column | str) -> Column:
    return parse_timestamp(col, RUN_TIME_PATTERN)


def normalize_codes(col: Column | str, mapping: dict[str, str], default: str) -> Column:
    """Map the upper-cased text through ``mapping``; anything else gives ``default``."""
    up = F.upper(as_column(col))
    out = None
    for source, target in mapping.items():
        out = (F.when if out is None else out.when)(up == source, target)
    return default if out is None else out.otherwise(default)


GENDER_CODES = {"F": "F", "FEMALE": "F", "M": "M", "MALE": "M"}


def normalize_gender(col: Column | str) -> Column:
    return normalize_codes(col, GENDER_CODES, "U")


def normalize_email(col: Column | str) -> Column:
    """Join key for customers: lower case, no trimming."""
    return F.lower(as_column(col))
