"""Checks for fields of raw text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Ratings are stars from half a star to five, in half-star steps.
RATING_MIN = 0.5
RATING_MAX = 5.0


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def trimmed(field: Column) -> Column:
    return F.regexp_replace(field, r"^\s+|\s+$", "")


def as_long(field: Column, trim: bool = True) -> Column:
    """The (trimmed) field as a long, or null when it is not an integer."""
    t = trimmed(field) if trim else field
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def as_star_rating(field: Column, trim: bool = True) -> Column:
    """The trimmed field as a star rating, or null when it is not one.

    A valid rating is a decimal number that is a multiple of 0.5 from 0.5
    to 5, so ``4.0`` and ``4`` are the same rating.
    """
    t = trimmed(field) if trim else field
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    doubled = value * 2
    ok = (value >= RATING_MIN) & (value <= RATING_MAX) & (doubled == F.floor(doubled))
    return F.when(ok, value)
