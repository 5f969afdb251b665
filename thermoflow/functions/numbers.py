"""Numbers as text: strict parsing of JSON numbers and Java-style double printing."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as JSON or a quoted numeric string may hold it.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integral number; a zero fraction is accepted.
INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.0*)?([eE]\+?0+)?\z"


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def number_text_ok(text: Column) -> Column:
    """True when the JSON text of a field is a number or a string holding one."""
    return text.rlike(NUMBER_PATTERN)


def number_value(text: Column) -> Column:
    """The double of a JSON number text, or null when it is not one."""
    return F.when(number_text_ok(text), text.try_cast("double"))


def integer_value(text: Column) -> Column:
    """The bigint of an integral number's text, digit by digit, or null when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast("bigint"))


def java_double(x: float | None) -> str | None:
    """Print a double as Java does: shortest round-trip digits, at least one digit
    after the point, scientific form below 1e-3 and from 1e7 up."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)  # Python prints these numbers alike
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    # value = 0.ds * 10**point
    point = len(digits) + exp
    neg = "-" if sign else ""
    return f"{neg}{ds[0]}.{ds[1:] or '0'}E{point - 1}"


@F.pandas_udf(T.StringType())
def _java_double_batch(values: pd.Series) -> pd.Series:
    return pd.Series([java_double(float(v)) for v in values], dtype=object)


def java_double_text(c: Column) -> Column:
    """Java-style text of a double column, computed in Arrow batches; null stays null.

    Arrow hands nulls to pandas as NaN, so nulls are resolved outside the batch function.
    """
    return F.when(c.isNotNull(), _java_double_batch(c))
