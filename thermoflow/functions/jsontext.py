"""Strict JSON reading and writing as column expressions.

Reading: a value must be exactly one JSON object with double-quoted names and no NaN or
Infinity literals. Every field is read as its raw text, so types are checked explicitly
(a number may be quoted) instead of being silently nulled.

Writing: objects are assembled field by field so that nulls are written as ``null`` and
doubles are printed as Java prints them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.functions.numbers import java_double_text
from thermoflow.functions.timefmt import iso_local_text

STRICT_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}


def text_fields(*names: str) -> T.StructType:
    """Fields read as their raw text, whatever their type."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def any_fields(*names: str) -> T.StructType:
    """Fields read with the type they have; see :func:`text_of`."""
    return T.StructType([T.StructField(n, T.VariantType()) for n in names])


def text_of(field: Column) -> Column:
    """The text of a field of :func:`any_fields`; that of a number is its digits."""
    return F.variant_get(field, "$", "string")


def is_text(field: Column) -> Column:
    """Whether such a field holds a string, null or nothing."""
    return F.coalesce(F.schema_of_variant(field), F.lit("VOID")).isin("STRING", "VOID")


def is_scalar(field: Column) -> Column:
    """Whether such a field holds no object and no list."""
    return ~F.coalesce(F.schema_of_variant(field), F.lit("")).rlike("^(OBJECT|ARRAY)")


END = "_end_"


def parse_object(value: Column, schema: T.StructType) -> Column:
    """The struct of ``value`` read as one strict JSON object, or null.

    The text is read as the first of two elements of an array, the second holding a hash of the
    text. Anything after the object, such as another object or a bracket that ends the array
    early, leaves other elements than these two. The array is the variable of a function over one
    element, as Spark would parse the text again for every mention of it."""
    end = F.xxhash64(value).cast("string")
    marked = F.concat(F.lit("["), value, F.lit(f',{{"{END}":"'), end, F.lit('"}]'))
    pair = F.from_json(marked, T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.StringType())])), STRICT_OPTIONS)

    def first(pair: Column) -> Column:
        whole = (F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2))[END] == end)
        return F.when(whole, F.try_element_at(pair, F.lit(1)))

    return F.when(value.rlike(r"^\s*\{"), F.transform(F.array(pair), first)[0])


def with_parsed(df: DataFrame, value: Column, schema: T.StructType, name: str) -> DataFrame:
    """``df`` with a column ``name`` holding :func:`parse_object` of ``value``, parsed once.

    The parse comes out of a generator over a one-element array. Catalyst pushes filters
    through projections by substituting column definitions, which would copy the JSON parse
    into every predicate on the parsed fields; it does not push them through a generator."""
    return with_computed(df, name, parse_object(value, schema))


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column ``name`` = ``value``, evaluated once per row even when later
    filters test it (see :func:`with_parsed`)."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def is_empty(value: Column) -> Column:
    return value.isNull() | (value == "")


def _fragment(name: str, c: Column) -> Column:
    # '"name":<json of c>' from to_json of a one-field struct, braces removed
    j = F.to_json(F.struct(c.alias(name)), {"ignoreNullFields": "false"})
    return F.regexp_replace(j, r"^\{|\}$", "")


def json_double(c: Column, exact: bool = True) -> Column:
    """A double as a JSON value: Java-style number text, quoted for NaN and infinities, null.

    ``exact`` renders the shortest round-trip digits in an Arrow batch step; otherwise the
    JVM's own text is used, which is the same for short decimals such as rule bounds and
    can run inside higher-order functions."""
    txt = java_double_text(c) if exact else c.cast("string")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.concat(F.lit('"'), txt, F.lit('"')))
        .otherwise(txt)
    )


def json_field(name: str, kind: str, c: Column) -> Column:
    """``"name":value`` for a string, double, bound (a short double), long, local timestamp,
    or raw JSON column."""
    if kind == "string":
        return _fragment(name, c.cast("string"))
    if kind == "double":
        return F.concat(F.lit(f'"{name}":'), json_double(c))
    if kind == "bound":
        return F.concat(F.lit(f'"{name}":'), json_double(c, exact=False))
    if kind == "long":
        return F.concat(F.lit(f'"{name}":'), F.coalesce(c.cast("string"), F.lit("null")))
    if kind == "timestamp":
        return _fragment(name, iso_local_text(c))
    if kind == "json":
        return F.concat(F.lit(f'"{name}":'), F.coalesce(c, F.lit("null")))
    raise ValueError(kind)


def json_object(fields: Sequence[tuple[str, str, Column]]) -> Column:
    """A JSON object of the given (name, kind, column) fields in order; nulls are kept."""
    return F.concat(F.lit("{"), F.concat_ws(",", *[json_field(n, k, c) for n, k, c in fields]), F.lit("}"))


def json_array(arr: Column, element) -> Column:
    """A JSON array of ``element(x)`` texts over an array column; null stays null."""
    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(arr, element), ","), F.lit("]")))
