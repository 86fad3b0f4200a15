"""JSON payload checks as native Spark expressions.

Payloads are parsed with ``from_json`` (JVM side, inside whole-stage code
generation), never with a Python UDF. Spark's JSON reader is lenient by default
in ways the messages must not be: it accepts single quotes and bare ``NaN``, and
it stops after the first value, so ``{"a":1} xyz`` would parse. The helpers
below close those gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict JSON: no single-quoted strings, no bare NaN/Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Largest finite 32-bit float.
FLOAT_MAX = 3.4028234663852886e38

# Epoch seconds a timestamp can hold (years 0001 to 9999).
EPOCH_SECONDS_MIN = -62135596800
EPOCH_SECONDS_MAX = 253402300799


def parse(payload: Column, ddl: str) -> Column:
    """Parse a JSON object into a struct of the given DDL schema.

    A field that is absent, null or of the wrong JSON type comes back null while
    the other fields keep their values: a quoted ``"21.5"`` is not a number, and
    ``1.5`` or ``1e3`` is not an integer.
    """
    return F.from_json(payload, ddl, STRICT_JSON)


def parse_wrapped(payload: Column, ddl: str) -> Column:
    """Parse a payload that must be exactly one JSON object, as an array of structs.

    The text is wrapped in brackets and read as an array of structs of the
    given DDL fields: trailing content then becomes a syntax error, and fields
    of the wrong JSON type come back null while the others keep their values.
    Use ``single_object`` on the result.
    """
    return F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<struct<{ddl}>>", STRICT_JSON)


def single_object(wrapped: Column, payload: Column) -> Column:
    """The parsed object when ``wrapped`` holds exactly one, else null.

    An array of exactly one non-null struct proves there was a single value and
    that it was an object; the final ``}`` check rejects a text that closes the
    bracket early and continues after it, and a payload with a ``]`` must also
    parse as the value of a field, which no early closing survives.
    """
    first = F.get(wrapped, 0)
    ok = (F.size(wrapped) == F.lit(1)) & first.isNotNull() & payload.rlike(r"\}[ \t\r\n]*$")
    as_field = F.from_json(F.concat(F.lit('{"value":'), payload, F.lit("}")), "value string", STRICT_JSON)["value"]
    ok = ok & F.when(payload.contains("]"), as_field.isNotNull()).otherwise(True)
    return F.when(F.coalesce(ok, F.lit(False)), first)


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name``, computed exactly once for each row.

    A plain column is copied into every filter and expression that reads it, and a
    costly one is then computed again in each. A one-element ``explode`` is not.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_parsed_object(df: DataFrame, payload: str, ddl: str, name: str) -> DataFrame:
    """Add struct column ``name``: the payload's single JSON object, or null.

    Each payload is parsed once, however often the parsed array and the fields of
    the object are read afterwards.
    """
    parsed = with_value(df, f"{name}_wrapped", parse_wrapped(F.col(payload), ddl))
    return with_value(parsed, name, single_object(F.col(f"{name}_wrapped"), F.col(payload))).drop(f"{name}_wrapped")


def finite_float(value: Column) -> Column:
    """The value when it is a finite 32-bit float, else null (drops NaN and infinities)."""
    return F.when(value.between(-FLOAT_MAX, FLOAT_MAX), value)


def epoch_seconds_in_range(value: Column) -> Column:
    """True when whole epoch seconds can be represented as a timestamp."""
    return value.between(EPOCH_SECONDS_MIN, EPOCH_SECONDS_MAX)
