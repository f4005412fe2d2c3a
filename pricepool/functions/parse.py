"""Parsing text fields without Python: numbers, JSON members, CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, optionally with an exponent.
# Excludes NaN, Infinity, hex and Java's type suffixes such as "1.0d".
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(text: Column | str) -> Column:
    """Text to a finite double; null unless the text is a decimal number."""
    t = _c(text)
    d = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(finite, d)


# Spark's reader allows both of these by default; JSON does not.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object, of any size, with
    nothing but white space around it; false for null.

    Read as the only element of an array, so text after the object makes the
    array invalid; an array closed early by that text leaves no final brace."""
    t = F.trim(_c(text), F.lit(" \t\r\n"))
    elements = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<struct<any:string>>", _STRICT_JSON)
    one = (F.size(elements) == 1) & F.get(elements, F.lit(0)).isNotNull()
    return F.coalesce(one & t.startswith("{") & t.endswith("}"), F.lit(False))


def json_member(text: Column | str, key: Column | str) -> Column:
    """The JSON text of the member named by ``key`` (a column, per row)."""
    path = F.concat(F.lit("$['"), _c(key), F.lit("']"))
    return F.call_function("get_json_object", _c(text), path)


def json_array_member(text: Column | str, key: Column | str) -> Column:
    """The elements, as JSON text, of the member named by ``key``; null unless
    that member is an array with elements."""
    elements = F.call_function("get_json_object", _c(text), F.concat(F.lit("$['"), _c(key), F.lit("'][*]")))
    return F.when(elements.isNotNull(), F.from_json(json_member(text, key), "array<string>"))


def field_by_name(names: Column | str, values: Column | str, name: str) -> Column:
    """The element of ``values`` at the position of ``name`` in ``names``
    (both arrays of text); null when the name is absent."""
    pos = F.array_position(_c(names), F.lit(name)).cast("int")
    return F.get(_c(values), pos - F.lit(1))


def epoch_ms_to_s(ms: Column | str, unit_per_second: int = 1000) -> Column:
    """Whole epoch seconds from a count of ``1 / unit_per_second`` seconds."""
    c = _c(ms)
    if unit_per_second == 1:
        return c.cast("long")
    return ((c - F.pmod(c, F.lit(unit_per_second))) / F.lit(unit_per_second)).cast("long")
