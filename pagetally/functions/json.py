"""Strict JSON-object field extraction, JVM-side.

Spark's JSON reader stops after the first value, so '{"a":1} x' would pass
unnoticed. Wrapping the text as '[' + text + ']' makes the parser see the
whole input: trailing characters, a second object or truncation make it fail,
and the array must then hold exactly one element. Together with the check that
the trimmed text starts with '{' and ends with '}', this accepts exactly the
texts that are one JSON object.

Each requested field comes back as text: a JSON string gives its content, any
other JSON value its compact JSON text, and null or absence gives NULL. Field
names match case-sensitively; other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single quotes, no NaN/Infinity, no comments (Spark's default).
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON white space is exactly space, tab, line feed and carriage return.
_OBJECT_SHAPE = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"


def string_struct(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in dict.fromkeys(fields)])


# Stands behind the text inside the array. It is only read when the text before it
# closed everything that it opened, so no stray bracket can end the array early. Its
# value is a hash of the text, which the text cannot bring along itself.
_SENTINEL = "\u0001end"


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_array(text: Column, fields: list[str]) -> Column:
    """from_json of '[' + text + sentinel object + ']' as an array of string structs."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"\\u0001end":"'), _seal(text), F.lit('"}]')),
        T.ArrayType(string_struct([*fields, _SENTINEL])),
        STRICT_JSON_OPTIONS,
    )


def single_object(text: Column, parsed: Column) -> Column:
    """The one object of ``parsed`` (from ``parse_array``) when text is exactly
    one JSON object, else NULL. Pass ``parsed`` as a column computed in an
    earlier projection so the parse runs once per row."""
    ended = F.coalesce(F.try_element_at(parsed, F.lit(2)).getField(_SENTINEL) == _seal(text), F.lit(False))
    return F.when(text.rlike(_OBJECT_SHAPE) & (F.size(parsed) == 2) & ended, parsed.getItem(0))


def parse_object(text: Column, fields: list[str]) -> Column:
    """Parse text as one JSON object; returns struct of string fields, or NULL.

    NULL means the text is NULL or not exactly one JSON object.
    """
    return single_object(text, parse_array(text, fields))
