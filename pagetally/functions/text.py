"""Column expressions over text. All run JVM-side inside whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's Character.isWhitespace defines it: every Unicode space
# separator except the no-break spaces, plus U+0009..U+000D and U+001C..U+001F.
WHITESPACE_CLASS = r"\p{javaWhitespace}"

# The same white space as characters, for btrim: U+0009..U+000D, U+001C..U+001F,
# space, U+1680, U+2000..U+2006, U+2008..U+200A, U+2028, U+2029, U+205F, U+3000.
WHITESPACE_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x20))
    + " \u1680"
    + "".join(chr(c) for c in range(0x2000, 0x2007))
    + "".join(chr(c) for c in range(0x2008, 0x200B))
    + "\u2028\u2029\u205f\u3000"
)

_DIGITS = r"\A-?[0-9]+\z"


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.call_function("make_valid_utf8", binary.cast("string"))


def has_visible_char(text: Column) -> Column:
    """True when text has at least one character that is not white space.

    NULL and empty text give false. Ids are not trimmed by this test.
    """
    return F.coalesce(text.rlike(r"[^" + WHITESPACE_CLASS + r"]"), F.lit(False))


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing white space (see WHITESPACE_CHARS)."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def strict_long(text: Column) -> Column:
    """An optional minus sign plus decimal digits that fit BIGINT, else NULL.

    No white space, plus sign, decimal point or exponent is accepted.
    """
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """An optional minus sign plus decimal digits that fit INT, else NULL."""
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))


def literal_contains(text: Column, keyword: Column) -> Column:
    """Case-sensitive literal substring test; '%', '_' and '.' are ordinary.

    The empty keyword matches every non-NULL text; NULL text never matches.
    """
    return F.coalesce(F.contains(text, keyword), F.lit(False))
