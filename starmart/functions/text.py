"""Text predicates and conversions used by staging and the activity reports (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
FRACTION = r"\A[+-]?[0-9]+\.0*[1-9][0-9]*\z"  # a plain number that is not whole, however small its fraction
DIGITS = r"\A[0-9]+\z"
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes, the unit of the declared limits."""
    return F.octet_length(_col(c))


def text_length(c: Column | str, unit: str = "bytes") -> Column:
    """Length in ``bytes`` (UTF-8) or ``chars`` (code points)."""
    if unit == "bytes":
        return utf8_bytes(c)
    if unit == "chars":
        return F.char_length(_col(c))
    raise ValueError(f"unknown length unit {unit!r}")


def user_id_from_text(c: Column | str) -> Column:
    """The app's text user id as INT: '' is a logged-out event (NULL), digits give their value.

    Anything else (letters, a value beyond 32 bits) also gives NULL; :func:`bad_user_id` flags it.
    """
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast(T.IntegerType()))


def bad_user_id(c: Column | str) -> Column:
    """True where a text user id is neither '' nor digits within the 32-bit range."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & user_id_from_text(c).isNull()


def is_known_user(c: Column | str) -> Column:
    """A non-empty text user id (logged-out events have '')."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def convert_text(c: Column | str, dtype: T.DataType) -> Column:
    """Convert JSON-extracted text to a declared type.

    Numbers accept JSON numbers (already rendered as text) and numeric strings; '' gives NULL.
    Integer columns accept only whole numbers that fit the type. A value that does not convert gives
    NULL; pair this with :func:`conversion_failed` to tell it from a real NULL.
    """
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c
    blank = c.isNull() | (c == F.lit(""))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        number = c.try_cast(T.DecimalType(38, 9))
        return F.when(~blank & c.rlike(NUMBER_TEXT) & ~c.rlike(FRACTION) & (number == F.floor(number)), number.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~blank & c.rlike(NUMBER_TEXT), c.try_cast(dtype))
    raise TypeError(f"no text conversion to {dtype}")


def conversion_failed(text: Column | str, dtype: T.DataType) -> Column:
    """True where a non-blank text value does not convert to ``dtype``."""
    text = _col(text)
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return text.isNotNull() & (text != F.lit("")) & convert_text(text, dtype).isNull()


def platform_of(user_agent: Column | str) -> Column:
    """Client platform read from a user-agent string (case-sensitive; surrounding quotes ignored)."""
    ua = _col(user_agent)
    return (
        F.when(ua.contains("iPhone"), F.lit("iPhone"))
        .when(ua.contains("Macintosh"), F.lit("Mac"))
        .when(ua.contains("Windows"), F.lit("Windows"))
        .otherwise(F.lit("Other"))
    )
