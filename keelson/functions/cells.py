"""Column expressions for parsing and sanitizing manually entered text."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with optional sign and exponent. Spark's cast is more permissive: it also accepts
# '12d', '0x1p3', 'NaN' and 'inf'.
_DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def is_decimal(text: Column) -> Column:
    """Return whether the entire string is a decimal number, ignoring surrounding spaces."""
    return F.rlike(text, F.lit(rf"\A *{_DECIMAL_PATTERN} *\z"))


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double; null if it is invalid or overflows."""
    return _null_if_overflowed(F.when(is_decimal(text), text.cast("double")))


def leading_number(text: Column) -> Column:
    """Parse a string's numeric prefix, e.g. 58.2 from '58.2 t'; null if there is none."""
    return _null_if_overflowed(
        F.regexp_substr(text, F.lit(rf"\A{_DECIMAL_PATTERN}")).cast("double")
    )


def is_whole_number(number: Column) -> Column:
    """Return whether the number has no fractional part; false for null."""
    return null_as_false(number % 1 == 0)


def to_int(text: Column) -> Column:
    """Parse a decimal string as an int, truncating toward zero; null if it is invalid or overflows."""
    return F.when(is_decimal(text), text.cast("double").try_cast("int"))


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def at_least_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value <= 0, 0.0).otherwise(value)


def lookup(key: Column, table: Mapping, default=None) -> Column:
    """Look up the key in a small constant mapping, falling back to `default`."""
    lookup_map = F.create_map(
        *[F.lit(part) for entry in table.items() for part in entry]
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def safe_folder_name(text: Column) -> Column:
    """Build a slug valid on any file system, with a hash suffix to distinguish inputs differing only in case or spaces."""
    slug = F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), 1, 48)
    return F.concat(slug, F.lit("-"), F.substring(F.sha2(text, 256), 1, 24))


def _null_if_overflowed(parsed: Column) -> Column:
    """Like `finite_or_null` for a parsed number, but without evaluating the parse expression twice."""
    return F.nullif(F.nullif(parsed, F.lit(math.inf)), F.lit(-math.inf))
