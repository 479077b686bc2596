"""Column expressions on texts that several operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body mentions it, and only if it is reached."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def column_named(name: str) -> Column:
    """The column of exactly this name, even if the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the table's own."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def digest(text: Column) -> Column:
    """Sixteen bytes that stand for a text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def to_lossless_json(value: Column) -> Column:
    """JSON that loses nothing and does not depend on the session's zone. By default, times are cut to milliseconds."""
    to_micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    formats = {"timestampFormat": f"{to_micros}XXX", "timestampNTZFormat": to_micros}
    return F.to_json(value, {**formats, "timeZone": "UTC", "ignoreNullFields": "false"})


def row_digest() -> Column:
    """Sixteen bytes that stand for a whole row, whatever the types of its columns."""
    return digest(to_lossless_json(F.struct("*")))
