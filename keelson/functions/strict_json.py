"""Strict parsing of JSON objects from string columns.

`from_json` ignores trailing content after the first value and cannot distinguish the string "12" from the
number 12. Two steps fix this without leaving the JVM: every string token is prefixed with a marker, and the
text is parsed as the first element of an array whose second element, an unprefixed sentinel, must also be parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.cells import to_number

_STRING_MARKER = "s"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys into a struct; null unless the text is exactly one strictly valid JSON object.

    Duplicate keys resolve to the last value. Read each member with `as_string`, `as_number` or `as_object`.
    """
    return as_object(
        F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"'), keys
    )


def as_object(member: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys of a nested object into a struct; null if the member is not an object."""
    fields_ddl = "".join(f"`{_STRING_MARKER}{key}`: string, " for key in keys)
    wrapped = F.concat(F.lit('{"items": ['), member, F.lit(', {"end": true}]}'))
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}end: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_members(document: Column) -> Column:
        payload = F.get(document["items"], 0)
        sentinel = F.get(document["items"], 1)
        is_single_object = (
            document["corrupt"].isNull() & payload.isNotNull() & sentinel["end"]
        )
        return F.when(
            is_single_object,
            F.struct(*[payload[_STRING_MARKER + key].alias(key) for key in keys]),
        )

    # Using `transform` on a one-element array parses the text only once, however many members are read.
    return F.transform(F.array(parsed), extract_members)[0]


def as_string(member: Column) -> Column:
    """Return the member's value if it is a JSON string; otherwise null."""
    return F.when(
        member.startswith(_STRING_MARKER),
        F.substr(member, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_number(member: Column) -> Column:
    """Return the member's value if it is a finite JSON number; otherwise null."""
    return to_number(member)
