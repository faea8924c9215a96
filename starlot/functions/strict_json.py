"""Strict parsing of JSON objects.

``from_json`` is lenient in ways that would let bad records through: the string ``"7"`` and the
number ``7`` are indistinguishable when read as text, content after the first value is ignored, and
a field with a syntax error may silently become null. To catch these cases, every string is tagged
with a prefix letter, the document is wrapped in an array whose final sentinel is reached only if
there is no trailing content, and the result is accepted only if Spark reports no corrupt record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from starlot.schema import TEXT, struct

_STRING_TAG = "s"
_STRING_CONTENT = r'([^"\\]*+(?:\\.[^"\\]*+)*+)'
_END_SENTINEL = "end"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# The first character of a tagged value gives its JSON type; any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def tag_strings(document: Column) -> Column:
    """Prefix every JSON string with the tag that the other functions in this module expect."""
    # Match unterminated strings too; otherwise the regex would restart at each quote inside them.
    return F.regexp_replace(
        document, f'(?s)"{_STRING_CONTENT}("?)', f'"{_STRING_TAG}$1$2'
    )


def untag(value: Column) -> Column:
    """Strip the tags from a value to restore readable text for quarantining."""
    untagged_json = F.regexp_replace(
        value, f'(?s)"{_STRING_TAG}{_STRING_CONTENT}"', '"$1"'
    )
    return F.coalesce(string_value(value), untagged_json, F.lit("null"))


def parse_named_fields(tagged: Column, names: Iterable[str]) -> Column:
    """Parse the named fields for use with ``field``; null unless given exactly one valid object.

    For duplicate keys, the last value is kept.
    """
    return _parse_single_object(
        tagged,
        struct(**{_STRING_TAG + name: TEXT for name in names}, **{_END_SENTINEL: TEXT}),
    )


def field(fields: Column, name: str) -> Column:
    """Get a tagged value from ``parse_named_fields`` output; null if it is missing or null."""
    return fields[_STRING_TAG + name]


def parse_all_fields(tagged: Column) -> Column:
    """Parse fields into ordered, tagged key/value entries; null unless given one valid object."""
    return F.map_entries(_parse_single_object(tagged, MapType(TEXT, TEXT)))


def array_elements(value: Column) -> Column:
    """Parse a tagged array into its tagged elements; null if the value is not an array."""
    return F.when(value.startswith("["), F.from_json(value, ArrayType(TEXT)))


def string_value(value: Column) -> Column:
    """Return the decoded text of a tagged value, or null if it is not a string."""
    return F.when(
        value.startswith(_STRING_TAG), F.substr(value, F.lit(len(_STRING_TAG) + 1))
    )


def integer_value(value: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``; null unless it is an in-range integer literal."""
    return value.try_cast(data_type)


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, object or array."""
    type_expr = F.when(value.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(value.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def _parse_single_object(tagged: Column, schema: DataType) -> Column:
    wrapper_schema = struct(pair=ArrayType(schema), damage=TEXT)

    def parse(document: Column) -> Column:
        # The sentinel holds the document's own hash, so the document cannot spoof it.
        doc_hash = F.xxhash64(document).cast("string")
        wrapped = F.concat(
            F.lit('{"pair":['),
            document,
            F.lit(f',{{"{_END_SENTINEL}":'),
            doc_hash,
            F.lit("}]}"),
        )

        def unwrap(parsed: Column) -> Column:
            is_valid = parsed.damage.isNull() & (
                F.get(parsed.pair, 1)[_END_SENTINEL] == doc_hash
            )
            return F.when(is_valid, F.get(parsed.pair, 0))

        return _evaluate_once(
            F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
        )

    return _evaluate_once(tagged, parse)


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
