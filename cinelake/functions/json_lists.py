"""Column expressions for parsing JSON arrays of objects stored in string columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.schema import Columns, to_ddl

# Inserted after every quote: ignored as whitespace outside a string, a leading marker inside one.
_STRING_TAG = " "
_QUOTES = ('"', "'")
_BACKSLASH = "\\"
_QUOTE_CODE_START = f"{_BACKSLASH}u002"

# Matches from the end of the previous match through the next brace outside a string literal.
_UP_TO_BRACE = r'\G(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+[{}]'
_ELEMENT_START = r"\A(?:[\s,\[]|null)*+\{\z"


def parse_list(json_col: Column | str, fields: Columns) -> Column:
    """Parse a JSON array into structs of the declared fields, or null if missing or malformed.

    A single object becomes a one-element array. A type mismatch nulls only the affected field.
    """
    return F.from_json(json_col, f"array<struct<{to_ddl(fields)}>>")


def with_parsed(
    json_col: Column | str, fields: Columns, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to the parsed array, parsing only once however often `func` references it."""
    return F.transform(F.array(parse_list(json_col, fields)), func)[0]


def is_absent(json_col: Column) -> Column:
    """Check whether the list is missing: SQL null, a blank string or the JSON literal `null`."""
    return json_col.isNull() | json_col.rlike(r"\A\s*+(?:null)?\s*+\z")


def repair_truncated_list(json_col: Column) -> Column:
    """Close a truncated JSON array after its last complete element. Supports any nesting depth."""

    def scan_chunk(state: Column, chunk: Column) -> Column:
        # A null depth propagates, so everything after an invalid element is ignored.
        is_valid = (state["depth"] > 0) | chunk.rlike(_ELEMENT_START)
        depth = F.when(
            is_valid, state["depth"] + F.when(chunk.endswith("{"), 1).otherwise(-1)
        )
        offset = state["read"] + F.length(chunk)
        valid_length = F.when(depth == 0, offset).otherwise(state["complete"])
        return F.struct(
            depth.alias("depth"), offset.alias("read"), valid_length.alias("complete")
        )

    initial_state = F.struct(
        *[F.lit(0).alias(name) for name in ("depth", "read", "complete")]
    )
    final_state = F.aggregate(
        F.regexp_extract_all(json_col, F.lit(_UP_TO_BRACE), 0),
        initial_state,
        scan_chunk,
    )
    return F.concat(F.left(json_col, final_state["complete"]), F.lit("]"))


def parse_untyped(json_col: Column) -> Column:
    """Parse each element into a map of all its fields, for use with `field_name` and `json_type`.

    The number 7 and the string "7" are indistinguishable when read as strings, so every string
    literal is first prefixed with a tag. Duplicate keys in an object are preserved in its map.
    """
    has_other_quotes = json_col.contains("'") | json_col.contains(_QUOTE_CODE_START)
    tagged = F.when(has_other_quotes, _tag_all_quotes(json_col)).otherwise(
        _tag_quote(json_col, '"')
    )
    wrapped_object = F.array(F.from_json(tagged, "map<string,string>"))
    parsed_array = F.from_json(tagged, "array<map<string,string>>")
    return F.when(json_col.rlike(r"\A\s*\{"), wrapped_object).otherwise(parsed_array)


def field_name(key: Column) -> Column:
    """Strip the tags from a `parse_untyped` map key to recover the original field name."""
    name = F.substr(key, F.lit(len(_STRING_TAG) + 1))
    for quote in _QUOTES:
        name = F.replace(name, F.lit(quote + _STRING_TAG), F.lit(quote))
    return name


def json_type(value: Column) -> Column:
    """Infer the JSON type of a `parse_untyped` map value; 'int' means a 32-bit integer literal."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("int").isNotNull(), "int")
        .otherwise("number")
    )


def _tag_quote(text: Column, quote: str) -> Column:
    return F.replace(text, F.lit(quote), F.lit(quote + _STRING_TAG))


def _tag_all_quotes(text: Column) -> Column:
    # Rewrite escaped backslashes first so literal text isn't mistaken for a Unicode-escaped quote.
    text = F.replace(text, F.lit(2 * _BACKSLASH), F.lit(_to_unicode_escape(_BACKSLASH)))
    for quote in (*_QUOTES, *map(_to_unicode_escape, _QUOTES)):
        text = _tag_quote(text, quote)
    return text


def _to_unicode_escape(character: str) -> str:
    """Return the JSON Unicode escape sequence for a character."""
    return f"{_BACKSLASH}u{ord(character):04x}"
