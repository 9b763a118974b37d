"""Column expressions for parsing CSV file contents stored in a string column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.schema import to_ddl

CORRUPT_RECORD_COLUMN = "_malformed"

# A doubled quote is the only escape; Spark's defaults also treat backslash and NUL as special.
_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Spark's parser treats U+FFFF as a line ending, so it is escaped before parsing and restored after.
_PARSER_LINE_END, _MARK = chr(0xFFFF), chr(0xFFFE)
_ESCAPE_SEQUENCES = {_MARK: f"{_MARK}0", _PARSER_LINE_END: f"{_MARK}1"}

# Quoting protects commas and line breaks only if the quote starts the field. The quantifiers are
# possessive so that fields of any length match without backtracking.
_QUOTED_START = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_START}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNCLOSED_QUOTE_LINE = rf'\A(?:(?:{_QUOTED_START}"|(?!"))[^,]*+,)*+{_QUOTED_START}\z'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_records(content: Column | str) -> Column:
    """Split CSV content into records, header first, dropping line endings and blank lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def first_record_fields(content: Column) -> Column:
    """Return the raw fields of the first record, or an empty array if there are no records."""
    record = F.nullif(F.regexp_extract(content, _RECORD, 0), F.lit(""))
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.coalesce(fields, F.array())


def ends_in_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, making it multiline."""
    return line.rlike(_UNCLOSED_QUOTE_LINE)


def parse_record(record: Column, fields: Iterable[str]) -> Column:
    """Parse a CSV record into a struct of string fields, with empty fields as null.

    The extra `CORRUPT_RECORD_COLUMN` field holds the raw record if its field count is wrong.
    """
    names = [*fields, CORRUPT_RECORD_COLUMN]
    schema = to_ddl(dict.fromkeys(names, "string"))
    escapes = [
        (F.lit(char), F.lit(escaped)) for char, escaped in _ESCAPE_SEQUENCES.items()
    ]
    unescapes = [(escaped, char) for char, escaped in reversed(escapes)]

    def unescape_fields(parsed: Column) -> Column:
        values = [
            _apply_replacements(parsed[name], unescapes).alias(name)
            for name in names[:-1]
        ]
        return F.struct(
            *values,
            F.when(parsed[CORRUPT_RECORD_COLUMN].isNotNull(), record).alias(
                CORRUPT_RECORD_COLUMN
            ),
        )

    # The parser fails on very wide records, so truncate them after the first excess comma.
    overflow_prefix = F.regexp_extract(
        record, rf"\A(?:{_FIELD},){{{len(names) - 1}}}", 0
    )
    parser_input = F.when(overflow_prefix != "", overflow_prefix).otherwise(record)
    escaped_struct = F.from_csv(
        _apply_replacements(parser_input, escapes), schema, _OPTIONS
    )
    fallback_struct = F.transform(F.array(escaped_struct), unescape_fields)[0]
    needs_fallback = record.contains(_PARSER_LINE_END) | (overflow_prefix != "")
    return F.when(needs_fallback, fallback_struct).otherwise(
        F.from_csv(record, schema, _OPTIONS)
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[Column, Column]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, old, new)
    return text
