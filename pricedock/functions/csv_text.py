"""Split decoded CSV text into lines, records and fields.

A field that starts with a double quote is quoted up to the next undoubled quote, and any text
after that quote is kept verbatim. Elsewhere, quotes and backslashes are literal characters.
``from_csv`` needs the field count up front and cannot report an unclosed quote. Files are rejected
on exactly those two checks, so the grammar is implemented with regexes instead. Possessive
quantifiers keep matching to linear time and constant stack space for any input length. Most lines
contain no quotes and skip these regexes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_COMPLETE_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_BLANK_LINE_PATTERN = r'\A(?:"")?+(?:,(?:"")?+)*+\z'

# Line terminators: LF, CR, VT, FF, FS, GS, RS, NEL, LS and PS.
_LINE_BREAK_CHARS = r"\n\r\x0B\x0C\x1C\x1D\x1E\x85\x{2028}\x{2029}"
_LINE_END_PATTERN = rf"(?:\r\n|[{_LINE_BREAK_CHARS}]|\z)"
_MULTILINE_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,{_LINE_BREAK_CHARS}]*+'
)


def is_unclosed(line: str) -> Column:
    """Return whether the line ends inside a quoted field."""
    return F.expr(
        f"""(contains({line}, '"') AND NOT {line} RLIKE r'{_COMPLETE_LINE_PATTERN}') IS TRUE"""
    )


def closes_quote(line: str) -> Column:
    """Return whether the line ends outside quotes, assuming it starts inside a quoted field."""
    return F.expr(
        f"""(contains({line}, '"') AND '"' || {line} RLIKE r'{_COMPLETE_LINE_PATTERN}') IS TRUE"""
    )


def has_content(line: str) -> Column:
    """Return whether any field is non-empty. Usually short-circuits on the first character."""
    starts_with_content = f"""left({line}, 1) NOT IN ('', ',', '"')"""
    return F.expr(
        f"({starts_with_content} OR NOT {line} RLIKE r'{_BLANK_LINE_PATTERN}') IS TRUE"
    )


def count_fields(line: str) -> Column:
    """Return the field count: 0 for a null or empty line, null for an unclosed quote."""
    return F.expr(f"""
        CASE WHEN coalesce({line}, '') = '' THEN 0
             WHEN NOT contains({line}, '"')
                 THEN octet_length({line}) - octet_length(replace({line}, ',')) + 1
             WHEN {line} RLIKE r'{_COMPLETE_LINE_PATTERN}' THEN regexp_count(',' || {line}, r',{_FIELD_PATTERN}')
        END""")


def split_fields(line: str) -> Column:
    """Return the unquoted fields: ``[]`` for a null or empty line, null for an unclosed quote."""
    return F.expr(f"""
        CASE WHEN coalesce({line}, '') = '' THEN array()
             WHEN NOT contains({line}, '"') THEN split({line}, ',')
             ELSE {_parse_fields_sql(line)}
        END""")


def first_field(line: str) -> Column:
    """Return the first field, unquoted, or null if the line is null or has an unclosed quote."""
    fast_path_sql = f"substring_index({line}, ',', 1)"
    return F.expr(
        f"""if(contains({line}, '"'), {_parse_fields_sql(line)}[0], {fast_path_sql})"""
    )


def decode_utf8(content: str) -> Column:
    """Decode bytes as strict UTF-8, returning null if invalid. A byte order mark is preserved."""
    return F.expr(f"try_validate_utf8(CAST({content} AS STRING))")


def split_lines(text: Column | str) -> Column:
    """Split text into lines without terminators. A trailing line break adds no empty line."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)([^{_LINE_BREAK_CHARS}]*+){_LINE_END_PATTERN}")
    )


def split_records(text: Column | str) -> Column:
    """Split text like :func:`split_lines`, but join the lines of a multiline quoted field."""
    record_pattern = rf"(?!\z)({_MULTILINE_FIELD_PATTERN}(?:,{_MULTILINE_FIELD_PATTERN})*+){_LINE_END_PATTERN}"
    records = F.regexp_extract_all(text, F.lit(record_pattern))
    return F.transform(
        records, lambda record: F.regexp_replace(record, f"[{_LINE_BREAK_CHARS}]", "")
    )


def _parse_fields_sql(line: str) -> str:
    quoted_prefix_pattern = rf'\A"({_QUOTED_CONTENT_PATTERN})"'
    unquoted_sql = f"""replace(regexp_extract(raw, r'{quoted_prefix_pattern}'), '""', '"')
        || regexp_replace(raw, r'{quoted_prefix_pattern}', '')"""
    return f"""if({line} RLIKE r'{_COMPLETE_LINE_PATTERN}',
        transform(regexp_extract_all(',' || {line}, r',({_FIELD_PATTERN})'),
                  raw -> if(startswith(raw, '"'), {unquoted_sql}, raw)),
        NULL)"""
