"""Strict JSON parsers for manifests, descriptors, sheet lists and sheet payloads.

``from_json`` alone is too permissive for a loader that must reject malformed files. It ignores
content after the first value, so each document is wrapped in an envelope that must parse to the
end. It also coerces any value to a string where one is expected, so strings are tagged before
parsing wherever ``"17"`` must be distinguished from ``17``, or ``"[1]"`` from ``[1]``.

All parsers return null for invalid JSON or a schema mismatch. Duplicate keys use the last value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
# A random key prevents injection: a document cannot close the envelope and forge the remainder.
_ENVELOPE_NONCE = secrets.token_hex(8)
_GRID_SCHEMA = "array<array<string>>"


def string_elements(document: str) -> Column:
    """Parse a JSON array, replacing non-string elements with null."""
    elements = _parse_json(_tag_strings(document), "array<string>")
    return F.expr(f"transform({elements}, element -> {_untag_string('element')})")


def get_string_field(document: str, field_name: str) -> Column:
    """Return a top-level field of a JSON object, or null if it is not a string."""
    return F.expr(
        _bind(
            "member",
            _get_tagged_field(_tag_strings(document), field_name),
            _untag_string("member"),
        )
    )


def get_string_field_from_array(
    document: str, array_name: str, field_name: str
) -> Column:
    """Extract ``field_name`` from each element of ``array_name``, using null for non-strings."""
    elements = _parse_json(
        _get_tagged_field(_tag_strings(document), array_name), "array<string>"
    )
    field_values = (
        f"transform({elements}, element -> {_get_tagged_field('element', field_name)})"
    )
    return F.expr(f"transform({field_values}, member -> {_untag_string('member')})")


def parse_scalar_grid(document: str, field_name: str) -> Column:
    """Parse a field holding a non-empty array of arrays of scalars, converting each to a string.

    Most documents need only one direct parse. If that fails, or a cell looks like a nested value,
    the document is parsed again with its strings tagged.
    """
    direct_grid = f"{_parse_json(document, f'struct<`{field_name}`: {_GRID_SCHEMA}>')}.`{field_name}`"
    tagged_grid = _parse_json(
        _get_tagged_field(_tag_strings(document), field_name), _GRID_SCHEMA
    )
    untag_row = (
        f"cells -> transform(cells, cell -> {_untag_string('cell', otherwise='cell')})"
    )
    return F.expr(
        f"coalesce({_null_if_nested(direct_grid)}, transform({_null_if_nested(tagged_grid)}, {untag_row}))"
    )


def _bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_json(text: str, data_type: str) -> str:
    """Build SQL for a strict parse. The envelope is parsed as a map to detect injected keys."""
    envelope = f"""concat('{{"sealed":{{"<{_ENVELOPE_NONCE}":[', {text}, '],">{_ENVELOPE_NONCE}":[]}}}}')"""
    schema = f"sealed map<string, array<{data_type}>>, corrupt string"
    content = "map_values(parsed.sealed)[0]"
    is_valid = f"""parsed.corrupt IS NULL
        AND map_keys(parsed.sealed) = array('<{_ENVELOPE_NONCE}', '>{_ENVELOPE_NONCE}') AND size({content}) = 1"""
    return _bind(
        "parsed",
        f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"if({is_valid}, {content}[0], NULL)",
    )


def _tag_strings(text: str) -> str:
    return f"""regexp_replace({text}, r'{_STRING_TOKEN_PATTERN}', '"{_STRING_TAG}$1')"""


def _untag_string(value: str, otherwise: str = "NULL") -> str:
    return f"if(startswith({value}, '{_STRING_TAG}'), substr({value}, 2), {otherwise})"


def _get_tagged_field(tagged_json: str, field_name: str) -> str:
    """Build SQL to extract a tagged object's field: a tagged string, or JSON text if non-string."""
    return f"{_parse_json(tagged_json, f'struct<`{_STRING_TAG}{field_name}`: string>')}.`{_STRING_TAG}{field_name}`"


def _null_if_nested(grid: str) -> str:
    is_scalar = "cell IS NULL OR NOT (startswith(cell, '[') OR startswith(cell, '{'))"
    is_flat = f"size(found) > 0 AND forall(flatten(found), cell -> {is_scalar})"
    return _bind("found", grid, f"if({is_flat}, found, NULL)")
