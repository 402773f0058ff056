"""Parse CSV content in a string column. Each file has its own schema, so `from_csv` cannot be used.

Commas separate fields; LF, CRLF or CR ends a record; empty lines are skipped. A double quote opens quoting only at
the start of a field, embedded quotes are escaped by doubling, and text after the closing quote is appended. All regex
quantifiers are possessive, so matching takes linear time and constant stack space for fields of any length.
"""

from __future__ import annotations

from dealsift.functions.sql import literal

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>"{_INSIDE_QUOTES}"|(?!"))[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def strip_bom(content: str) -> str:
    """Remove one leading byte order mark, if present."""
    return rf"if(startswith({content}, '\uFEFF'), substr({content}, 2), {content})"


def first_record(content: str) -> str:
    """Extract the raw header record; empty if there is none."""
    pattern = rf"\A[\r\n]*+({_RECORD})"
    return f"regexp_extract({content}, {literal(pattern)}, 1)"


def has_records(content: str) -> str:
    """Check whether the file contains anything other than line endings; false for null."""
    return rf"(({content} RLIKE r'[^\r\n]') IS TRUE)"


def is_well_formed(content: str, max_fields: str) -> str:
    """Check that every quote is closed and no record has more than `max_fields` fields."""
    prefix = rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"
    suffix = r"}+(?:[\r\n]++|\z))*+\z"
    return f"({content} RLIKE concat({literal(prefix)}, string(greatest({max_fields} - 1, 0)), {literal(suffix)}))"


def records(content: str) -> str:
    """Split a well-formed file into raw records, including the header."""
    return f"regexp_extract_all({content}, {literal(_RECORD)}, 0)"


def fields(record: str) -> str:
    """Parse a raw record into an array of field values."""
    raw_fields = (
        f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    pattern = literal(rf'(?s)\A"({_INSIDE_QUOTES})"(.*)')
    quoted_text = f"regexp_extract(field, {pattern}, 1)"
    suffix = f"regexp_extract(field, {pattern}, 2)"
    unquoted = f"""concat(replace({quoted_text}, '""', '"'), {suffix})"""
    return f"""transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""


def format_record(values: str) -> str:
    """Format an array of values as a CSV record with minimal quoting. Nulls become empty fields."""
    quoted = """concat('"', replace(value, '"', '""'), '"')"""
    return rf"""array_join(transform({values}, value -> if(value RLIKE r'[",\r\n]', {quoted}, value)), ',', '')"""
