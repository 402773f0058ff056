"""SQL expressions for missing values, blanks and checkboxes in manually entered spreadsheet cells."""

from __future__ import annotations

from collections.abc import Mapping

from dealsift.functions.sql import is_in, literal
from dealsift.functions.text import has_content, strip

# Missing-value markers used by spreadsheets and CSV exports. Only exact matches count.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Representations of 1 and true in spreadsheet exports.
TICK_MARKS = ("1", "1.0", "TRUE")


def is_missing(cell: str) -> str:
    """Check whether the cell is null or a missing-value marker."""
    return f"({cell} IS NULL OR {is_in(cell, MISSING_MARKERS)})"


def missing_as_null(cell: str) -> str:
    """Replace missing-value markers with null."""
    return f"if({is_in(cell, MISSING_MARKERS)}, NULL, {cell})"


def is_not_blank(cell: str) -> str:
    """Check that the cell is neither missing nor whitespace-only."""
    return f"((NOT {is_in(cell, MISSING_MARKERS)} AND {has_content(cell)}) IS TRUE)"


def normalize_cell(cell: str) -> str:
    """Trim and lowercase the cell so that variants of a name compare equal; null if blank."""
    return f"if({is_not_blank(cell)}, lower({strip(cell)}), NULL)"


def is_ticked(cell: str) -> str:
    """Check whether a checkbox cell is ticked; false for null."""
    return f"({is_in(f'string({cell})', TICK_MARKS)} IS TRUE)"


def join_ticked_headers(flags: Mapping[str, str]) -> str:
    """Given {header: 0/1 expression}, return the headers set to 1 as a comma-separated string; empty if none are."""
    header_exprs = ", ".join(
        f"if({flag} = 1, {literal(header)}, NULL)" for header, flag in flags.items()
    )
    return f"concat_ws(', ', {header_exprs})"
