"""SQL expressions for whitespace and words, with consistent Unicode handling across the library."""

from __future__ import annotations

from dealsift.functions.sql import literal

# Spark's trim and \s are ASCII-only, but manual input and model replies contain Unicode whitespace such as NBSP.
_WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
SPACE = f"[{_WHITE_SPACE}]"
NON_SPACE = f"[^{_WHITE_SPACE}]"

# The description models use only the first 512 tokens of a text.
MAX_TOKENS = 512


def has_content(text: str) -> str:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return f"({text} RLIKE {literal(NON_SPACE)})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"regexp_extract({text}, {literal(f'(?s){NON_SPACE}(?:.*{NON_SPACE})?')}, 0)"


def normalize_whitespace(text: str) -> str:
    """Collapse whitespace to single spaces and trim the result."""
    pattern = f"{SPACE}(?:{SPACE}++|(?<! ))"
    return f"trim(regexp_replace({text}, {literal(pattern)}, ' '))"


def word_count(text: str) -> str:
    """Count whitespace-separated words."""
    return f"regexp_count({text}, {literal(f'{NON_SPACE}+')})"


def truncate_text(text: str, max_length: int) -> str:
    """Truncate text to `max_length` code points for display, appending '...' if it was shortened."""
    return f"if(length({text}) > {max_length}, concat(left({text}, {max_length}), '...'), {text})"
