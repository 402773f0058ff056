"""Parse the relevance verdict and related fields from a free-text LLM reply.

The prompt asks for the lines `Relevance:`, `Topic Category:`, `News Category:` and `Reason:`. Keys are
case-sensitive and may appear anywhere. Fields that cannot be parsed fall back to a default instead of failing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from dealsift.functions.sql import literal
from dealsift.functions.text import NON_SPACE, SPACE
from dealsift.taxonomy import PHRASE_TO_TOPIC

NOT_APPLICABLE = "N/A"
NO_REASON = "No reason provided"

_VERDICT = f"Relevance:{SPACE}*+([YN])"


def has_verdict(reply: str) -> str:
    """Check whether the reply contains Y or N in the expected format. Quoted or marked-up letters do not match."""
    return f"(({reply} RLIKE {literal(_VERDICT)}) IS TRUE)"


def is_relevant(reply: str) -> str:
    """Check whether the first verdict is Y; false if there is none."""
    return f"(regexp_extract({reply}, {literal(_VERDICT)}, 1) <=> 'Y')"


def reason(reply: str) -> str:
    """Extract the model's explanation."""
    return _extract_value(reply, "Reason:", NO_REASON)


def news_category(reply: str) -> str:
    """Extract the news category as written by the model."""
    return _extract_value(reply, "News Category:", NOT_APPLICABLE)


def extract_topic_text(reply: str) -> str:
    """Extract the topic text and lowercase it for `match_core_topic`.

    Only characters that lowercase to an ASCII letter are converted, since no others can affect the match. This
    avoids the seconds that Spark's `lower` spends loading its Unicode tables on each executor.
    """
    upper = literal(ascii_uppercase + "\N{KELVIN SIGN}")
    lower = literal(ascii_lowercase + "k")
    return (
        f"translate({_extract_value(reply, 'Topic Category:', '')}, {upper}, {lower})"
    )


def match_core_topic(topic_text: str) -> str:
    """Map lowercased topic text to a core topic, or N/A if none matches."""
    when_clauses = " ".join(
        f"WHEN contains({topic_text}, {literal(phrase)}) THEN {literal(topic)}"
        for phrase, topic in PHRASE_TO_TOPIC.items()
    )
    return f"CASE {when_clauses} ELSE {literal(NOT_APPLICABLE)} END"


def _extract_value(reply: str, key: str, default: str) -> str:
    """Extract and trim the rest of the line after the first `key`. If that is blank, use the next non-blank line."""
    pattern = rf"{key}{SPACE}*+([^\n]*{NON_SPACE})?"
    return f"if(contains({reply}, {literal(key)}), regexp_extract({reply}, {literal(pattern)}, 1), {literal(default)})"
