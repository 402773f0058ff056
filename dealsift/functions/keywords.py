"""Whole-word keyword matching.

Keywords match literally and case-insensitively, with no letter, number or underscore directly before or after them.
Matching runs on Arrow batches because Arrow's automaton-based regex engine reads each byte once. The backtracking
engine used by `rlike` is several times slower on the same keyword lists.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from dealsift.functions.arrow import make_arrow_udf
from dealsift.taxonomy import TECHNOLOGY_KEYWORDS

# Default size limit. Rules are maintained manually and sent to every task, so a larger table is probably a mistake.
MAX_RULES = 100_000

_KEYWORDS_PER_PATTERN = 200
_BOUNDARY = r"[^\p{L}\p{N}_]"


class Rule(NamedTuple):
    """A keyword-to-category mapping. `kind` is 'tech', 'topic', 'news' or 'exclude'."""

    kind: str
    category: str
    keyword: str


@dataclass(frozen=True)
class KeywordRules:
    """Keyword rules in priority order, with methods that apply them to text columns."""

    rules: tuple[Rule, ...]

    @classmethod
    def from_table(
        cls, rules_df: DataFrame, max_rules: int = MAX_RULES
    ) -> KeywordRules:
        """Load rules from a table of rule_id, kind, category and keyword. A lower rule_id takes priority."""
        rows = rules_df.selectExpr("bigint(rule_id)", *Rule._fields).take(max_rules + 1)
        if len(rows) > max_rules:
            raise ValueError(
                f"The rule table has more than {max_rules} rows; raise max_rules if that is intended"
            )
        return cls(tuple(Rule(*row[1:]) for row in sorted(rows)))

    @classmethod
    def technology_defaults(cls) -> KeywordRules:
        """Return the rules for the built-in technology tags."""
        return cls(
            tuple(
                Rule("tech", tag, word)
                for tag, words in TECHNOLOGY_KEYWORDS.items()
                for word in words
            )
        )

    def categories(self, kind: str, text: Column | str) -> Column:
        """Return all matching categories of the given kind, sorted by code point; empty for null text."""
        groups = _group_by_category(sorted(self._of_kind(kind)))

        def match_categories(texts: pa.Array) -> pa.Array:
            mask = (
                np.array([_match_keywords(texts, words) for _, words in groups], bool)
                .reshape(len(groups), len(texts))
                .T
            )
            category_names = pa.array([category for category, _ in groups], pa.string())
            offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
            return pa.ListArray.from_arrays(
                offsets, category_names.take(mask.nonzero()[1])
            )

        return make_arrow_udf(match_categories, "array<string>")(text)

    def first_categories(self, kinds: Sequence[str], text: Column | str) -> Column:
        """Return a struct with the category of the first matching rule for each kind.

        Kinds are evaluated in order and short-circuit: if one has no match, its field and all later fields are null.
        """
        groups_by_kind = {
            kind: _group_by_category(self._of_kind(kind)) for kind in kinds
        }

        def match_first_categories(texts: pa.Array) -> pa.Array:
            fields, candidates = [], np.arange(len(texts))
            for groups in groups_by_kind.values():
                group_indices = np.full(len(texts), -1)
                for index, (_, words) in enumerate(groups):
                    mask = _match_keywords(texts.take(candidates), words)
                    group_indices[candidates[mask]], candidates = (
                        index,
                        candidates[~mask],
                    )
                category_names = pa.array(
                    [category for category, _ in groups], pa.string()
                )
                fields.append(
                    category_names.take(pa.array(group_indices, mask=group_indices < 0))
                )
                candidates = np.flatnonzero(group_indices >= 0)
            return pa.StructArray.from_arrays(fields, list(groups_by_kind))

        schema = f"struct<{', '.join(f'`{kind}`: string' for kind in kinds)}>"
        return make_arrow_udf(match_first_categories, schema)(text)

    def kinds_per_passage(self, kinds: Sequence[str], passages: Column | str) -> Column:
        """Map an array of passages to an array of structs with one flag per kind, true if any of its rules match."""
        words = {kind: [rule.keyword for rule in self._of_kind(kind)] for kind in kinds}

        def match_kinds(passage_lists: pa.Array) -> pa.Array:
            texts = passage_lists.flatten()
            flags = pa.StructArray.from_arrays(
                [_match_keywords(texts, group) for group in words.values()], list(words)
            )
            lengths = passage_lists.value_lengths().fill_null(0).to_numpy()
            return pa.ListArray.from_arrays(
                np.concatenate([[0], lengths.cumsum()]), flags
            )

        schema = f"array<struct<{', '.join(f'`{kind}`: boolean' for kind in kinds)}>>"
        return make_arrow_udf(match_kinds, schema)(passages)

    def _of_kind(self, kind: str) -> list[Rule]:
        return [rule for rule in self.rules if rule.kind == kind]


def _group_by_category(rules: Iterable[Rule]) -> list[tuple[str, list[str]]]:
    """Group consecutive rules by category so they can share a pattern without changing priority order."""
    return [
        (name, [rule.keyword for rule in group])
        for name, group in groupby(rules, lambda rule: rule.category)
    ]


def _match_keywords(texts: pa.Array, keywords: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the texts that contain any keyword as a whole word."""
    mask = np.zeros(len(texts), bool)
    for start in range(0, len(keywords), _KEYWORDS_PER_PATTERN):
        alternation = "|".join(
            map(re.escape, keywords[start : start + _KEYWORDS_PER_PATTERN])
        )
        matches = pc.match_substring_regex(
            texts, f"(?:^|{_BOUNDARY})(?i:{alternation})(?:$|{_BOUNDARY})"
        )
        mask |= matches.fill_null(False).to_numpy(zero_copy_only=False)
    return mask
