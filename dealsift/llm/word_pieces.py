"""Count tokens in linear time using greedy longest-match (WordPiece) tokenisation.

The vocabulary is a trie over UTF-8 bytes with failure links, as in Song et al., "Fast WordPiece Tokenization" (2021).
When the next byte has no edge, the longest matches so far are final: each node stores the number of tokens to pop and
the node at which matching resumes. No byte is matched twice and tokens are never materialised.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from dealsift.llm.arrays import row_sums
from dealsift.llm.sentence_pieces import SPACE_MARK
from dealsift.llm.texts import distinct_strings, map_texts, split_words, utf8_bytes

COUNTS = "n_words long, n_tokens long, n_unknown long"
CONTINUATION_PREFIX = "##"
# Punctuation as defined by WordPiece tokenisers: Unicode punctuation plus all ASCII symbols.
_PUNCTUATION = r"[\p{P}!-/:-@\[-`{-~]"
_WORD_START, _CONTINUATION, _STUCK = 0, 1, 2
# This sentinel never occurs in UTF-8, so it matches no edge and flushes the remaining tokens at the end of a word.
_WORD_END = 0xFF
_MIN_VECTORISED_BATCH_SIZE = 16


class WordPieceAutomaton:
    """A trie of word-initial and continuation pieces. Its size is proportional to the vocabulary."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        children: list[dict[int, int]] = [{}, {}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_CONTINUATION, continuation_pieces),
        ):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self._edges = pd.Index(list(edges), np.int64)
        self._targets = np.array([*edges.values(), _STUCK])
        self._failure, self._popped = map(
            np.array, _build_failure_links(children, terminal_nodes)
        )

    @classmethod
    def from_file(cls, path: str) -> WordPieceAutomaton:
        """Load a WordPiece vocabulary (one piece per line, continuations prefixed) or a SentencePiece `.model`.

        In a SentencePiece model, pieces with a leading space are word-initial and single characters can match anywhere.
        """
        if not path.endswith(".model"):
            pieces = Path(path).read_text(encoding="utf-8").split("\n")
            continuation_pieces = [
                piece for piece in pieces if piece.startswith(CONTINUATION_PREFIX)
            ]
            return cls(
                pieces,
                [
                    piece.removeprefix(CONTINUATION_PREFIX)
                    for piece in continuation_pieces
                ],
            )
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
        pieces = [
            model.id_to_piece(id_)
            for id_ in range(len(model))
            if not any(check(id_) for check in special_token_checks)
        ]
        initial_pieces = [
            piece.removeprefix(SPACE_MARK)
            for piece in pieces
            if piece[0] == SPACE_MARK or len(piece) == 1
        ]
        return cls(
            initial_pieces, [piece for piece in pieces if piece[0] != SPACE_MARK]
        )

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if it cannot be tokenised with the vocabulary."""
        data, bounds = utf8_bytes(words)
        data = np.insert(data, bounds[1:], _WORD_END)
        counts = np.zeros(len(words), np.int64)
        rows = np.arange(len(words))
        positions = bounds[:-1] + rows
        nodes = np.full(len(words), _WORD_START)
        running_counts = np.zeros_like(rows)
        while len(rows) >= _MIN_VECTORISED_BATCH_SIZE:
            edges = self._edges.get_indexer(nodes << 8 | data[positions])
            failed = edges < 0
            running_counts += failed * self._popped[nodes]
            nodes = np.where(failed, self._failure[nodes], self._targets[edges])
            positions += ~failed
            is_complete = (nodes == _CONTINUATION) & (data[positions] == _WORD_END)
            counts[rows[is_complete]] = running_counts[is_complete]
            active = np.flatnonzero(~is_complete & (nodes != _STUCK))
            rows = rows[active]
            positions = positions[active]
            nodes = nodes[active]
            running_counts = running_counts[active]
        for row, position, node, running_count in zip(
            rows, positions, nodes, running_counts
        ):
            counts[row] = self._finish(
                data[position : bounds[row + 1] + row + 1].tobytes(),
                int(node),
                running_count,
            )
        return counts

    def _finish(self, remaining_bytes: bytes, node: int, running_count: int) -> int:
        """Finish matching one word in a scalar loop, so a very long word does not cost a vectorised step per byte."""
        for byte in remaining_bytes:
            while (edge := node << 8 | byte) not in self._edges:
                if node <= _STUCK:
                    return (
                        running_count
                        if (node, byte) == (_CONTINUATION, _WORD_END)
                        else 0
                    )
                node, running_count = (
                    int(self._failure[node]),
                    running_count + self._popped[node],
                )
            node = int(self._targets[self._edges.get_loc(edge)])
        return 0


def _build_failure_links(
    children: Sequence[dict[int, int]], terminal_nodes: set[int]
) -> tuple[list[int], list[int]]:
    """Compute each node's failure link and the number of tokens popped when following it."""
    failure_links = [_STUCK] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_WORD_START, _CONTINUATION])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _CONTINUATION, 1
                continue
            fallback = failure_links[parent]
            count = pop_counts[parent]
            while fallback != _STUCK and byte not in children[fallback]:
                fallback, count = failure_links[fallback], count + pop_counts[fallback]
            failure_links[node], pop_counts[node] = (
                children[fallback].get(byte, _STUCK),
                count,
            )
    return failure_links, pop_counts


def count_tokens(
    documents_df: DataFrame,
    automaton: WordPieceAutomaton,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    split_punctuation: bool = False,
) -> DataFrame:
    """Return the unchanged `keep` columns and the full-text `COUNTS` for every input row, including duplicates.

    There is no limit on word length. A word that cannot be tokenised counts as one unknown token. With
    `split_punctuation`, each punctuation mark is a separate word. All three counts are zero for null and empty texts.
    Empty input returns an empty result.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        if split_punctuation:
            texts = pc.replace_substring_regex(texts, _PUNCTUATION, r" \0 ")
        words, bounds = split_words(texts)
        distinct_words, inverse_indices = distinct_strings(words)
        piece_counts = automaton.count(distinct_words)[inverse_indices]
        return [
            np.diff(bounds),
            row_sums(np.maximum(piece_counts, 1), bounds),
            row_sums(piece_counts == 0, bounds),
        ]

    return map_texts(documents_df, text, keep, count_batch, COUNTS)
