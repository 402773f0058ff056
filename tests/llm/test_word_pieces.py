"""Test token counts against naive greedy matching and the tokenizers library, using synthetic vocabularies and texts."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from dealsift.llm.queries import word_piece_counts
from dealsift.llm.texts import WORD_PATTERN
from dealsift.llm.word_pieces import WordPieceAutomaton, count_tokens
from dealsift.sources.tables import load_with_inferred_schema
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

PIECES = st.sets(st.text("abéè", min_size=1, max_size=5), max_size=25)


def count_greedy_pieces(word, initial_pieces, continuation_pieces):
    start = count = 0
    while start < len(word):
        ends = range(start + 1, min(start + 20, len(word)) + 1)
        match_ends = [
            end
            for end in ends
            if word[start:end] in (continuation_pieces if start else initial_pieces)
        ]
        if not match_ends:
            return 0
        start, count = match_ends[-1], count + 1
    return count


def compute_greedy_token_counts(text, *vocabulary):
    counts = [
        count_greedy_pieces(word, *vocabulary)
        for word in re.findall(WORD_PATTERN, text or "")
    ]
    return len(counts), sum(count or 1 for count in counts), counts.count(0)


@pytest.mark.parametrize("copies", [1, 20])
@settings(deadline=None, max_examples=150)
@given(
    PIECES,
    PIECES,
    st.lists(st.text("abéè", min_size=1, max_size=14), min_size=1, max_size=12),
)
def test_automaton_matches_greedy_reference_for_small_and_large_batches(
    copies, initial_pieces, continuation_pieces, words
):
    vocabulary = initial_pieces | {"a"}, continuation_pieces | {"a", "b"}
    counts = WordPieceAutomaton(*vocabulary).count(pa.array(words * copies))
    assert (
        counts.tolist()
        == [count_greedy_pieces(word, *vocabulary) for word in words] * copies
    )


def test_counts_from_vocab_file_match_tokenizers_library(spark, tmp_path):
    pieces = [
        "[UNK]",
        "un",
        "una",
        "##aff",
        "##ff",
        "##able",
        "##a",
        "a",
        "abcdx",
        "##b",
        "##c",
        "##cdy",
        "##dz",
        ",",
        "!",
        "#",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces) + "\n")
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: id_ for id_, piece in enumerate(pieces)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = ["unaffable,abcdz!", "abcd abcdx abcdy «un» ##a", "a+a"]
    automaton = WordPieceAutomaton.from_file(f"{tmp_path}/vocab.txt")
    counts_df = count_tokens(
        create_documents_df(spark, texts), automaton, split_punctuation=True
    )
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    vocabulary = {"a", "un", "same", "on", "専"}, {*"brokenu", "broken", "nd", "用"}
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
            "nullif(doc_id, 0) AS doc_id", "text"
        )
    )
    expected = [
        (doc_id or None, *compute_greedy_token_counts(text, *vocabulary))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        count_tokens(
            documents_df.union(documents_df), WordPieceAutomaton(*vocabulary)
        ).collect(),
        expected * 2,
    )
    assert (
        count_tokens(documents_df.limit(0), WordPieceAutomaton([], [])).collect() == []
    )


def test_word_piece_counts_query_matches_greedy_reference(spark, library, small_dir):
    pieces = [library.id_to_piece(id_) for id_ in range(259, len(library))]
    initial_pieces = {piece[1:] for piece in pieces if piece[0] == "▁"} | {
        piece for piece in pieces if len(piece) == 1
    }
    vocabulary = initial_pieces, {piece for piece in pieces if piece[0] != "▁"}
    expected = [
        (row.doc_id, *compute_greedy_token_counts(row.text, *vocabulary))
        for row in load_with_inferred_schema(spark, small_dir, "documents").collect()
    ]
    assert_same_rows(word_piece_counts(spark, small_dir).collect(), expected)
