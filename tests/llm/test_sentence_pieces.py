"""Test encoding and decoding against the sentencepiece library, using synthetic texts and malformed token IDs."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dealsift.llm import sentence_pieces
from dealsift.llm.queries import sentence_piece_digests
from dealsift.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_ids,
    encode_texts,
    get_tokenizer_path,
)
from dealsift.sources.tables import load_with_inferred_schema
from tests.comparing import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "the",
    "ing",
    "a",
    "aa",
    "=",
    "--",
    "\n",
    "\r",
    ");",
    "é",
    "ß",
    "専",
    "📶",
    "\U00031350",
    "7",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)
# IDs of control tokens, spaces, words, and the byte tokens for a space and a three-byte character.
ID_LISTS = st.lists(
    st.lists(
        st.sampled_from([0, 1, 2, 28705, 259, 264, 288, 35, 229, 153, 132]), max_size=8
    ),
    max_size=5,
)


def variant(tmp_path, extra_fields: bytes) -> str:
    path = tmp_path / "variant.model"
    path.write_bytes(
        Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes() + extra_fields
    )
    return str(path)


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts), check=False).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("unit", [" ", "=", "ab", "the"])
def test_merge_ties_resolve_to_leftmost_pair(codec, library, unit):
    texts = [unit * count for count in range(120)]
    assert codec.encode(pa.array(texts), check=False).to_pylist() == library.encode(
        texts
    )


@settings(deadline=None, max_examples=300)
@given(ID_LISTS)
def test_decode_matches_sentencepiece(codec, library, sequences):
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())), check=False)
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_whitespace_trimming_model_matches_sentencepiece(tmp_path):
    path = variant(tmp_path, b"\x1a\x02\x20\x01")
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    codec = PieceCodec(path)
    library = SentencePieceProcessor(model_file=path, add_bos=True, add_eos=True)
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == library.decode(
        library.encode(texts)
    )


def test_non_bpe_model_raises_library_mismatch(tmp_path):
    unigram_codec = PieceCodec(variant(tmp_path, b"\x12\x02\x18\x01"))
    with pytest.raises(sentence_pieces.LibraryMismatchError):
        unigram_codec.encode(pa.array(["", "internationalisation    of everything"]))


def test_edge_case_rows_round_trip(spark, codec, library):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
            "nullif(doc_id, 0) AS doc_id", "text"
        )
    )
    encoded_df = encode_texts(
        documents_df.union(documents_df), codec, keep=["doc_id", "size", "ids"]
    )
    expected = [
        (doc_id or None, "mine", library.encode(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    actual = encoded_df.select("*", decode_ids("ids", codec)).collect()
    assert_same_rows(actual, [(*row, library.decode(row[2])) for row in expected] * 2)
    assert encode_texts(documents_df.limit(0), codec).collect() == []


def test_decodes_null_and_out_of_range_ids(spark, codec):
    sequences_df = create_df(
        spark, "ids array<long>", [(None,), ([264, None],), ([-1, 1 << 40],)]
    )
    assert_same_rows(
        sequences_df.select(decode_ids("ids", codec)).collect(),
        [("",), ("a ⁇ ",), (" ⁇  ⁇ ",)],
    )


def test_digest_query_matches_sentencepiece(spark, library, data_dir):
    def compute_digests(doc_id, text):
        ids = library.encode(text)
        contents = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    rows = (
        load_with_inferred_schema(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        sentence_piece_digests(spark, data_dir).collect(),
        [compute_digests(*row) for row in rows],
    )
