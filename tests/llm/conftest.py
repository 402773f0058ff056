import pytest
from sentencepiece import SentencePieceProcessor

from dealsift.llm.sentence_pieces import DEFAULT_MODEL, PieceCodec, get_tokenizer_path


@pytest.fixture(scope="session")
def codec():
    return PieceCodec()


@pytest.fixture(scope="session")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL), add_bos=True, add_eos=True
    )
