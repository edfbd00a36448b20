import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from crosswind.llm import queries
from crosswind.llm.tokens import Encoder, vocabulary_path

TEXT_FRAGMENTS = [
    *"aZé'sß1.,!?#%  \n\n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u0301Σ日😀"
]
TEXT_FRAGMENTS += ["<|endoftext|>", "'ll"]


@pytest.fixture(
    scope="module", params=[queries.PACKING_VOCABULARY, queries.RECORD_VOCABULARY]
)
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str(), remembered_words=50)


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert list(ids[start:end]) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    assert tokenizer_and_encoder[1]._by_words
    assert_same_ids(*tokenizer_and_encoder, texts)


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    assert_same_ids(tokenizer, Encoder(tokenizer.to_str()), ["a a a", None])
