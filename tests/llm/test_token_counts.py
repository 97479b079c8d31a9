"""Test token counts against encoding each text in full."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gridpanel.llm.chunks import load_tokenizer
from gridpanel.llm.queries import COUNTING_TOKENIZER, document_token_counts
from gridpanel.llm.token_counts import TokenCounter, find_single_token_strings
from tests.llm.corpus import read_table_rows

FRAGMENTS = [
    *" \n\t\r.,!?'’<1aZé漢\xa0\x85\u2003\u0301\x1c\x01",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(tokenizer):
    return TokenCounter(tokenizer.to_str(), find_single_token_strings(tokenizer))


def test_document_token_counts_match_full_text_encoding(spark, odd_corpus, tokenizer):
    expected = Counter()
    for doc_id, text in read_table_rows(odd_corpus, "documents", "doc_id", "text"):
        num_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected[doc_id, len((text or "").encode()), num_tokens, num_tokens > 512] += 1
    assert Counter(document_token_counts(spark, odd_corpus).collect()) == expected


@settings(max_examples=1_000)
@given(TEXTS_STRATEGY)
def test_counts_match_tokenizer_for_whitespace_contractions_and_special_tokens(
    tokenizer, counter, texts
):
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_fast_path_excludes_vocabulary_entries_unreachable_by_bpe_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    single_token_strings = find_single_token_strings(tokenizer)
    assert single_token_strings == vocabulary.keys() - {"abc"}
    assert TokenCounter(tokenizer.to_str(), single_token_strings)(
        pa.array(["ab abc"])
    ).to_pylist() == [3]


def test_rejects_tokenizer_that_merges_across_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "across.json")
    )
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer("across.json", str(tmp_path))
