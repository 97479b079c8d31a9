"""Compute exact BPE token counts, skipping merges for pre-tokens that are already a single token."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridpanel.llm.batches import map_text_batches
from gridpanel.llm.chunks import ChunkCache, get_special_tokens


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to a single token, verified by encoding each one.

    Vocabulary membership is not enough: an earlier merge can consume a symbol that the string's own merges need.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(
        entry for entry in vocabulary if len(tokenizer.model.tokenize(entry)) == 1
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    No BOS or EOS tokens are added, and a special token in the text counts as one token. Null or empty text has
    0 bytes and 0 tokens, and long texts are not truncated. Duplicate rows and null ids are preserved, empty input
    gives empty output, and other columns are ignored.
    """
    # Both broadcast values are bounded by the vocabulary size.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), find_single_token_strings(tokenizer))
    )
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        map_text_batches(
            "text", lambda: TokenCounter(*tokenizer_broadcast.value), "long"
        ).alias("n_tokens"),
    )


class TokenCounter:
    """Per-task token counter for batches of text."""

    def __init__(self, tokenizer_json: str, single_token_strings: frozenset[str]):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._whole = single_token_strings
        self._merge = tokenizer.model.tokenize
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = re.compile(
            "|".join(map(re.escape, get_special_tokens(tokenizer))) or "(?!)"
        )
        self._chunk_counts = ChunkCache(pa.int64())

    def __call__(self, texts: pa.Array) -> pa.Array:
        counts, offsets = self._chunk_counts.map(self._count, texts)
        return pa.array(
            np.diff(np.cumulative_sum(counts.to_numpy(), include_initial=True)[offsets])
        )

    def _count(self, chunk: str) -> int:
        text_parts = self._special.split(chunk)
        count = len(text_parts) - 1
        for part in text_parts:
            for pre_token, _ in self._pre_tokenize(self._normalize(part)):
                count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count
