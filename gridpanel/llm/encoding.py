"""Encode whole texts to exactly the token ids that their tokenizer produces, in a fraction of the time."""

from array import array

import pyarrow as pa
from tokenizers import Tokenizer

from gridpanel.llm.batches import unflatten_bytes, flatten_bytes
from gridpanel.llm.chunks import ChunkCache

# Latin, Greek and Cyrillic. No two letters of these scripts combine under Unicode normalization.
_ALPHABET_CODE_POINTS = range(0x530)


class Encoder:
    """Encodes a task's texts to token ids, serialized as bytes.

    A tokenizer spends most of its time on normalization and pre-tokenization. If it drops whitespace, a word of plain
    letters is a single pre-token, so a fast path normalizes it with a per-character translation table and passes it
    directly to the subword model. All other chunks go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        letters = (
            [chr(code) for code in _ALPHABET_CODE_POINTS if chr(code).isalpha()]
            if not self._pre_tokens(" \n")
            else []
        )
        pre_tokens_by_letter = {
            letter: self._pre_tokens(f"a{letter}a") for letter in letters
        }
        self._spelling = {
            ord(letter): pre_tokens[0][1:-1]
            for letter, pre_tokens in pre_tokens_by_letter.items()
            if len(pre_tokens) == 1
        }
        self._is_plain = frozenset(map(chr, self._spelling)).issuperset
        self._chunk_ids = ChunkCache(pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded_chunks, text_offsets = self._chunk_ids.map(self._encode, texts)
        data, byte_offsets = flatten_bytes(encoded_chunks)
        return unflatten_bytes(data, byte_offsets[text_offsets], pa.binary())

    def _encode(self, chunk: str) -> bytes:
        word = chunk.lstrip(" \n")
        if word and self._is_plain(word):
            return array(
                "I", [token.id for token in self._merge(word.translate(self._spelling))]
            ).tobytes()
        return array(
            "I", self._tokenizer.encode(chunk, add_special_tokens=False).ids
        ).tobytes()

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]
