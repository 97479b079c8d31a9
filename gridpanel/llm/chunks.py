"""Split texts at pre-tokenization boundaries, so that a task encodes each distinct word only once."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridpanel.llm.batches import unflatten_bytes, flatten_bytes

# Per-task cache limits: the number of entries, and the length of the longest chunk worth caching.
MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_LENGTH = 40

# UTF-8 lead bytes of the Unicode ranges that include whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode()
_WORD_START_BYTES = _ALPHANUMERIC_BYTES + bytes(
    set(range(0xC2, 0xF5)) - set(_SPACE_LEAD_BYTES)
)
_PROBE_TEXT = (
    "It's a test, isn't it?  Two\n\nlines: 3.14... café École \u00a0 x\t y \n z.\nEnd "
)


def load_tokenizer(filename: str, folder: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file from ``folder`` (default: TOKENIZER_DIR), with truncation and padding disabled.

    Raises ValueError if chunking changes the encoding of a sample text, e.g. if the tokenizer merges across words.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(folder or os.environ["TOKENIZER_DIR"], filename))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = "\n\n".join([_PROBE_TEXT, *get_special_tokens(tokenizer), _PROBE_TEXT])
    texts = [probe, *_split_into_chunks(pa.array([probe]))[0].to_pylist()]
    expected_ids, *encoded_chunks = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if expected_ids != [
        token_id for token_ids in encoded_chunks for token_id in token_ids
    ]:
        raise ValueError(
            f"{filename} does not encode words independently of their neighbours."
        )
    return tokenizer


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, longest first. Each encodes to a single token in any context."""
    return sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )


class ChunkCache:
    """A per-task cache of a function's results for recently seen chunks. ``kind`` is the results' Arrow type."""

    def __init__(self, kind: pa.DataType):
        self._kind, self._known = kind, {}

    def map(
        self, func: Callable[[str], object], texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the result of ``func`` for every chunk in order, and the offsets that delimit each text's chunks."""
        chunks, offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache = self._known
        results = []
        if len(cache) > MAX_CACHED_CHUNKS:
            cache.clear()
        for chunk in dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist():
            if (result := cache.get(chunk)) is None:
                result = func(chunk)
                if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
                    cache[chunk] = result
            results.append(result)
        return pa.array(results, self._kind).take(dict_encoded.indices), offsets


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before the space or line feed that precedes a word, and before the punctuation that follows one."""
    data, text_offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()

    def match_bytes(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = match_bytes(b" \n")[:-1] & match_bytes(_WORD_START_BYTES)[1:]
    # A word after the last byte of a text belongs to the next text, so it must not cause a split.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (
        match_bytes(_ALPHANUMERIC_BYTES)[:-1] & match_bytes(b".,;:!?")[1:]
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, chunk_offsets, pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )
