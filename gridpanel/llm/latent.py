"""Build a latent semantic index of benchmark items from a randomised SVD of a corpus's TF-IDF passage matrix.

The vocabulary is limited to the benchmark's words, since no other word can indicate that a text repeats an item. The
passage matrix is never materialized: on each pass, tasks multiply a thin matrix by it and then by its transpose.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridpanel.llm.batches import ragged_range
from gridpanel.llm.contexts import (
    add_contexts,
    estimate_context_shares,
    registers_shape,
)
from gridpanel.llm.sums import sum_over_texts
from gridpanel.llm.words import TokenizedTexts

# Passages start this many words apart and are twice as long.
STRIDE = 16
# In a larger vocabulary, words share columns. This bounds the size of every matrix that is broadcast or summed.
MAX_TERMS = 1 << 16

_OVERSAMPLING = 8
_GATHER_BATCH_ROWS = 1_024
_COMPARISON_BATCH_PAIRS = 1 << 18


class PassageMatrix:
    """A sparse term-count matrix for a batch of texts, with one row per overlapping passage.

    A passage is two consecutive blocks of ``STRIDE`` words. A single-block text is padded with an empty block.
    """

    def __init__(self, words: TokenizedTexts, vocabulary: pd.Index):
        self.terms = min(len(vocabulary), MAX_TERMS)
        self.word_numbers = vocabulary.get_indexer(words.hashes)
        block_counts = np.where(
            words.counts, np.maximum(-(-words.counts // STRIDE), 2), 0
        )
        block_offsets = np.cumsum(block_counts) - block_counts
        passage_counts = np.maximum(block_counts - 1, 0)
        self.text = np.repeat(np.arange(len(block_counts)), passage_counts)
        self.first_word = STRIDE * ragged_range(passage_counts)
        self._blocks, self._left = (
            block_counts.sum(),
            block_offsets[self.text] + self.first_word // STRIDE,
        )
        known_indices = np.flatnonzero(self.word_numbers >= 0)
        self._block = (
            known_indices
            + (STRIDE * block_offsets - words.bounds[:-1])[words.text_of[known_indices]]
        ) // STRIDE
        self._term = (self.word_numbers[known_indices] % MAX_TERMS).astype(np.uint16)

    def __len__(self) -> int:
        return len(self.text)

    def holding(
        self, text_indices: np.ndarray, word_positions: np.ndarray
    ) -> np.ndarray:
        """Return the index of the last passage containing each word, given its text index and position in that text."""
        starts = np.searchsorted(self.text, text_indices)
        ends = np.searchsorted(self.text, text_indices, "right")
        return np.minimum(starts + word_positions // STRIDE, ends - 1)

    def frequencies(self) -> np.ndarray:
        """Count the passages that contain each term."""
        is_passage_start = np.zeros(self._blocks + 1, bool)
        is_passage_start[self._left] = True
        keys = [
            (left * MAX_TERMS + self._term)[is_passage_start[left]]
            for left in (self._block, self._block - 1)
        ]
        keys = np.sort(np.concatenate(keys))
        return np.bincount(
            keys[np.diff(keys, prepend=-1) > 0] % MAX_TERMS, minlength=self.terms
        )

    def times(self, term_values: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix with one row per term."""
        block_sums = _segment_sum(
            term_values, self._term, np.bincount(self._block, minlength=self._blocks)
        )
        return (block_sums[:-1] + block_sums[1:])[self._left]

    def transposed_times(self, passage_values: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by a dense matrix with one row per passage."""
        block_values = np.zeros(
            (self._blocks + 1, passage_values.shape[1]), passage_values.dtype
        )
        block_values[self._left + 1] = passage_values
        blocks_by_term = self._block[np.argsort(self._term, kind="stable")]
        return _segment_sum(
            block_values[1:] + block_values[:-1],
            blocks_by_term,
            np.bincount(self._term, minlength=self.terms),
        )


@dataclass(frozen=True)
class LatentIndex:
    """Latent vectors for the benchmark items' passages, and the projection that maps other passages into that space.

    ``idf`` is computed over distinct word contexts, so duplicates of a text do not lower the weight of its words.
    """

    vocabulary: pd.Index
    idf: np.ndarray
    singular_values: np.ndarray
    projection: np.ndarray
    items: PassageMatrix
    item_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        item_words: TokenizedTexts,
        rank: int,
        passes: int = 1,
        seed: int = 0,
    ) -> "LatentIndex":
        """Count terms in all passages of ``docs_df``, and compute a joint SVD of the corpus and item passages.

        Item passages are weighted equally, with a total weight equal to that of the corpus, so they stay
        distinguishable regardless of their length or the corpus size. The right singular vectors come from a
        single-pass Nystrom sketch (Tropp et al., 2017). Each additional pass is a power iteration (Halko et al., 2011).
        """
        vocabulary = pd.Index(np.unique(item_words.hashes))
        texts_df = docs_df.select("text")
        items = PassageMatrix(item_words, vocabulary)
        shape = registers_shape(items.terms)
        num_counts = items.terms + 1
        num_registers = int(np.prod(shape))

        def accumulate_stats(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            words = TokenizedTexts(batch["text"])
            passages = PassageMatrix(words, vocabulary)
            acc[:num_counts] += np.append(passages.frequencies(), len(passages))
            term_ids = np.where(
                passages.word_numbers < 0,
                items.terms,
                passages.word_numbers % MAX_TERMS,
            )
            add_contexts(acc[num_counts:].reshape(shape), words, term_ids)

        counts, registers = np.split(
            sum_over_texts(
                texts_df, accumulate_stats, (num_counts + num_registers,), num_registers
            ),
            [num_counts],
        )
        # Probability that a passage contains each term, using its share of distinct contexts as its frequency.
        term_probabilities = -np.expm1(
            -2 * STRIDE * estimate_context_shares(registers.reshape(shape))
        )
        context_idf = np.log1p(1 / term_probabilities)
        idf = np.log1p((counts[-1] + len(items)) / (counts[:-1] + items.frequencies()))[
            :, None
        ]
        energies = items.times(idf**2)
        item_weights = energies.mean() / energies / len(items)

        sketch = np.random.default_rng(seed).standard_normal(
            (items.terms, min(rank + _OVERSAMPLING, items.terms))
        )
        for _ in range(passes):
            test_matrix = np.linalg.qr(sketch).Q
            corpus_product = _multiply_by_gram_matrix(
                texts_df, vocabulary, idf * test_matrix
            ) / max(counts[-1], 1)
            sketch = idf * (
                corpus_product
                + items.transposed_times(item_weights * items.times(idf * test_matrix))
            )
        eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
        above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
        factor = sketch @ (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        )
        basis, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
        projection = (context_idf[:, None] * basis[:, :rank]).astype(np.float32)
        return cls(
            vocabulary,
            context_idf,
            singular_values[:rank],
            projection,
            items,
            items.times(projection),
        )

    def cosines(self, passages: PassageMatrix) -> Iterator[np.ndarray]:
        """Yield each item passage's cosine similarities to all of ``passages`` in the latent space."""
        vectors = passages.times(self.projection)
        vectors /= _lengths(vectors)
        batch_size = max(128, _COMPARISON_BATCH_PAIRS // max(len(passages), 1))
        for start in range(0, len(self.items), batch_size):
            item_batch = self.item_vectors[start : start + batch_size]
            yield from (item_batch / _lengths(item_batch)) @ vectors.T


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]


def _multiply_by_gram_matrix(
    texts_df: DataFrame, vocabulary: pd.Index, thin_matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ (A @ thin_matrix)``, where ``A`` is the corpus's passage matrix."""
    broadcast_matrix = texts_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(thin_matrix, np.float32)
    )

    def accumulate_product(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = PassageMatrix(TokenizedTexts(batch["text"]), vocabulary)
        acc += passages.transposed_times(passages.times(broadcast_matrix.value))

    return sum_over_texts(texts_df, accumulate_product, thin_matrix.shape)


def _segment_sum(
    values: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``values[indices]`` over consecutive segments, processing equal-length segments in cache-sized batches."""
    sums = np.zeros((len(lengths), values.shape[1]), values.dtype)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        segments = np.flatnonzero(lengths == length)
        batch_size = max(1, _GATHER_BATCH_ROWS // length)
        for batch_start in range(0, len(segments), batch_size):
            batch = segments[batch_start : batch_start + batch_size]
            for offset in range(0, length, _GATHER_BATCH_ROWS):
                positions = (
                    np.arange(offset, min(offset + _GATHER_BATCH_ROWS, length))[:, None]
                    + starts[batch]
                )
                sums[batch] += values.take(indices[positions], axis=0).sum(axis=0)
    return sums
