"""Estimate word frequencies from distinct context counts, which duplicate texts do not inflate.

Left and right contexts are counted separately and the smaller count is used, so the first and last words of a
passage repeated in many different texts stay as rare as its other words. The counts are estimated with HyperLogLog
(Flajolet et al., 2007), whose registers are merged by element-wise maximum.
"""

import numpy as np

from gridpanel.llm.words import TokenizedTexts, mix64

_CONTEXT_WORDS = 2
_NUM_REGISTERS = 64


def registers_shape(num_terms: int) -> tuple[int, int, int]:
    """Return the (side, term, register) array shape, with one extra term shared by all out-of-vocabulary words."""
    return 2, num_terms + 1, _NUM_REGISTERS


def add_contexts(
    registers: np.ndarray, words: TokenizedTexts, term_ids: np.ndarray
) -> None:
    """Update the registers in place with each word's left and right context. ``term_ids`` has one id per word."""
    positions = np.arange(len(term_ids)) + _CONTEXT_WORDS * (words.text_of + 1)
    # Pad between texts so that a context never crosses a text boundary.
    padded_hashes = np.zeros(
        len(term_ids) + _CONTEXT_WORDS * (len(words.counts) + 1), np.uint64
    )
    padded_hashes[positions] = words.hashes
    ngram_hashes = padded_hashes
    for offset in range(1, _CONTEXT_WORDS + 1):
        ngram_hashes = ngram_hashes[:-1] * 0x9E3779B97F4A7C15 + padded_hashes[offset:]
    ngram_hashes = mix64(ngram_hashes)
    register_indices = (ngram_hashes % _NUM_REGISTERS).astype(np.intp)
    ranks = 54.0 - np.frexp(ngram_hashes >> 11)[1]
    for side_registers, starts in zip(
        registers, (positions - _CONTEXT_WORDS, positions)
    ):
        np.maximum.at(
            side_registers.reshape(-1),
            term_ids * _NUM_REGISTERS + register_indices[starts],
            ranks[starts],
        )


def estimate_context_shares(registers: np.ndarray) -> np.ndarray:
    """Estimate each term's share of all distinct contexts, with add-one smoothing so that no share is zero."""
    raw_estimates = (
        0.709 * _NUM_REGISTERS**2 / np.exp2(-registers.astype(float)).sum(axis=2)
    )
    num_empty = (registers == 0).sum(axis=2)
    linear_counts = _NUM_REGISTERS * np.log(_NUM_REGISTERS / np.maximum(num_empty, 1))
    counts = (
        np.where(
            (raw_estimates <= 2.5 * _NUM_REGISTERS) & (num_empty > 0),
            linear_counts,
            raw_estimates,
        ).min(axis=0)
        + 1
    )
    return counts[:-1] / counts.sum()
