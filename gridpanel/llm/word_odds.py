"""Estimate the log-odds that a word comes from a toxic text, using hierarchical Dirichlet priors.

A word's prior is the toxic rate of the other words with the same stem, which backs off to a shorter stem and finally
to the overall rate. Rare inflections therefore borrow strength from related words. Each prior is a mixture of two
Dirichlet distributions (Sjolander et al., 1996): most words are shrunk towards their parent's rate, so noisy counts
have little effect, while a few exceptions are estimated mainly from their own counts.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike

from gridpanel.llm.words import TokenizedTexts

# Words and stems are hashed into this many buckets, which fixes the model size at 32 MB.
NUM_HASH_BUCKETS = 1 << 22
STEM_BYTES = (4, 5)
# Pseudo-count (in texts) of the parent-rate prior, and the fraction of words that use the Jeffreys prior instead.
PRIOR_STRENGTH = 128.0
EXCEPTION_RATE = 0.003
# Subtracted from every word's log-odds so ordinary text has negative drift, even in a language that is often toxic.
WORD_PENALTY = 1.0
# Scores are quantized to integer multiples of this value, in nats, so sums are exact.
SCORE_UNIT = 0.001


class HashedTerms:
    """Hash buckets for each distinct word in a batch: one row per stem length, then one for the whole word."""

    def __init__(self, words: TokenizedTexts):
        self._text_of = words.text_of
        self.codes, hashes = pd.factorize(words.hashes)
        representative_idx = np.empty(len(hashes), np.int64)
        representative_idx[self.codes] = np.arange(len(self.codes))
        stem_hashes = [
            words.stem_hashes(representative_idx, stem_bytes)
            for stem_bytes in STEM_BYTES
        ]
        self.cells = (np.stack([*stem_hashes, hashes]) % NUM_HASH_BUCKETS).astype(
            np.int64
        )

    def once_per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate (text, word) pairs, returning each word's pair index and each pair's text index and buckets."""
        vocab_size = max(self.cells.shape[1], 1)
        pair_idx, pairs = pd.factorize(self._text_of * vocab_size + self.codes)
        return pair_idx, pairs // vocab_size, self.cells[:, pairs % vocab_size]


def add_counts(
    counts: np.ndarray, words: TokenizedTexts, labels: np.ndarray, weights: np.ndarray
) -> None:
    """Add each text's weight to the buckets of its distinct words, updating its label's row of ``counts`` in place."""
    _, text_idx, buckets = HashedTerms(words).once_per_text()
    for level_buckets in buckets:
        np.add.at(
            counts.reshape(-1),
            labels[text_idx] * NUM_HASH_BUCKETS + level_buckets,
            weights[text_idx],
        )


@dataclass(frozen=True)
class WordOdds:
    """Word scorer based on clean and toxic document ``counts`` per hash bucket and the overall toxic rate."""

    counts: np.ndarray
    base_rate: float

    def scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's score in multiples of ``SCORE_UNIT``."""
        terms = HashedTerms(words)
        return self._log_odds(self.counts[:, terms.cells])[terms.codes]

    def unseen_scores(self, words: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
        """Return leave-one-out word scores, excluding each training text and its duplicates from the counts."""
        pair_idx, text_idx, buckets = HashedTerms(words).once_per_text()
        counts = self.counts[:, buckets]
        for level, level_buckets in enumerate(buckets):
            group_idx = pd.factorize(text_idx * NUM_HASH_BUCKETS + level_buckets)[0]
            counts[labels[text_idx], level, np.arange(len(text_idx))] -= np.bincount(
                group_idx
            )[group_idx]
        return self._log_odds(np.maximum(counts, 0))[pair_idx]

    def _log_odds(self, counts: np.ndarray) -> np.ndarray:
        rate = self.base_rate
        exclusive_counts = np.maximum(
            -np.diff(counts.astype(float), axis=1, append=0), 0
        )
        for clean, toxic in exclusive_counts.swapaxes(0, 1):
            shrunk_rate, shrunk_loglik = _posterior(clean, toxic, rate, PRIOR_STRENGTH)
            exception_rate, exception_loglik = _posterior(clean, toxic, 0.5, 1.0)
            exception_prob = (
                1
                + np.tanh(
                    (np.log(EXCEPTION_RATE) + exception_loglik - shrunk_loglik) / 2
                )
            ) / 2
            rate = np.clip(
                shrunk_rate + exception_prob * (exception_rate - shrunk_rate),
                1e-9,
                1 - 1e-9,
            )
        log_odds = np.log(rate / (1 - rate) * (1 - self.base_rate) / self.base_rate)
        return np.rint((log_odds - WORD_PENALTY) / SCORE_UNIT).astype(np.int64)


def _posterior(
    clean: np.ndarray, toxic: np.ndarray, mean: ArrayLike, strength: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean toxic rate and the log marginal likelihood of the counts under a Dirichlet prior."""
    a, b = strength * mean, strength * (1 - mean)
    return (a + toxic) / (strength + clean + toxic), _log_beta(
        a + toxic, b + clean
    ) - _log_beta(a, b)


def _log_beta(a: ArrayLike, b: ArrayLike) -> np.ndarray:
    """Approximate the log beta function, up to a constant, using Stirling's series with the argument shifted by 2."""

    def log_gamma(x: ArrayLike) -> np.ndarray:
        return (x + 1.5) * np.log(x + 2) + 1 / (12 * (x + 2)) - np.log(x * (x + 1))

    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)
