"""Find documents that contain verbatim or paraphrased benchmark items.

Every passage of every document is compared with the items in a latent semantic space. Passages that are similar to
an item, or share an n-gram with it, become candidates. A window around each candidate is then verified using its
longest common subsequence (LCS) of words with the item and the presence of the item's answer.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.batches import map_text_batches, ragged_range, sanitize_text
from gridpanel.llm.latent import MAX_TERMS, STRIDE, LatentIndex, PassageMatrix
from gridpanel.llm.words import TokenizedTexts, mix64
from gridpanel.storage.workspace import measure

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "answer_found": pa.bool_(),
}
_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, cosine: double, overlap: double, answer_found: boolean>>"
_WEIGHED_WORDS = 1 << 16


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds and index settings for leak detection.

    The overlap of a text window with an item is the fraction of the item's words in their LCS, capped at the fraction
    of the item's IDF weight present in the window, so that common words alone cannot produce a match. IDF is computed
    over distinct word contexts, so duplicates of a leak do not lower its weight. A window is a leak if its overlap
    reaches ``overlap``, if its overlap reaches ``overlap_with_answer`` and it contains ``answer_share`` of the answer's
    weight, or if it contains ``quoted_words`` consecutive words of the item. Items shorter than ``min_words`` are
    skipped because their matches are indistinguishable from chance.

    A benchmark larger than ``part_bytes`` is indexed and searched in several partitions to limit the broadcast size.
    """

    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    answer_share: float = 0.6
    quoted_words: int = 13
    min_words: int = 5
    min_cosine: float = 0.3
    rank: int = 192
    part_bytes: int = 4_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for every row, with the best match per leaked item, sorted by ``item_id``.

    A leak has ``item_id``, ``start`` and ``end`` character offsets, ``cosine``, ``overlap`` and ``answer_found``; ties
    go to the first match. The benchmark needs ``item_id`` and ``text`` columns. ``answer_col`` names a column of
    answers to append to the texts; if an item has no answer, the last quarter of its words is treated as the answer.

    Null and empty texts have no leaks and match nothing, and long texts are not truncated. Duplicate rows and rows
    with null ids are preserved; benchmark items are deduplicated. An empty benchmark produces no leaks, an empty
    corpus produces no rows, and other columns are ignored. Texts are scanned three times and never shuffled.
    """
    return docs.select(
        "doc_id",
        _build_leaks_column(docs, benchmark, answer_col, criteria).alias("leaks"),
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Filter out the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return docs.where(
        F.size(_build_leaks_column(docs, benchmark, answer_col, criteria)) == 0
    )


def _build_leaks_column(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None,
    criteria: LeakCriteria,
) -> Column:
    answer = (
        sanitize_text(F.col(answer_col).cast("string")) if answer_col else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.concat_ws("\n", sanitize_text("text"), answer).alias("text"),
        answer.alias("answer"),
    )
    items, metrics = measure(items.distinct(), bytes=F.sum(F.octet_length("text") + 16))
    num_parts = -(-(metrics["bytes"] or 0) // criteria.part_bytes)
    leak_cols = [F.array().cast(_LEAKS_SCHEMA)]
    for part_idx in range(num_parts):
        part_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part_idx
        ).toArrow()
        part_items = part_items.filter(
            TokenizedTexts(part_items["text"].combine_chunks()).counts
            >= max(criteria.min_words, 1)
        )
        if len(part_items):
            leak_cols.append(
                _search_items(
                    docs,
                    part_items.sort_by(
                        [(name, "ascending") for name in part_items.column_names]
                    ),
                    criteria,
                )
            )
    return F.sort_array(F.concat(*leak_cols))


def _search_items(docs: DataFrame, items: pa.Table, criteria: LeakCriteria) -> Column:
    words = TokenizedTexts(items["text"].combine_chunks())
    answer_lengths = TokenizedTexts(items["answer"].combine_chunks()).counts
    answer_lengths = np.where(answer_lengths, answer_lengths, -(-words.counts // 4))
    index = LatentIndex.fit(docs, words, criteria.rank)
    # Captured in the closure, which Spark broadcasts. Its size is bounded by ``part_bytes``.
    ids = items["item_id"].to_pylist()
    offsets = words.bounds
    return map_text_batches(
        "text",
        lambda: LeakFinder(index, ids, offsets, answer_lengths, criteria),
        _LEAKS_SCHEMA,
    )


class BenchmarkItem:
    """A benchmark item's word ids, with position bitmasks and IDF weights precomputed for matching."""

    def __init__(self, word_ids: list[int], answer_length: int, idf: np.ndarray):
        self.length, self._places = len(word_ids), {}
        for position, word_id in enumerate(word_ids):
            self._places[word_id] = self._places.get(word_id, 0) | 1 << position
        self._weights = {
            word_id: float(idf[word_id % MAX_TERMS]) for word_id in word_ids
        }
        self._answer = set(word_ids[-answer_length:])
        self._totals = self._weight(self._weights), self._weight(self._answer)

    def weight_shares(self, window: list[int]) -> tuple[float, float]:
        """Return the fractions of the item's and the answer's IDF weight present in the window, ignoring order."""
        shared_words = self._weights.keys() & window
        item_weight, answer_weight = self._totals
        return round(self._weight(shared_words) / item_weight, 9), round(
            self._weight(shared_words & self._answer) / answer_weight, 9
        )

    def may_hold(
        self,
        word_ids: np.ndarray,
        vocab_size: int,
        starts: np.ndarray,
        width: int,
        min_share: float,
    ) -> np.ndarray:
        """Return a mask of the windows, of up to ``width`` words, that may contain ``min_share`` of the item's weight.

        There are no false negatives relative to ``weight_shares``. Out-of-vocabulary words must have id ``vocab_size``.
        """
        width = min(width, len(word_ids))
        windows = sliding_window_view(word_ids, width)
        starts = np.minimum(starts, len(word_ids) - width)
        distinct_ids = list(self._weights)
        weights = np.array(list(self._weights.values())) / self._totals[0]
        shares = np.zeros(len(starts))
        batch_size = max(1, _WEIGHED_WORDS // width)
        for offset in range(0, len(distinct_ids), 64):
            # Assign one bit to each of up to 64 item words. A window's bitmask is the OR of its words' bits.
            block_ids = distinct_ids[offset : offset + 64]
            word_bits = np.zeros(vocab_size + 1, "<u8")
            word_bits[block_ids] = 1 << np.arange(len(block_ids), dtype=np.uint64)
            for i in range(0, len(starts), batch_size):
                present = np.bitwise_or.reduce(
                    word_bits.take(windows[starts[i : i + batch_size]]),
                    axis=1,
                    keepdims=True,
                )
                present = np.unpackbits(
                    present.view(np.uint8),
                    axis=1,
                    count=len(block_ids),
                    bitorder="little",
                )
                shares[i : i + batch_size] += present @ weights[offset : offset + 64]
        return shares >= min_share - 1e-8

    def common_subsequence(self, window: list[int]) -> list[int]:
        """Return the window positions of an LCS with the item, using the bit-parallel algorithm of Hyyro (2004).

        In the bit vector for each window word, a zero bit marks an item position at which the LCS length increases.
        """
        full_mask = (1 << self.length) - 1
        columns = [full_mask]
        for word_id in window:
            matches = columns[-1] & self._places.get(word_id, 0)
            columns.append(
                ((columns[-1] + matches) | (columns[-1] - matches)) & full_mask
            )
        # Backtrack through decreasing item positions, starting where the LCS first reaches its full length.
        end = [column.bit_count() for column in columns].index(columns[-1].bit_count())
        positions, allowed_mask = [], full_mask
        for position in reversed(range(end)):
            if matches := self._places.get(window[position], 0) & allowed_mask:
                prefix_mask = (1 << matches.bit_length() - 1) - 1
                if (~columns[position] & prefix_mask).bit_count() + 1 == (
                    ~columns[position + 1] & allowed_mask
                ).bit_count():
                    positions.append(position)
                    allowed_mask = prefix_mask
        return positions[::-1]

    def quotation(self, window: list[int], min_words: int) -> range:
        """Return the window positions of the first verbatim match of at least ``min_words``, or an empty range."""
        for candidate in re.finditer(
            b"\1{%d,}" % min_words, bytes(map(self._places.__contains__, window))
        ):
            for start in range(candidate.start(), candidate.end() - min_words + 1):
                # Set bits mark the item positions at which the current match can end.
                end = start
                match_mask = self._places[window[start]]
                while match_mask:
                    end += 1
                    match_mask = (
                        end < candidate.end()
                        and match_mask << 1 & self._places[window[end]]
                    )
                if end - start >= min_words:
                    return range(start, end)
        return range(0)

    def _weight(self, word_ids: Iterable[int]) -> float:
        return sum(map(self._weights.get, word_ids))


class NgramIndex:
    """An index of the items' word n-grams, for verbatim matches too short to show in a passage's cosine similarity."""

    def __init__(self, items: PassageMatrix, offsets: np.ndarray, ngram_size: int):
        self._words = ngram_size
        hashes, passage_indices = self._runs(items, offsets)
        hash_item_pairs = np.column_stack(
            [hashes, items.text[passage_indices].astype(np.uint64)]
        )
        _, unique_indices = np.unique(hash_item_pairs, axis=0, return_index=True)
        self._hashes = hashes[unique_indices]
        self._passages = passage_indices[unique_indices]

    def among(
        self, passages: PassageMatrix, offsets: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each matched item passage to the document passages in which one of its n-grams starts."""
        hashes, doc_passages = self._runs(passages, offsets)
        match_starts = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, "right") - match_starts
        item_passages = self._passages[
            np.repeat(match_starts, counts) + ragged_range(counts)
        ]
        item_passages, doc_passages = np.divmod(
            np.unique(item_passages * len(passages) + np.repeat(doc_passages, counts)),
            len(passages),
        )
        item_passages, group_starts = np.unique(item_passages, return_index=True)
        return dict(
            zip(item_passages.tolist(), np.split(doc_passages, group_starts[1:]))
        )

    def _runs(
        self, passages: PassageMatrix, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's hash and passage index, skipping those that span texts or contain unknown words."""
        word_ids = passages.word_numbers
        oov_positions = np.concatenate(
            [[-1], np.flatnonzero(word_ids < 0), [len(word_ids)]]
        )
        counts = np.maximum(np.diff(oov_positions) - self._words, 0)
        starts = np.repeat(oov_positions[:-1] + 1, counts) + ragged_range(counts)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        within_text = starts + self._words <= offsets[text_indices + 1]
        starts = starts[within_text]
        text_indices = text_indices[within_text]
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(self._words):
            hashes = mix64(hashes + word_ids[starts + i].astype(np.uint64))
        return hashes, passages.holding(text_indices, starts - offsets[text_indices])


class LeakFinder:
    """Searches a task's texts for the benchmark items in one index."""

    def __init__(
        self,
        index: LatentIndex,
        ids: list,
        offsets: np.ndarray,
        answer_lengths: np.ndarray,
        criteria: LeakCriteria,
    ):
        self._index = index
        self._ids = ids
        self._criteria = criteria
        self._quotations = NgramIndex(index.items, offsets, criteria.quoted_words)

        @lru_cache(maxsize=10_000)
        def get_item(item_idx: int) -> BenchmarkItem:
            word_ids = index.items.word_numbers[
                offsets[item_idx] : offsets[item_idx + 1]
            ].tolist()
            return BenchmarkItem(word_ids, answer_lengths[item_idx], index.idf)

        self._item = get_item

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        passages = PassageMatrix(words, self._index.vocabulary)
        leaks = [{} for _ in range(len(texts))]
        for passage, item_passage, start, end, cosine in sorted(
            self._candidates(passages, words.bounds)
        ):
            text_idx = passages.text[passage]
            item_idx = int(self._index.items.text[item_passage])
            best_overlap = leaks[text_idx].get(item_idx, {"overlap": 0})["overlap"]
            if best_overlap < 1:
                if match := self._verify(
                    self._item(item_idx),
                    passages.word_numbers[start:end].tolist(),
                    best_overlap,
                ):
                    positions, overlap, answer_found = match
                    span = words.characters(start + positions[0], start + positions[-1])
                    values = (
                        self._ids[item_idx],
                        *span,
                        round(min(cosine, 1.0), 4),
                        overlap,
                        answer_found,
                    )
                    leaks[text_idx][item_idx] = dict(zip(_LEAK_FIELDS, values))
        return pa.array(
            [list(text_leaks.values()) for text_leaks in leaks],
            pa.list_(pa.struct(_LEAK_FIELDS)),
        )

    def _candidates(
        self, passages: PassageMatrix, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (passage, item passage, window start, window end, cosine similarity) for each candidate to verify."""
        items = self._index.items
        criteria = self._criteria
        vocab_size = len(self._index.vocabulary)
        ngram_matches = self._quotations.among(passages, offsets)
        word_ids = np.where(
            passages.word_numbers < 0, vocab_size, passages.word_numbers
        )
        min_overlap = min(criteria.overlap, criteria.overlap_with_answer)
        for item_passage, cosines in enumerate(self._index.cosines(passages)):
            has_ngram_match = np.zeros(len(passages), bool)
            has_ngram_match[ngram_matches.get(item_passage, [])] = True
            candidates = np.flatnonzero(
                (cosines >= criteria.min_cosine) | has_ngram_match
            )
            if not len(candidates):
                continue
            # Size the window to cover the whole item, with a margin for passage misalignment and inserted words.
            item = self._item(int(items.text[item_passage]))
            text_indices = passages.text[candidates]
            expected_starts = (
                offsets[text_indices]
                + passages.first_word[candidates]
                - items.first_word[item_passage]
            )
            margin = 2 * STRIDE + item.length // 4
            starts = np.maximum(expected_starts - margin, offsets[text_indices])
            ends = np.minimum(
                expected_starts + item.length + margin, offsets[text_indices + 1]
            )
            # Prefilter with a vectorized version of the first check in ``_verify``, which most candidates fail.
            keep_mask = has_ngram_match[candidates] | item.may_hold(
                word_ids, vocab_size, starts, item.length + 2 * margin, min_overlap
            )
            for passage, start, end in zip(
                candidates[keep_mask].tolist(),
                starts[keep_mask].tolist(),
                ends[keep_mask].tolist(),
            ):
                yield passage, item_passage, start, end, float(cosines[passage])

    def _verify(
        self, item: BenchmarkItem, window: list[int], best_overlap: float
    ) -> tuple[Sequence[int], float, bool] | None:
        weight_share, answer_share = item.weight_shares(window)
        answer_found = answer_share >= self._criteria.answer_share
        min_overlap = (
            self._criteria.overlap_with_answer
            if answer_found
            else self._criteria.overlap
        )
        exact_match = item.quotation(window, self._criteria.quoted_words)
        if weight_share <= best_overlap or (
            weight_share < min_overlap and not exact_match
        ):
            return None
        lcs = item.common_subsequence(window)
        overlap = min(len(lcs) / item.length, weight_share)
        positions = (
            lcs
            if overlap >= min_overlap and len(lcs) > len(exact_match)
            else exact_match
        )
        return (
            (positions, overlap, answer_found)
            if positions and overlap > best_overlap
            else None
        )
