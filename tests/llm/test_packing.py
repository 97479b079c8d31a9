"""Test sequence packing: tokenized pieces, sequence capacity, and the genetic search against best-fit decreasing."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gridpanel.llm.chunks import load_tokenizer
from gridpanel.llm.encoding import Encoder
from gridpanel.llm.genetic import Island
from gridpanel.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from gridpanel.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packed_documents,
)
from gridpanel.storage.workspace import create_small_df
from tests.llm.corpus import make_documents_df, generate_text, read_table_rows
from tests.llm.test_token_counts import TEXTS_STRATEGY


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)]
    return create_small_df(spark, rows, "doc_id long, piece int, length long")


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate length triplets that exactly fill ``num_bins`` bins of 1,000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1_000 - first) // 2)
    return np.concatenate([first, second, 1_000 - first - second])


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, COUNTING_TOKENIZER])
def encoding(request):
    tokenizer = load_tokenizer(request.param)
    return tokenizer, Encoder(tokenizer.to_str())


@settings(max_examples=500)
@given(TEXTS_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(encoding, texts):
    tokenizer, encoder = encoding
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_every_token_once_into_minimum_number_of_sequences(spark, odd_corpus):
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    expected = Counter()
    for doc_id, text in read_table_rows(odd_corpus, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4_096)):
            piece_tokens = ids[start : start + 4_096]
            expected[
                doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    packed = packed_documents(spark, odd_corpus).collect()
    assert Counter(piece[:5] for piece in packed) == expected
    assert validate_and_count_sequences(packed, 4_096) == -(
        -sum(piece.length for piece in packed) // 4_096
    )


def test_assembled_sequences_preserve_token_ids(spark):
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    texts = [generate_text(seed, seed) for seed in range(8)]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, list(enumerate(texts))), tokenizer, 32, end_id=1
    )
    actual = {}
    for sequence in assemble_sequences(pack_pieces(pieces, 32)).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual |= dict(zip(sequence.doc_ids, (part.tolist() for part in parts)))
    assert actual == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in enumerate(texts)
    }


def test_crossover_produces_valid_packing_with_a_donor_bin():
    lengths = generate_triplet_lengths(30)
    island = Island(lengths, 1_000, [0])
    receiver, donor = island.founders(2)

    def get_bins(packing):
        return {frozenset(np.flatnonzero(packing == bin_id)) for bin_id in set(packing)}

    for _ in range(50):
        child = island.crossover(receiver, donor)
        loads = np.bincount(child, lengths)
        assert 0 < loads.min() and loads.max() <= 1_000
        assert any(
            donor_bin <= child_bin
            for donor_bin in get_bins(donor) - get_bins(receiver)
            for child_bin in get_bins(child)
        )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_evolution_keeps_packings_valid_and_never_increases_best_cost(lengths):
    island = Island(np.array(lengths), 20, [0])
    initial_population = island.founders(3)
    final_population = island.evolve(initial_population, 3, 15)
    assert island.cost(final_population[0]) <= min(map(island.cost, initial_population))
    assert all(
        0 < load <= 20
        for packing in final_population
        for load in np.bincount(packing, lengths)
    )


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(60)
    island = Island(lengths, 1_000, [0])
    best_fit_bins, _ = island.cost(island.founders(1)[0])
    config = SearchConfig(district_pieces=90, generations=100)
    packed = pack_pieces(make_pieces_df(spark, lengths), 1_000, config).collect()
    assert validate_and_count_sequences(packed, 1_000) <= 63 < 68 <= best_fit_bins
    assert sorted(
        pack_pieces(
            make_pieces_df(spark, lengths).repartition(7), 1_000, config
        ).collect()
    ) == sorted(packed)


def test_merges_groups_of_small_duplicate_pieces_into_full_sequences(spark):
    pieces = create_small_df(
        spark,
        [(None, 0, 1, "stale")] * 100,
        "doc_id long, piece int, length long, offset string",
    )
    packed = pack_pieces(
        pieces, 50, SearchConfig(district_pieces=25, epochs=1)
    ).collect()
    assert len(packed) == 100 and validate_and_count_sequences(packed, 50) == 2


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="from 1 to 10"):
        pack_pieces(make_pieces_df(spark, [3, 11]), 10)
