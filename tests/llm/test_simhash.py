"""Test SimHash near-duplicate groups against brute-force pairwise comparison of fingerprints."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gridpanel.llm.queries import near_duplicate_groups
from gridpanel.llm.simhash import (
    generate_chain_keys,
    drop_near_duplicates,
    build_fingerprint_edges,
)
from gridpanel.operators.components import find_connected_components
from gridpanel.storage.workspace import create_small_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, read_table_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, set[int]]:
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def test_near_duplicate_groups_matches_reference_fingerprints_and_components(
    spark, odd_corpus
):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_table_rows(odd_corpus, "documents", "doc_id", "text")
    ]
    components = reference_components({value for _, value in rows}, 3)

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{value:016x}", get_component_id(value)) for doc_id, value in rows
    )
    assert Counter(near_duplicate_groups(spark, odd_corpus).collect()) == expected


def test_fingerprints_at_hamming_distance_three_share_a_32_bit_key():
    masks = np.array([mask for _, mask in generate_chain_keys(0, 3)]).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert np.bitwise_count(masks).tolist() == [32] * 24
    assert (differences[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 4), (1, 16), (2, 64), (3, 256), (4, 1_024)]
)
def test_components_match_brute_force_for_pairs_chains_and_skewed_buckets(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)

    def flip_bits(value: int, count: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_bits(value, distance + i % 2) for i, value in enumerate(fingerprints)
    ]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], distance))
    fingerprints += [flip_bits(fingerprints[0], 6, range(8, 32)) for _ in range(400)]
    signed = {value - 2**63 for value in fingerprints}
    df = create_small_df(spark, zip(signed), "fingerprint long")
    components = reference_components(signed, distance)
    expected = [
        (value, min(component))
        for value, component in components.items()
        if value > min(component)
    ]
    assert collect_sorted_rows(
        find_connected_components(build_fingerprint_edges(df, distance, bucket_limit))
    ) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 5_000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, text.upper()),
        (None, text),
        (4, text + " more"),
        *[(8, other_text)] * 3,
        (8, generate_text(3, 50)),
    ]
    rows += [(11, None), (10, ""), *[(None, generate_text(4, 50))] * 2]
    docs = create_small_df(
        spark,
        [(*row, "kept") for row in rows],
        "doc_id long, text string, identity string",
    )
    expected = [
        (None, generate_text(4, 50)),
        (3, text.upper()),
        (8, other_text),
        (8, generate_text(3, 50)),
        (10, ""),
    ]
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        (*row, "kept") for row in expected
    )
