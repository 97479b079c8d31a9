"""Detect SimHash near duplicates with an exact search based on pigeonring filtering (Qin and Xiao, 2018).

Split two fingerprints into a ring of m segments. If their Hamming distance is at most d, there is a starting segment
from which every chain of l consecutive segments differs in at most l * d / m bits. In a short chain, only a few
combinations of segments can differ, and the remaining segments form a blocking key that both fingerprints share. For
d = 3, this gives 24 keys of 32 bits. Candidate pairs must pass the thresholds of all longer chains before their full
Hamming distance is computed.
"""

import json
from collections.abc import Iterator
from itertools import accumulate, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridpanel.llm.batches import map_text_batches
from gridpanel.operators.components import (
    find_connected_components,
    union_components,
    rebatch_by_key,
)
from gridpanel.operators.joins import (
    attach,
    broadcast_if_small,
    matched,
    union_all,
    unmatched,
)
from gridpanel.storage.workspace import materialize, measure

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Buckets with more distinct fingerprints than this are split using another ring over the remaining bits.
MAX_BUCKET_SIZE = 1_024

_VOTE_BATCH_SIZE = 2**16 - 1


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words`` words forms a
    single shingle. Null or empty text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(text, lambda: fingerprint_batch, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts are matched
    normally with fingerprint 0, and long texts are not truncated. Duplicate rows are preserved. Rows with null ids
    are also matched, but ``component_id`` is null only if every id in the component is null. Empty input gives empty
    output, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    representatives = _find_component_representatives(
        fingerprints, F.col("doc_id"), max_distance
    )
    return attach(fingerprints, representatives, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "least AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Null ids sort last. Ties on id are broken by the smallest text hash, and exact duplicates are reduced to one row.
    """
    row_key = F.struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"].alias("id"),
        F.xxhash64(docs["text"]).alias("hash"),
    )
    fingerprints = materialize(
        docs.select(row_key, simhash_fingerprint("text", shingle_words)).toDF(
            "identity", "fingerprint"
        )
    )
    counts = fingerprints.groupBy("identity", "fingerprint").count()
    clustered_df = attach(
        counts,
        _find_component_representatives(fingerprints, F.col("identity"), max_distance),
        ["fingerprint"],
    )
    duplicate_keys, stats = measure(
        clustered_df.where("identity != least OR count > 1").selectExpr(
            "identity", "identity = least AS stays"
        ),
        repeated=F.count_if("stays"),
    )
    unique_df = docs.join(
        broadcast_if_small(duplicate_keys, stats["rows"]),
        row_key == duplicate_keys["identity"],
        "left_anti",
    )
    if not stats["repeated"]:
        return unique_df
    tied_keys = duplicate_keys.where("stays")
    tied_df = docs.join(
        broadcast_if_small(tied_keys, stats["repeated"]),
        row_key == tied_keys["identity"],
        "left_semi",
    )
    return unique_df.union(tied_df.dropDuplicates(["doc_id", "text"]))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that give the same components as all matching pairs.

    Each task emits a spanning forest of its matches, so a large cluster is never expanded into all of its pairs.
    """
    if not 0 <= max_distance <= 8 or bucket_limit < 4 ** (max_distance + 1):
        raise ValueError(
            "The distance must be 0 to 8 bits, and a bucket must hold 4 ** (distance + 1) fingerprints."
        )
    pending_df = fingerprints.selectExpr(
        "fingerprint", "cast(NULL AS int) AS start", "0L AS mask"
    )
    masks, small_buckets = [0], []
    while True:
        bucketed_df = _assign_buckets(pending_df, masks, max_distance)
        oversized_buckets, bucket_stats = measure(
            bucketed_df.groupBy("bucket").count().where(F.col("count") > bucket_limit)
        )
        oversized_buckets = broadcast_if_small(oversized_buckets, bucket_stats["rows"])
        small_buckets.append(
            unmatched(bucketed_df, oversized_buckets, ["bucket"]).drop("mask")
        )
        if not bucket_stats["rows"]:
            break
        pending_df, pending_stats = measure(
            matched(bucketed_df, oversized_buckets, ["bucket"]),
            masks=F.collect_set("mask"),
        )
        masks = pending_stats["masks"]
    sorted_df = (
        union_all(small_buckets).repartition("bucket").sortWithinPartitions("bucket")
    )
    return sorted_df.mapInArrow(
        lambda batches: (
            _build_spanning_forest(table, max_distance)
            for table in rebatch_by_key(batches, "bucket")
        ),
        "a long, b long",
    )


def generate_chain_keys(
    fixed_mask: int, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield (chain start, mask of bits that must match) pairs for a ring over the bits outside ``fixed_mask``."""
    thresholds = _chain_distance_thresholds(max_distance)[: max_distance + 2]
    for start, ring in enumerate(_segment_mask_rotations(fixed_mask, max_distance)):
        for wildcards in combinations(range(len(thresholds)), thresholds[-1]):
            if all(
                distance <= thresholds[segment]
                for distance, segment in enumerate(wildcards, 1)
            ):
                mask = fixed_mask | sum(
                    ring[segment]
                    for segment in range(len(thresholds))
                    if segment not in wildcards
                )
                yield start, (mask + 2**63) % 2**64 - 2**63


def _chain_distance_thresholds(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance for each chain length, from one segment to the full ring."""
    num_segments = 2 * (max_distance + 1)
    return [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]


def _segment_mask_rotations(fixed_mask: int, max_distance: int) -> list[list[int]]:
    """Return every rotation of the ring's segment masks."""
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    count = len(_chain_distance_thresholds(max_distance))
    ring = [
        sum(free_bits[i * len(free_bits) // count : (i + 1) * len(free_bits) // count])
        for i in range(count)
    ]
    return [ring[start:] + ring[:start] for start in range(count)]


def _assign_buckets(df: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Assign each fingerprint one ``bucket`` per key extending its mask, keeping the outermost ring's ``start``."""
    keys_json = F.lit(
        json.dumps(
            {mask: list(generate_chain_keys(mask, max_distance)) for mask in masks}
        )
    )
    keys = F.from_json(keys_json, "map<string, array<array<long>>>")[
        F.col("mask").cast("string")
    ]
    return df.select("*", F.explode(keys).alias("key")).selectExpr(
        "fingerprint",
        "coalesce(start, int(key[0])) AS start",
        "key[1] AS mask",
        f"xxhash64({'bucket, ' if 'bucket' in df.columns else ''}key, fingerprint & key[1]) AS bucket",
    )


def _build_spanning_forest(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Compare each bucket's rows at increasing offsets, and link each fingerprint to the smallest in its component."""
    bucket, start, fingerprints = (
        table[name].to_numpy() for name in ("bucket", "start", "fingerprint")
    )
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    chain_masks = np.array(
        [list(accumulate(ring)) for ring in _segment_mask_rotations(0, max_distance)],
        np.uint64,
    )
    # Check only the longest chain per threshold, since it implies the shorter ones. The last is the full ring.
    longest_chain = {
        threshold: idx
        for idx, threshold in enumerate(_chain_distance_thresholds(max_distance))
    }
    roots = np.arange(len(nodes))
    left = np.arange(len(bucket))
    for offset in range(1, len(bucket)):
        left = left[left + offset < len(bucket)]
        left = pairs = left[bucket[left] == bucket[left + offset]]
        if not len(left):
            break
        diff_bits = (fingerprints[pairs] ^ fingerprints[pairs + offset]).view(np.uint64)
        for threshold, idx in longest_chain.items():
            within_threshold = (
                np.bitwise_count(diff_bits & chain_masks[start[pairs], idx])
                <= threshold
            )
            pairs = pairs[within_threshold]
            diff_bits = diff_bits[within_threshold]
        roots = union_components(roots, node_ids[pairs], node_ids[pairs + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _find_component_representatives(
    fingerprints: DataFrame, member: Column, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest ``member`` of its connected component, returned as ``least``."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(member).alias("member"))
    )
    # Materialize, as two Python operators in one stage would double the workers each executor keeps alive afterwards.
    edges = materialize(build_fingerprint_edges(distinct_df, max_distance))
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = attach(distinct_df, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(F.min("member").alias("least"))
    return attach(components, representatives, ["root"]).select("fingerprint", "least")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    for start in range(0, len(hash_bytes), _VOTE_BATCH_SIZE):
        votes += (
            np.unpackbits(hash_bytes[start : start + _VOTE_BATCH_SIZE])
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )
