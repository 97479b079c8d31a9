"""Pack tokenized documents into fixed-length sequences, splitting only documents longer than a sequence.

Pieces are sorted by length and assigned round-robin to bounded-size buckets (the ``district`` column), so each bucket
matches the corpus's length distribution. Each bucket is bin-packed by an island-model genetic algorithm, with a
shuffle between epochs that migrates each island's elites to its neighbour. The least-filled sequences of all buckets
are then repacked together.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridpanel.llm.batches import (
    TextFunction,
    unflatten_bytes,
    flatten_bytes,
    map_text_batches,
    ragged_range,
    compute_task_count,
)
from gridpanel.llm.encoding import Encoder
from gridpanel.llm.genetic import Island
from gridpanel.llm.ranks import ranked
from gridpanel.operators.joins import union_all
from gridpanel.storage.workspace import materialize

TOKEN_ID_BYTES = 4

_ISLANDS_SCHEMA = "district long, island int, lengths array<int>, population array<array<int>>, cost array<long>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search parameters. Runtime scales with the product of islands, epochs and generations."""

    district_pieces: int = 4_096
    islands: int = 3
    population: int = 4
    elites: int = 1
    epochs: int = 3
    generations: int = 20
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty
    text yields only ``end_id``. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    # The broadcast size is bounded by the vocabulary size.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    end_token = end_id.to_bytes(TOKEN_ID_BYTES, "little")
    piece_bytes = capacity * TOKEN_ID_BYTES

    def make_tokenize_fn() -> TextFunction:
        encode = Encoder(tokenizer_broadcast.value)
        return lambda texts: _split_binary(
            pc.binary_join_element_wise(encode(texts), end_token, b""), piece_bytes
        )

    pieces = map_text_batches("text", make_tokenize_fn, "array<binary>")
    return docs.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {TOKEN_ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and a contiguous, zero-based ``offset``.

    The search uses only lengths. Other columns pass through, and existing ``sequence_id`` or ``offset`` columns are
    overwritten. Ties in length are broken by ``doc_id`` and ``piece``, so the result does not depend on partitioning.
    Duplicate rows are each packed, and empty input gives empty output. Raises if a length is null, below 1 or above
    ``capacity``.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("int"))
    validated = F.coalesce(
        length,
        F.raise_error(F.lit(f"Every piece needs a length from 1 to {capacity}.")),
    )
    indexed_df = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            validated.alias("length"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    lengths_df = indexed_df.select("id", "length", "row.doc_id", "row.piece")
    ranked_df, count = ranked(
        lengths_df, [-F.col("length"), F.col("doc_id"), F.col("piece")]
    )
    assignments = _assign_sequences(
        ranked_df.selectExpr("row.id", "rank AS item", "row.length", "rank"),
        count,
        capacity,
        config,
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_df.join(assignments, "id")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_binary(values: pa.Array, size: int) -> pa.Array:
    """Split each binary value into a list of ``size``-byte parts without copying. The last part may be shorter."""
    data, offsets = flatten_bytes(values)
    counts = -(-np.diff(offsets) // size)
    starts = np.repeat(offsets[:-1], counts) + size * ragged_range(counts)
    parts = unflatten_bytes(data, np.append(starts, len(data)), pa.binary())
    return pa.ListArray.from_arrays(
        np.cumulative_sum(counts, include_initial=True), parts
    )


def _assign_sequences(
    items: DataFrame, num_items: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return ``id``, ``sequence_id`` and ``offset`` for items whose ``rank`` is by descending length.

    ``item`` is the global rank across all pieces. Each sequence uses its first ``item`` as its id.
    """
    num_buckets = max(1, -(-num_items // config.district_pieces))
    bucketed_df = items.selectExpr(
        "*", f"rank % {num_buckets} AS district", f"rank DIV {num_buckets} AS position"
    )
    bin_window = Window.partitionBy("district", "bin").orderBy("item")
    packed_df = bucketed_df.join(
        _find_best_packings(bucketed_df, num_buckets, capacity, config),
        ["district", "position"],
    ).withColumns(
        {
            "sequence_id": F.first("item").over(bin_window),
            "offset": F.sum("length").over(bin_window) - F.col("length"),
        }
    )
    if num_buckets == 1:
        return packed_df.select("id", "sequence_id", "offset")
    packed_df = materialize(packed_df)
    remaining_df, num_remaining = ranked(
        packed_df.where("bin = 0").select("id", "item", "length"), [F.col("item")]
    )
    if 2 * num_remaining > num_items:
        # The pieces are so short that a bucket barely fills one sequence, so double the bucket size.
        config = replace(config, district_pieces=2 * config.district_pieces)
    repacked_df = _assign_sequences(
        remaining_df.select("row.*", "rank"), num_remaining, capacity, config
    )
    return union_all(
        [packed_df.where("bin > 0").select(repacked_df.columns), repacked_df]
    )


def _find_best_packings(
    bucketed_df: DataFrame, num_buckets: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the ``bin`` per ``district`` and ``position`` in the best packing found. Bin 0 is the least filled."""
    lengths = F.sort_array(F.collect_list("length"), asc=False).alias("lengths")
    islands = (
        bucketed_df.groupBy("district")
        .agg(lengths)
        .selectExpr(
            "district",
            f"explode(sequence(0, {config.islands - 1})) AS island",
            "lengths",
            "cast(array() AS array<array<int>>) AS population",
        )
    )
    num_tasks = compute_task_count(
        bucketed_df.sparkSession, num_buckets * config.islands, 256
    )
    for epoch in range(config.epochs):
        partitioned_df = (_migrate(islands, config) if epoch else islands).repartition(
            num_tasks, "district", "island"
        )
        islands = partitioned_df.groupBy("district", "island").applyInArrow(
            _make_epoch_function(capacity, config, epoch), _ISLANDS_SCHEMA
        )
    best_df = islands.groupBy("district").agg(
        F.expr("min_by(population[0], struct(cost, island)) AS packing")
    )
    return best_df.select("district", F.posexplode("packing").alias("position", "bin"))


def _migrate(islands: DataFrame, config: SearchConfig) -> DataFrame:
    """Emit each island's row, plus a row that copies its elites to the next island in the bucket's ring topology."""
    residents = F.struct("island", "lengths", "population")
    migrants = F.struct(
        ((F.col("island") + 1) % config.islands).alias("island"),
        F.lit(None).alias("lengths"),
        F.slice("population", 1, config.elites).alias("population"),
    )
    return islands.select("district", F.inline(F.array(residents, migrants)))


def _make_epoch_function(
    capacity: int, config: SearchConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves one island for one epoch.

    It is seeded only by the configured seed, bucket, island and epoch, so task retries are deterministic.
    """

    def evolve_island(table: pa.Table) -> pa.Table:
        resident, *migrants = sorted(
            table.to_pandas().itertuples(), key=lambda row: row.lengths is None
        )
        island = Island(
            resident.lengths,
            capacity,
            [config.seed, resident.district, resident.island, epoch],
        )
        candidates = [
            packing.astype(np.int64)
            for row in (*migrants, resident)
            for packing in row.population
        ]
        fittest = island.evolve(
            candidates or island.founders(config.population),
            config.population,
            config.generations,
        )
        population = [
            island.emptiest_first(packing).astype(np.int32) for packing in fittest
        ]
        int_list_type = pa.list_(pa.int32())
        return pa.table(
            {
                "district": table["district"][:1],
                "island": table["island"][:1],
                "lengths": pa.array([resident.lengths], int_list_type),
                "population": pa.array([population], pa.list_(int_list_type)),
                "cost": [island.cost(fittest[0])],
            }
        )

    return evolve_island
