"""Nearest-neighbour search and clustering of states by price similarity.

Similarity is the correlation of two states' month-over-month price changes across their overlapping months.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.dates import month_range_window, with_month_number
from gridpanel.operators.components import find_connected_components, union_components
from gridpanel.operators.joins import attach, union_all
from gridpanel.operators.series_tiles import (
    TILE_SIDE,
    CentroidPartitioner,
    compare_in_tiles,
    iter_correlations,
    assign_single_cell,
    top_k_indices_per_row,
)
from gridpanel.plans.summary import read_panel
from gridpanel.storage.workspace import materialize, measure

MIN_COMMON_MONTHS = 12
NUM_PEERS = 5
SIMILARITY_THRESHOLD = 0.8

PEER_RECALL = 0.95
STATE_SAMPLE_SIZE = 500
MAX_CELLS = 32_768

_COMPARABLE_SERIES_FILTER = (
    f"size(times) >= {MIN_COMMON_MONTHS} AND array_min(values) < array_max(values)"
)


def build_price_change_series(panel_df: DataFrame) -> DataFrame:
    """Build each state's series of monthly price changes in hundredths, skipping months with no prior-month price."""
    price_change = F.col("price") - F.max("price").over(month_range_window(-1, -1))
    return (
        with_month_number(panel_df)
        .withColumn("move", (price_change * 100).cast("double"))
        .groupBy("state")
        .agg(
            F.expr(
                "collect_list(struct(month_number, move)) FILTER (WHERE move IS NOT NULL) AS moves"
            )
        )
        .selectExpr(
            "state AS name", "moves.month_number AS times", "moves.move AS values"
        )
    )


def find_nearest_peers(
    panel_df: DataFrame,
    peers: int = NUM_PEERS,
    recall: float = PEER_RECALL,
    sampled_states: int = STATE_SAMPLE_SIZE,
    most_cells: int = MAX_CELLS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Find each state's approximate nearest neighbours by probing the cells with the closest centroids.

    States are partitioned into sqrt(n) cells, capped at ``most_cells`` to limit the centroids held by each task;
    past the cap, cells grow larger instead. The probe count is tuned to reach the target ``recall`` on a sample of
    ``sampled_states`` states, then increased iteratively for states that still have too few peers.
    """
    series_df, query_metrics = measure(
        build_price_change_series(panel_df).where(_COMPARABLE_SERIES_FILTER)
    )
    if not query_metrics["rows"]:
        return _select_top_candidates(
            assign_single_cell(series_df),
            assign_single_cell(series_df),
            peers,
            tile_side,
        )

    # Weight the sample towards longer series, which make better centroids.
    sampling_key = F.expr("(xxhash64(name) / pow(2, 64) + 0.5) / pow(size(times), 2)")
    partitioner = CentroidPartitioner(
        series_df.orderBy(sampling_key, "name")
        .limit(min(math.isqrt(query_metrics["rows"]), most_cells))
        .toArrow()
        .to_pandas()
    )
    sample_pdf = (
        series_df.orderBy(F.hash("name"), "name")
        .limit(sampled_states)
        .toArrow()
        .to_pandas()
    )
    num_probes = _estimate_probe_count(
        series_df, sample_pdf, partitioner, peers, recall
    )

    queries_df = materialize(
        series_df.withColumn("cells", partitioner.nearest(num_probes))
    )
    candidates_df = queries_df.selectExpr(*series_df.columns, "cells[0] AS cell")
    completed_dfs = []
    while True:
        probes_df = queries_df.selectExpr(*series_df.columns, "explode(cells) AS cell")
        has_enough_peers = F.col("peer_rank") == peers
        matches_df, match_metrics = measure(
            _select_top_candidates(probes_df, candidates_df, peers, tile_side),
            satisfied=F.count_if(has_enough_peers),
        )
        if (
            num_probes >= partitioner.count
            or match_metrics["satisfied"] == query_metrics["rows"]
        ):
            return union_all([*completed_dfs, matches_df])
        completed_states_df = matches_df.where(has_enough_peers).select("state")
        num_probes = 8 * num_probes
        completed_dfs.append(matches_df.join(completed_states_df, "state", "left_semi"))
        pending_df = queries_df.join(
            completed_states_df.withColumnRenamed("state", "name"), "name", "left_anti"
        )
        queries_df, query_metrics = measure(
            pending_df.withColumn("cells", partitioner.nearest(num_probes))
        )


def _select_top_candidates(
    queries_df: DataFrame, candidates_df: DataFrame, peers: int, tile_side: int
) -> DataFrame:
    """Select each query's top-k candidates across its probed cells. Only each tile's top-k results are shuffled."""

    def select_top_k_in_tile(
        queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        match_pdfs = []
        query_names = queries_pdf["name"].to_numpy()
        candidate_names = candidates_pdf["name"].to_numpy()
        for query_indices, common_months, scores in iter_correlations(
            queries_pdf, candidates_pdf, MIN_COMMON_MONTHS
        ):
            top_indices = top_k_indices_per_row(scores, peers)
            row_idx = np.repeat(np.arange(len(query_indices)), top_indices.shape[1])
            col_idx = top_indices.ravel()
            pair_names = {
                "state": query_names[query_indices[row_idx]],
                "peer": candidate_names[col_idx],
            }
            pair_metrics = {
                "common_months": common_months[row_idx, col_idx].astype(np.int32),
                "similarity": scores[row_idx, col_idx],
            }
            match_pdfs.append(
                pd.DataFrame(pair_names | pair_metrics)[
                    np.isfinite(pair_metrics["similarity"])
                ]
            )
        return pd.concat(match_pdfs)

    schema = "state string, peer string, common_months int, similarity double"
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("similarity"), "peer")
    )
    return (
        compare_in_tiles(
            queries_df, candidates_df, select_top_k_in_tile, schema, tile_side
        )
        .select("state", rank.alias("peer_rank"), "peer", "common_months", "similarity")
        .where(F.col("peer_rank") <= peers)
    )


def _estimate_probe_count(
    series_df: DataFrame,
    sample_pdf: pd.DataFrame,
    partitioner: CentroidPartitioner,
    peers: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using the sampled states' exact nearest neighbours."""
    cell_ranks = (
        np.argsort(partitioner.ranked(sample_pdf, partitioner.count), axis=1).astype(
            np.int32
        )
        + 1
    )

    def select_top_k_per_batch(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for candidates_pdf in batches:
            candidate_cells = partitioner.ranked(candidates_pdf, 1)[:, 0]
            for query_indices, _, scores in iter_correlations(
                sample_pdf, candidates_pdf, MIN_COMMON_MONTHS
            ):
                probe_depths = cell_ranks[query_indices][:, candidate_cells]
                top_indices = np.lexsort((probe_depths, -scores))[:, :peers]
                row_idx = np.repeat(np.arange(len(query_indices)), top_indices.shape[1])
                col_idx = top_indices.ravel()
                matches = {
                    "asking": query_indices[row_idx],
                    "similarity": scores[row_idx, col_idx],
                    "depth": probe_depths[row_idx, col_idx],
                }
                yield pd.DataFrame(matches)[np.isfinite(matches["similarity"])]

    rank = F.row_number().over(
        Window.partitionBy("asking").orderBy(F.desc("similarity"), "depth")
    )
    scored_df = series_df.mapInPandas(
        select_top_k_per_batch, "asking bigint, similarity double, depth int"
    )
    exact_peers_df = scored_df.withColumn("rank", rank).where(F.col("rank") <= peers)
    return math.ceil(
        exact_peers_df.select(F.percentile("depth", recall)).first()[0] or 1
    )


def find_market_regions(
    panel_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Group states into regions: connected components whose edges are similarities of at least ``threshold``.

    Every edge must be found, so all pairs are scored and compute cost is quadratic in the number of states.
    Edges are never emitted individually: each tile outputs one row per state that has any, containing
    its degree and its component root within that tile.
    """

    def find_tile_components(
        left_pdf: pd.DataFrame, right_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        node_ids, state_names = pd.factorize(
            pd.concat([left_pdf["name"], right_pdf["name"]]), sort=True
        )
        left_ids = node_ids[: len(left_pdf)]
        right_ids = node_ids[len(left_pdf) :]
        is_off_diagonal = len(state_names) == len(node_ids)
        degrees = np.zeros(len(state_names), np.int64)
        roots = np.arange(len(state_names))
        for left_indices, _, scores in iter_correlations(
            left_pdf, right_pdf, MIN_COMMON_MONTHS
        ):
            adjacency = scores >= threshold
            degrees[left_ids[left_indices]] += adjacency.sum(axis=1)
            if is_off_diagonal:
                degrees[right_ids] += adjacency.sum(axis=0)
            row_idx, col_idx = np.nonzero(adjacency)
            roots = union_components(
                roots, left_ids[left_indices[row_idx]], right_ids[col_idx]
            )
        return pd.DataFrame(
            {"state": state_names, "links": degrees, "connected_to": state_names[roots]}
        )[degrees > 0]

    series_df = materialize(build_price_change_series(panel_df))
    comparable_df = assign_single_cell(series_df.where(_COMPARABLE_SERIES_FILTER))
    schema = "state string, links bigint, connected_to string"
    tile_components_df = materialize(
        compare_in_tiles(
            comparable_df,
            comparable_df,
            find_tile_components,
            schema,
            tile_side,
            symmetric=True,
        )
    )
    components_df = find_connected_components(
        tile_components_df.selectExpr("state AS a", "connected_to AS b")
    )
    state_regions_df = materialize(
        series_df.selectExpr("name AS state")
        .unionByName(
            tile_components_df.select("state", "links"), allowMissingColumns=True
        )
        .unionByName(
            components_df.withColumnRenamed("node", "state"), allowMissingColumns=True
        )
        .groupBy("state")
        .agg(
            F.expr("coalesce(min(root), state) AS region"),
            F.expr("coalesce(sum(links), 0) AS links"),
        )
    )
    region_sizes_df = state_regions_df.groupBy("region").agg(
        F.count("*").alias("region_size")
    )
    return attach(state_regions_df, region_sizes_df, ["region"]).select(
        "state", "region", "region_size", "links"
    )


def price_peers(
    spark: SparkSession,
    data_dir: str,
    peers: int = NUM_PEERS,
    recall: float = PEER_RECALL,
    sampled_states: int = STATE_SAMPLE_SIZE,
    most_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return each state's most similar peers by month-over-month price changes, for benchmarking."""
    return find_nearest_peers(
        read_panel(spark, data_dir, "price"), peers, recall, sampled_states, most_cells
    )


def price_regions(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return market regions as connected components of states with strongly correlated price changes."""
    return find_market_regions(read_panel(spark, data_dir, "price"), threshold)
