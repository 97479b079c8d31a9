"""Cluster states by their full fuel mix using k-means.

Centroids are initialized by grouping on the leading fuel, and each iteration reduces the inertia (within-cluster sum
of squares), so the result needs no random seed and is never worse than that grouping. MLlib's k-means is not used
because it does not accept initial centroids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.fuels import fuel_totals, sum_fuel_generation, leading_fuel
from gridpanel.plans.summary import read_panel
from gridpanel.schemas import FUELS, GENERATION_MEASURES
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import create_small_df, materialize

# Convergence tolerance: stop when an iteration reduces the inertia by less than this fraction.
MIN_GAIN = 0.01

_SHARE_COLUMNS = [f"{fuel}_share" for fuel in FUELS]


def compute_fuel_mixes(panel: DataFrame) -> DataFrame:
    """Return the leading fuel and six fuel shares for each state with generation. Negative totals count as 0."""
    totals = panel.groupBy("state").agg(*fuel_totals())
    # Scaling by 1000 makes the totals whole numbers, so identical mixes produce exactly equal shares.
    amounts = totals.withColumns(
        {
            name: F.expr(f"cast(greatest({name}, 0) * 1000 AS double)")
            for name in GENERATION_MEASURES
        }
    )
    total = sum_fuel_generation(*FUELS)
    shares = [
        (F.col(amount) / total).alias(share)
        for amount, share in zip(GENERATION_MEASURES, _SHARE_COLUMNS)
    ]
    return amounts.where(total > 0).select(
        "state", leading_fuel().alias("leading_fuel"), *shares
    )


def cluster_mixes(mixes: DataFrame, clusters: int = 6) -> tuple[DataFrame, DataFrame]:
    """Return up to ``clusters`` centroids and each state's assignment, numbering clusters by their first state."""
    if clusters < 1:
        raise ValueError("There must be at least one cluster.")
    mixes = materialize(mixes)
    cluster_stats = sorted(
        _collect_cluster_stats(mixes, F.col("leading_fuel")),
        key=lambda row: -row.states,
    )
    centroids = [row.centre for row in cluster_stats[:clusters]] or [[0.0] * len(FUELS)]
    for _ in range(clusters - len(FUELS) if cluster_stats else 0):
        farthest = F.max_by(
            F.array(*_SHARE_COLUMNS),
            F.struct(F.array_min(_squared_distances(centroids)), "state"),
        )
        centroids.append(mixes.select(farthest).first()[0])

    inertia = float("inf")
    while True:
        distances = _squared_distances(centroids)
        nearest = F.array_position(distances, F.array_min(distances))
        cluster_stats = _collect_cluster_stats(mixes, nearest)
        prev_inertia = inertia
        inertia = sum(row.scatter for row in cluster_stats)
        if not cluster_stats or inertia >= (1 - MIN_GAIN) * prev_inertia:
            break
        centroids = [row.centre for row in cluster_stats]

    centroid_df = create_small_df(
        mixes.sparkSession,
        [
            (row.label, cluster_id, row.states, *row.centre)
            for cluster_id, row in enumerate(cluster_stats, start=1)
        ],
        "label bigint, cluster int, cluster_size bigint, "
        + ", ".join(f"centre_{share} double" for share in _SHARE_COLUMNS),
    ).coalesce(1)
    distance = F.expr(
        f"sqrt({' + '.join(f'pow({share} - centre_{share}, 2)' for share in _SHARE_COLUMNS)})"
    )
    assigned = (
        mixes.withColumn("label", nearest)
        .join(F.broadcast(centroid_df), "label")
        .withColumn("distance", distance)
    )
    return centroid_df.drop("label"), assigned.select(
        "state", "leading_fuel", "cluster", "cluster_size", "distance"
    )


def _collect_cluster_stats(mixes: DataFrame, label: Column) -> list[Row]:
    """Collect the size, centroid and inertia of a small number of clusters, sorted by each cluster's first state."""
    cluster_stats = mixes.groupBy(label.alias("label")).agg(
        F.min("state").alias("first_state"),
        F.count("*").alias("states"),
        F.expr(
            f"array({', '.join(f'round(avg({share}), 13)' for share in _SHARE_COLUMNS)}) AS centre"
        ),
        F.expr(
            f"count(*) * ({' + '.join(f'var_pop({share})' for share in _SHARE_COLUMNS)}) AS scatter"
        ),
    )
    return sorted(cluster_stats.collect(), key=lambda row: row.first_state)


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    """Return an array column of squared Euclidean distances from a row's fuel mix to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(_SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def fuel_mix_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Assign each state with generation to a cluster of similar fuel mixes, and overwrite ``fuel_mix_centres``."""
    centroids, assigned = cluster_mixes(
        compute_fuel_mixes(read_panel(spark, data_dir, *GENERATION_MEASURES)), clusters
    )
    Warehouse(spark, output_dir).table("fuel_mix_centres").replace(centroids)
    return assigned
