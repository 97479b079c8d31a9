"""Running aggregates, ranks and exact quantiles over groups of any size.

A window function sorts each group in a single task. If row counts show that a group is too large for that, the rows
are range-partitioned into blocks to spread it across tasks. The window is evaluated per block, then combined
with carry-over totals from the group's other blocks, joined from a table with one row per group and block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.operators.joins import attach
from gridpanel.storage.workspace import materialize, measure

# Maps an output column name to an aggregate function (sum, min or max) and its input SQL expression.
RunningAggregates = Mapping[str, tuple[str, str]]

# Maximum group size, in rows, to sort in a single task.
MAX_UNSPLIT_GROUP_ROWS = 100_000

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class OrderedRows:
    """Materialized rows that are unique on ``group`` and ``order``, range-partitioned into blocks if needed."""

    blocked: DataFrame
    group: tuple[str, ...]
    order: str
    single_block: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_col: str,
        max_group_rows: int = MAX_UNSPLIT_GROUP_ROWS,
    ) -> "OrderedRows":
        materialized_df, metrics = measure(df)
        if _groups_within_limit(
            max_group_rows, materialized_df, metrics["rows"], group_cols
        ):
            return cls(
                materialized_df.withColumn("_block", F.lit(0)),
                tuple(group_cols),
                order_col,
                single_block=True,
            )
        # Range boundaries are sampled, so materialize the blocks: a retried task must see the same boundaries.
        partitioned_df = materialized_df.repartitionByRange(
            *group_cols, order_col
        ).withColumn("_block", F.spark_partition_id())
        return cls(
            materialize(partitioned_df),
            tuple(group_cols),
            order_col,
            single_block=False,
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop("_block")

    def where(self, condition: str) -> "OrderedRows":
        return replace(self, blocked=self.blocked.where(condition))

    def running(
        self,
        before: RunningAggregates | None = None,
        after: RunningAggregates | None = None,
    ) -> "OrderedRows":
        """Add running aggregates over the group's rows strictly before, or strictly after, each row.

        For an empty window frame, sum returns 0, and min and max return null.
        """
        agg_specs = [
            (name, *aggregate, "ASC") for name, aggregate in (before or {}).items()
        ]
        agg_specs += [
            (name, *aggregate, "DESC") for name, aggregate in (after or {}).items()
        ]
        block_key = (*self.group, "_block")
        df = (
            self.blocked
            if self.single_block
            else attach(self.blocked, self._carried(agg_specs), block_key)
        )
        agg_exprs = [
            _COMBINE_TEMPLATES[function].format(
                f"{function}({value}) {_preceding_rows_window_sql(block_key, self.order, direction)}",
                "NULL" if self.single_block else f"_carried_{name}",
            )
            + f" AS {name}"
            for name, function, value, direction in agg_specs
        ]
        return replace(self, blocked=df.selectExpr(*self.blocked.columns, *agg_exprs))

    def _carried(self, agg_specs: list[tuple[str, str, str, str]]) -> DataFrame:
        """Compute each block's carry-over aggregates from the other blocks of the same group.

        Only a block's first and last groups can span other blocks, so there are at most two rows per block.
        """
        block_totals_df = self.blocked.groupBy(*self.group, "_block").agg(
            *(
                F.expr(f"{function}({value}) AS {name}")
                for name, function, value, _ in agg_specs
            )
        )
        carry_cols = {
            f"_carried_{name}": F.expr(
                f"{function}({name}) {_preceding_rows_window_sql(self.group, '_block', direction)}"
            )
            for name, function, _, direction in agg_specs
        }
        carry_df = block_totals_df.withColumns(carry_cols).select(
            *self.group, "_block", *carry_cols
        )
        return F.broadcast(carry_df.dropna(how="all", subset=list(carry_cols)))


def _groups_within_limit(
    limit: int, df: DataFrame, row_count: int, group_cols: Sequence[str]
) -> bool:
    """Check that no group exceeds ``limit`` rows, using hash bucket counts as an upper bound to keep the shuffle small."""
    if row_count <= limit:
        return True
    bucket = F.pmod(F.xxhash64(F.lit(0), *group_cols), F.lit(20 * row_count // limit))
    return df.groupBy(bucket).count().agg(F.max("count")).first()[0] <= limit


def _preceding_rows_window_sql(
    partition_cols: Sequence[str], order_col: str, direction: str
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition_by} ORDER BY {order_col} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and distinct value, with the total weight ``below``, ``equal`` to and ``above`` it."""
    histogram_df = df.groupBy(*group_cols, value_col).agg(
        F.expr(f"sum({weight}) AS equal")
    )
    ordered = OrderedRows.of(histogram_df, group_cols, value_col)
    return ordered.running(
        before={"below": ("sum", "equal")}, after={"above": ("sum", "equal")}
    ).rows


def ranked_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate ``compute_value_ranks`` output to the smallest value whose cumulative share is at least ``quantile``."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE below + equal >= {quantile} * (below + equal + above))"
    )


def ranked_median(value_col: str) -> Column:
    """Aggregate ``compute_value_ranks`` output to the median, averaging the two middle values for even counts."""
    lower = f"min({value_col}) FILTER (WHERE below + equal >= above)"
    upper = f"max({value_col}) FILTER (WHERE above + equal >= below)"
    return F.expr(f"cast({lower} + {upper} AS double) / 2")


def top_n_rows(df: DataFrame, n: int, *order_cols: Column) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``place``. Each task keeps only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(n).select(row_number.alias("place"), "*")
