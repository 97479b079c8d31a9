"""Summarize a query result as text and choose a chart for it, aggregating over all of its rows."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType

from gridpanel.assistant.writers import AGGREGATES
from gridpanel.functions.statistics import (
    IMBALANCE_RATIO,
    direction,
    correlation_strength,
)

TIME_COLUMNS = ("year", "month")
GROUP_SIZE_COLUMNS = ("num_states", "state_count")
# Grouped bar charts become unreadable with more bars per group than this.
MAX_BARS_PER_GROUP = 12


@dataclass(frozen=True)
class _Roles:
    """Result columns grouped by role, as inferred from their names and data types."""

    times: list[str]
    categories: list[str]
    values: list[str]
    coefficients: list[str]
    sizes: list[str]

    @classmethod
    def of(cls, result_df: DataFrame) -> "_Roles":
        roles = cls([], [], [], [], [])
        for field in result_df.schema:
            if field.name in TIME_COLUMNS or isinstance(field.dataType, DateType):
                roles.times.append(field.name)
            elif isinstance(field.dataType, StringType | BooleanType):
                roles.categories.append(field.name)
            elif field.name in GROUP_SIZE_COLUMNS:
                roles.sizes.append(field.name)
            elif isinstance(field.dataType, NumericType):
                (
                    roles.coefficients if "corr" in field.name.lower() else roles.values
                ).append(field.name)
        return roles


def findings(result_df: DataFrame) -> DataFrame:
    """Summarize a result in one row with its ``row_count``, a text ``answer`` and a recommended ``chart``.

    The chart type is ``line``, ``bar``, ``grouped_bar``, ``scatter`` or ``none``, returned with the columns to plot.
    """
    roles = _Roles.of(result_df)
    sentences = [
        *(_describe_values(name, roles) for name in roles.values),
        *(_describe_correlation(name, roles) for name in roles.coefficients),
        *(_build_imbalance_warning(result_df, name, roles) for name in roles.sizes[:1]),
    ]
    row_count = F.count("*")
    description = F.coalesce(
        F.nullif(F.concat_ws(" ", *sentences), F.lit("")),
        F.format_string("%d rows match.", row_count),
    )
    answer = F.when(row_count == 0, "No rows match.").otherwise(description)
    findings_df = result_df.select(
        row_count.alias("row_count"),
        answer.alias("answer"),
        _choose_chart(roles).alias("chart"),
    )
    return findings_df.select("row_count", "answer", "chart.*")


def unpivot_result(result_df: DataFrame) -> DataFrame:
    """Unpivot a result into ``label`` and ``value`` rows, labeled by category, time and (if several) measure."""
    roles = _Roles.of(result_df)
    value_columns = roles.values + roles.coefficients or roles.sizes
    measures = [
        re.sub(f"^({'|'.join(prefix for _, prefix in AGGREGATES.values())})", "", name)
        for name in value_columns
    ]
    titles = (
        [None]
        if len(value_columns) < 2
        else measures if len(set(measures)) == len(value_columns) else value_columns
    )

    def build_labeled_value(value: Column, title: str | None) -> Column:
        label = F.nullif(
            F.concat_ws(
                ", ", F.expr(f"nullif({_build_row_label_sql(roles)}, '')"), F.lit(title)
            ),
            F.lit(""),
        )
        return F.struct(label.alias("label"), value.cast("double").alias("value"))

    values = [F.col(_quote_identifier(name)) for name in value_columns] or [F.lit(None)]
    return result_df.select(
        F.inline(F.array(*map(build_labeled_value, values, titles)))
    )


def _build_row_label_sql(roles: _Roles) -> str:
    """Build a SQL expression that labels a row by its category and time columns, such as 'TX, 2023-7'."""
    time_sql = f"nullif(concat_ws('-'{''.join(f', {_quote_identifier(name)}' for name in roles.times)}), '')"
    return f"concat_ws(', ', {', '.join([*map(_quote_identifier, roles.categories), time_sql])})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _format_number(sql: str) -> Column:
    return F.format_number(F.expr(sql), 2)


def _format_extreme_label(aggregate: str, name: str, roles: _Roles) -> Column:
    """Return the parenthesized label of a column's ``min`` or ``max`` row; empty if the result has no dimensions."""
    if not roles.categories + roles.times:
        return F.lit("")
    quoted_name = _quote_identifier(name)
    extreme_row = F.expr(
        f"{aggregate}(struct({quoted_name}, {_build_row_label_sql(roles)} AS place)) FILTER (WHERE {quoted_name} IS NOT NULL)"
    )
    return F.format_string(" (%s)", extreme_row["place"])


def _describe_values(name: str, roles: _Roles) -> Column:
    min_sql = f"min({_quote_identifier(name)})"
    max_sql = f"max({_quote_identifier(name)})"
    display_name = F.lit(name.replace("_", " "))
    range_args = (
        _format_number(min_sql),
        _format_extreme_label("min", name, roles),
        _format_number(max_sql),
        _format_extreme_label("max", name, roles),
    )
    return (
        F.when(
            F.expr(f"{min_sql} < {max_sql}"),
            F.format_string(
                "The %s ranges from %s%s to %s%s.", display_name, *range_args
            ),
        )
        .when(
            F.expr(f"count({_quote_identifier(name)}) = 1"),
            F.format_string("The %s is %s%s.", display_name, *range_args[:2]),
        )
        .when(
            F.expr(f"{min_sql} = {max_sql}"),
            F.format_string("The %s is %s.", display_name, _format_number(min_sql)),
        )
        .otherwise(F.format_string("There is no data on the %s.", display_name))
    )


def _describe_correlation(name: str, roles: _Roles) -> Column:
    min_sql = f"min({_quote_identifier(name)})"
    max_sql = f"max({_quote_identifier(name)})"

    def format_coefficient(sql: str) -> Column:
        return F.format_string(
            "%s, %s and %s",
            _format_number(sql),
            correlation_strength(sql),
            direction(sql),
        )

    range_args = (
        format_coefficient(min_sql),
        _format_extreme_label("min", name, roles),
        format_coefficient(max_sql),
        _format_extreme_label("max", name, roles),
    )
    return (
        F.when(
            F.expr(f"{min_sql} < {max_sql}"),
            F.format_string("The correlation ranges from %s%s, to %s%s.", *range_args),
        )
        .when(
            F.expr(f"{min_sql} = {max_sql}"),
            F.format_string("The correlation is %s.", format_coefficient(min_sql)),
        )
        .otherwise("No correlation can be computed from these rows.")
    )


def _build_imbalance_warning(
    result_df: DataFrame, size_column: str, roles: _Roles
) -> Column:
    """Build a warning for when the groups compared within any one period have very different state counts."""
    grouped = result_df.where(F.col(size_column) > 0).groupBy(
        *map(_quote_identifier, roles.times if roles.categories else ())
    )
    imbalance_df = grouped.agg(
        (F.max(size_column) >= IMBALANCE_RATIO * F.min(size_column)).alias("uneven")
    ).select(F.bool_or("uneven"))
    warning = f"Some groups have at least {IMBALANCE_RATIO} times the states of others, so compare them with care."
    return F.when(imbalance_df.scalar(), warning)


def _choose_chart(roles: _Roles) -> Column:
    def build_chart(
        chart_type: str,
        x: list[str] | None = None,
        y: str | None = None,
        group: str | None = None,
    ) -> Column:
        fields = {
            "chart": chart_type,
            "chart_x": x and ", ".join(x),
            "chart_y": y,
            "chart_group": group,
        }
        return F.struct(
            *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
        )

    def count_distinct(columns: list[str]) -> Column:
        return F.count_distinct(F.struct(*map(_quote_identifier, columns)))

    row_count = F.count("*")
    dimensions = roles.times + roles.categories
    y_columns = roles.values + roles.coefficients
    chart = F.when(row_count < 2, build_chart("none"))
    fallback_chart = (
        build_chart("scatter", roles.values[:1], roles.values[1])
        if len(roles.values) > 1
        else build_chart("none")
    )
    if y_columns and dimensions and not (roles.coefficients and len(roles.values) > 1):
        has_unique_keys = count_distinct(dimensions) == row_count
        if not roles.categories:
            chart = chart.when(
                has_unique_keys, build_chart("line", roles.times, y_columns[0])
            )
        else:
            *x_columns, group = dimensions
            chart = chart.when(
                count_distinct([group]) == row_count,
                build_chart("bar", [group], y_columns[0]),
            )
            if x_columns and x_columns == roles.times:
                chart = chart.when(
                    has_unique_keys & (count_distinct([group]) == 1),
                    build_chart("line", x_columns, y_columns[0]),
                )
            if len(x_columns) == 1:
                within_bar_limit = count_distinct([group]) <= MAX_BARS_PER_GROUP
                chart = chart.when(
                    has_unique_keys & within_bar_limit,
                    build_chart("grouped_bar", x_columns, y_columns[0], group),
                )
    return chart.otherwise(fallback_chart)
