"""Generate SQL from a natural-language question, using either a language model or phrase matching."""

import re
from collections.abc import Callable

from gridpanel.assistant.phrases import (
    ParsedQuestion,
    UnansweredQuestionError,
    parse_question,
)
from gridpanel.schemas import (
    FUELS,
    GENERATION_MEASURES,
    MEASURES,
    MONTH_KEY,
    SUMMARY_DESCRIPTIONS,
)
from gridpanel.sources.stored import SUMMARY_TABLE

# Sends a prompt to a language model and returns its response.
LanguageModel = Callable[[str], str]

# SQL template and output column prefix for each aggregate. Decimal means are exact up to the final rounding.
AGGREGATES = {
    "avg": ("double(avg(cast({} AS decimal(38,18))))", "mean_"),
    "sum": ("sum({})", "sum_of_"),
    "max": ("max({})", "maximum_"),
    "min": ("min({})", "minimum_"),
}
_COUNT_EXPRESSIONS = {
    "months": "count(*) AS number_of_months",
    "states": "count(DISTINCT state) AS number_of_states",
}


def pearson_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation that returns null instead of failing if either column is constant."""
    ratio = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {ratio}, NULL)"


def generate_sql_with_model(question: str, model: LanguageModel) -> str:
    """Generate SQL for a question using a language model."""
    column_descriptions = "\n".join(
        f"  {name}: {SUMMARY_DESCRIPTIONS[name]}" for name in (*MONTH_KEY, *MEASURES)
    )
    response = model(
        f"The Spark SQL table {SUMMARY_TABLE} has a row per place and month, with these columns:\n{column_descriptions}\n\n"
        "Reply with the one SELECT statement that answers the question below.\n"
        "If the table cannot answer all of it, reply with REFUSED: and the cause.\n"
        "Use LIMIT only if the question says how many rows it wants.\n"
        "When comparing groups of states, count each group's distinct states as num_states.\n"
        f"Measure a relation between x and y as {pearson_sql('x', 'y')} AS correlation_coefficient;\n"
        f"to show it beside the single x and y values, compute it in a scalar subquery.\n\n{question}"
    ).strip()
    if response.startswith("REFUSED:"):
        raise UnansweredQuestionError(response.removeprefix("REFUSED:").strip())
    code_block = re.search(r"```(?:sql)?(.*?)```", response, re.DOTALL | re.IGNORECASE)
    return code_block.group(1).strip() if code_block else response


def generate_sql_from_keywords(question: str, is_place: Callable[[str], bool]) -> str:
    """Generate SQL for a question by phrase matching.

    Two-letter uppercase tokens are treated as state codes. Longer ones could be units, so ``is_place`` validates them.
    """
    parsed = parse_question(question)
    if unknown_places := [
        code for code in parsed.places if len(code) > 2 and not is_place(code)
    ]:
        raise UnansweredQuestionError(
            f"The summary has no place called {', '.join(unknown_places)}."
        )
    query_type = parsed.figures[0]
    group_by_sql = ", ".join(parsed.groups)
    non_null_columns = parsed.groups + (
        parsed.measures if query_type == "corr" or parsed.first is not None else []
    )
    conditions = parsed.conditions + [
        f"{name} IS NOT NULL" for name in non_null_columns
    ]
    from_where_sql = f"FROM {_build_from_clause(parsed.groups)}" + (
        f" WHERE {' AND '.join(conditions)}" if conditions else ""
    )
    select_list = ", ".join([*MONTH_KEY, *parsed.measures])

    if query_type == "corr" and not group_by_sql:
        coefficient_sql = f"(SELECT {pearson_sql(*parsed.measures)} {from_where_sql}) AS correlation_coefficient"
        return f"SELECT {select_list}, {coefficient_sql} {from_where_sql}"
    if query_type == "rows":
        return f"SELECT {select_list} {from_where_sql}{_build_order_by_clause(parsed, parsed.measures[0], ', '.join(MONTH_KEY))}"
    sql = f"SELECT {', '.join(parsed.groups + _build_aggregate_expressions(parsed))} {from_where_sql}"
    return (
        f"{sql} GROUP BY {group_by_sql}{_build_order_by_clause(parsed, str(len(parsed.groups) + 1), group_by_sql)}"
        if group_by_sql
        else sql
    )


def _build_aggregate_expressions(parsed: ParsedQuestion) -> list[str]:
    if parsed.figures[0] in _COUNT_EXPRESSIONS:
        return [_COUNT_EXPRESSIONS[parsed.figures[0]]]
    if parsed.figures == ["corr"]:
        expressions = [f"{pearson_sql(*parsed.measures)} AS correlation_coefficient"]
    else:
        aggregate_specs = [
            (*AGGREGATES[aggregate], name)
            for aggregate in parsed.figures
            for name in parsed.measures
        ]
        expressions = [
            f"{template.format(name)} AS {prefix}{name}"
            for template, prefix, name in aggregate_specs
        ]
    needs_state_count = parsed.groups and "state" not in parsed.groups
    return (
        [*expressions, "count(DISTINCT state) AS num_states"]
        if needs_state_count
        else expressions
    )


def _build_order_by_clause(
    parsed: ParsedQuestion, rank_column: str, key_columns: str
) -> str:
    if parsed.first is None:
        return f" ORDER BY {key_columns}"
    return f" ORDER BY {rank_column} {parsed.direction}, {key_columns} LIMIT {parsed.first}"


def _build_from_clause(group_columns: list[str]) -> str:
    if "generation_profile" not in group_columns:
        return SUMMARY_TABLE
    max_generation_sql = (
        f"greatest({', '.join(f'sum({name})' for name in GENERATION_MEASURES)})"
    )
    when_clauses = " ".join(
        f"WHEN sum(generation_{fuel}) THEN '{fuel}'" for fuel in FUELS
    )
    profile_sql = f"CASE {max_generation_sql} {when_clauses} ELSE 'unknown' END AS generation_profile"
    return f"{SUMMARY_TABLE} JOIN (SELECT state, {profile_sql} FROM {SUMMARY_TABLE} GROUP BY state) USING (state)"
