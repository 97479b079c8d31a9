"""Expressions over the six generation columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpanel.schemas import FUELS, GENERATION_MEASURES

FOSSIL_FUELS = ("natural_gas", "coal")
RENEWABLE_FUELS = ("solar", "wind", "hydro")


def sum_fuel_generation(*fuels: str) -> Column:
    """Sum generation across the given fuels, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce(generation_{fuel}, 0)" for fuel in fuels))


def has_generation() -> Column:
    """Return whether any generation column is non-null."""
    return F.coalesce(*GENERATION_MEASURES).isNotNull()


def fuel_totals() -> list[Column]:
    """Sum each generation column, keeping its name and leaving enough decimal precision to add the totals together."""
    return [
        F.expr(f"cast(sum({column}) AS decimal(32,3)) AS {column}")
        for column in GENERATION_MEASURES
    ]


def leading_fuel() -> Column:
    """Return the fuel with the highest generation, breaking ties by column order, or null if all values are null."""
    when_clauses = " ".join(f"WHEN generation_{fuel} THEN '{fuel}'" for fuel in FUELS)
    return F.expr(f"CASE greatest({', '.join(GENERATION_MEASURES)}) {when_clauses} END")
