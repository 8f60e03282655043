"""Odds ratios of driver death for six risk factors, each adjusted for the other five."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.operators.grouping import merge_flags
from crashlens.operators.joins import lookup_join
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables, create_local_dataframe

PERSON_TERMS = {
    "airbag_not_deployed": cond.airbag_not_deployed,
    "unbelted": cond.is_unbelted,
    "alcohol": cond.tested_positive,
    "male": cond.is_male,
}
UNIT_TERMS = {
    "heavy_damage": cond.is_heavily_damaged,
    "two_wheeler": cond.is_two_wheeler,
}
TERMS = ("intercept", *PERSON_TERMS, *UNIT_TERMS)

MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-10

_RESULT_SCHEMA = "term string, odds_ratio double, examples bigint"


def compute_odds_ratios(tables: CrashTables) -> DataFrame:
    """Return each term's ``odds_ratio`` and ``examples`` count; empty unless both outcomes occur.

    The model is a logistic regression with an L2 penalty of half the sum of squared coefficients,
    excluding the intercept. :func:`build_contingency_table` provides the sufficient statistics, so
    one pass over the data gives the exact optimum.
    """
    table = build_contingency_table(tables)
    cells = np.array(table.collect(), dtype=np.int64).reshape(-1, len(TERMS) + 2)
    design_matrix = cells[:, :-2]
    drivers = cells[:, -2]
    deaths = cells[:, -1]
    if not 0 < deaths.sum() < drivers.sum():
        return create_local_dataframe(table.sparkSession, [], _RESULT_SCHEMA)
    odds_ratios = np.exp(_fit(design_matrix, drivers, deaths))
    rows = zip(
        TERMS, odds_ratios.tolist(), (drivers @ design_matrix).tolist(), strict=True
    )
    return create_local_dataframe(table.sparkSession, rows, _RESULT_SCHEMA)


def build_contingency_table(tables: CrashTables) -> DataFrame:
    """Count ``drivers`` and ``deaths`` for each combination of terms (at most 64 rows)."""
    drivers = tables.distinct(
        "primary_person",
        *UNIT_KEY,
        cond.is_killed().alias("died"),
        *(predicate().alias(term) for term, predicate in PERSON_TERMS.items()),
        where=cond.is_driver() & F.isnotnull("death_cnt"),
    )
    units = (
        tables.stored("units")
        .select(
            *UNIT_KEY,
            *(predicate().alias(term) for term, predicate in UNIT_TERMS.items()),
        )
        .filter(F.greatest(*UNIT_TERMS))
    )
    return (
        lookup_join(drivers, merge_flags([units], UNIT_KEY), UNIT_KEY, "left")
        .withColumn("intercept", F.lit(True))
        .groupBy(*(F.when(F.col(term), 1).otherwise(0).alias(term) for term in TERMS))
        .agg(F.count("*").alias("drivers"), F.count_if("died").alias("deaths"))
    )


def _fit(
    design_matrix: np.ndarray, drivers: np.ndarray, deaths: np.ndarray
) -> np.ndarray:
    """Fit the coefficients with Newton's method, damping each step to prevent overshooting."""
    penalty = np.diag([0.0] + [1.0] * (len(TERMS) - 1))
    coefficients = np.zeros(len(TERMS))
    for _ in range(MAX_NEWTON_STEPS):
        risk = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (drivers * risk - deaths) + penalty @ coefficients
        hessian = (
            design_matrix.T * drivers * risk * (1 - risk)
        ) @ design_matrix + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(design_matrix @ step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return coefficients
