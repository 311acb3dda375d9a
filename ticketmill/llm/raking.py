"""Iterative proportional fitting of sampling rates to token targets on several margins at once.

A *cell* is one combination of values, such as a source, a language and a topic. Each sweep iterates
over the margins and scales the weights of each value's cells by its target over its expected tokens.
A cell contributes its tokens times its weight, capped at its token count, so a shortfall in one cell
is made up by the value's other cells. Infeasible targets are approximated for ``max_sweeps`` sweeps.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.joins import join_dimension
from ticketmill.storage import materialize, materialize_and_count

log = logging.getLogger(__name__)

# Clip weights to [1 / MAX_WEIGHT, MAX_WEIGHT] so that infeasible targets can't make them diverge.
MAX_WEIGHT = 1e12


def rake(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
    local_cells: int = 200_000,
) -> DataFrame:
    """Return ``cell`` and ``probability`` for ``cells``, which have ``cell``, ``tokens`` and margins.

    ``targets`` maps each margin to a table of its values and their ``target`` token counts. The fit
    converges when all targets are met within the relative ``tolerance``. Up to ``local_cells`` cells
    are fitted on the driver; larger inputs run the same algorithm in Spark.
    """
    for margin, margin_targets in targets.items():
        cells = join_dimension(
            cells, margin_targets.toDF(margin, f"{margin}_target"), margin
        )
    cells, n_cells = materialize_and_count(cells)
    fit = _fit_locally if n_cells <= local_cells else _fit_in_spark
    probabilities, converged = fit(cells, list(targets), tolerance, max_sweeps)
    if not converged:
        log.warning(
            "the corpus cannot meet all targets at this size; the mix approaches them"
        )
    return probabilities


def _fit_locally(
    cells: DataFrame, margins: list[str], tolerance: float, max_sweeps: int
) -> tuple[DataFrame, bool]:
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    weights = np.ones(len(table))
    margin_codes = {
        name: table[name].combine_chunks().dictionary_encode().indices
        for name in margins
    }
    exceeds_tolerance = True
    for _ in range(max_sweeps):
        exceeds_tolerance = False
        for margin in margins:
            codes = margin_codes[margin].to_numpy()
            target = table[f"{margin}_target"].to_numpy()
            expected_tokens = np.bincount(codes, tokens * np.minimum(weights, 1))[codes]
            factor = np.divide(
                target,
                expected_tokens,
                out=np.ones(len(table)),
                where=expected_tokens > 0,
            )
            weights = np.clip(weights * factor, 1 / MAX_WEIGHT, MAX_WEIGHT) * (
                target > 0
            )
            exceeds_tolerance |= bool((np.abs(factor - 1) > tolerance).any())
        if not exceeds_tolerance:
            break
    probabilities = pa.table(
        {"cell": table["cell"], "probability": np.minimum(weights, 1)}
    )
    return cells.sparkSession.createDataFrame(probabilities), not exceeds_tolerance


def _fit_in_spark(
    cells: DataFrame, margins: list[str], tolerance: float, max_sweeps: int
) -> tuple[DataFrame, bool]:
    input_cols = cells.columns
    cells = cells.withColumn("weight", lit(1.0))
    clipped_weight = (
        f"least({MAX_WEIGHT}D, greatest({1 / MAX_WEIGHT}D, weight * factor))"
    )
    exceeds_tolerance = True
    for _ in range(max_sweeps):
        exceeds_tolerance = False
        for margin in margins:
            expected_tokens = cells.groupBy(margin).agg(
                *aliased_columns(supply="sum(tokens * least(weight, 1))")
            )
            scaled = (
                join_dimension(cells, materialize(expected_tokens), margin)
                .withColumn(
                    "factor", expr(f"if(supply > 0, {margin}_target / supply, 1)")
                )
                .selectExpr(
                    *input_cols,
                    "factor",
                    f"if({margin}_target > 0, {clipped_weight}, 0) AS weight",
                )
            )
            cells, n_unconverged = materialize_and_count(
                scaled, f"abs(factor - 1) > {tolerance}"
            )
            exceeds_tolerance |= n_unconverged > 0
        if not exceeds_tolerance:
            break
    return (
        cells.selectExpr("cell", "least(weight, 1) AS probability"),
        not exceeds_tolerance,
    )
