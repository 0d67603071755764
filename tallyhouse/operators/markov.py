"""Solver for absorbing Markov chains of any size, using sparse block elimination.

Matrices are DataFrames in coordinate format (``row``, ``col``, ``value``), and states are non-null strings. Each pass
eliminates the lowest-degree states and replaces paths through them with direct transitions. Back substitution then
computes the inverse of ``I - transitions`` only on the transposed sparsity pattern (Takahashi's equations), which is
enough to obtain its diagonal. Storage therefore scales with the transitions and their fill-in, rather than
quadratically with the number of states.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.running import row_position, with_window_measures
from tallyhouse.sources.scratch import IterationCheckpointer, materialize

STATES_PER_BLOCK = 1024
"""Maximum number of states that one task eliminates at a time."""

_MATRIX_COLUMNS = ["row", "col", "value"]


def expected_visits(
    transitions: DataFrame,
    states: DataFrame,
    goal: str,
    block_size: int = STATES_PER_BLOCK,
) -> DataFrame:
    """For a walk from each ``state``, return its expected ``visits`` to that state and its ``goal_chance``.

    ``goal_chance`` is the probability of reaching ``goal``. ``transitions`` holds the transition probabilities. A walk
    ends at ``goal``, or with whatever probability mass is missing from a state's row. ``states`` lists every ``state``
    except the goal.
    """
    chain_checkpointer = IterationCheckpointer()
    solved_passes = []
    # Add a zero-probability transition from the goal to every state so the goal's column of the inverse is computed.
    chain = chain_checkpointer.store(
        transitions.select(_MATRIX_COLUMNS).union(
            states.select(F.lit(goal), "state", F.lit(0.0))
        )
    )
    while not chain.where(F.col("col") != goal).isEmpty():
        blocks = materialize(_select_independent_blocks(chain, goal, block_size))
        for axis in ("row", "col"):
            chain = skew_aware_join(
                chain, blocks.toDF(axis, f"{axis}_block"), axis, "left"
            )
        chain = chain.select(
            *_MATRIX_COLUMNS,
            "row_block",
            "col_block",
            F.coalesce("row_block", "col_block").alias("block"),
        )
        solved = materialize(_solve_blocks(chain.where(F.col("block").isNotNull())))
        solved_passes.append(solved)
        inbound = chain.where(
            F.col("row_block").isNull() & F.col("col_block").isNotNull()
        ).select(_MATRIX_COLUMNS)
        paths = skew_aware_join(
            _as_left_operand(inbound),
            _as_right_operand(_select_matrix(solved, "leaving")),
            "via",
        )
        chain = chain_checkpointer.store(
            _sum_entries(
                chain.where(F.col("block").isNull())
                .select(_MATRIX_COLUMNS)
                .union(_multiply_entries(paths))
            )
        )

    inverse_checkpointer = IterationCheckpointer()
    inverse = (
        transitions.sparkSession.range(1)
        .select(F.lit(goal), F.lit(goal), F.lit(1.0))
        .toDF(*_MATRIX_COLUMNS)
    )
    for solved in reversed(solved_passes):
        inverse = inverse_checkpointer.store(_back_substitute(inverse, solved))
    value = F.col("value")
    return (
        inverse.where(F.col("row") != goal)
        .groupBy(F.col("row").alias("state"))
        .agg(
            F.sum(F.when(F.col("col") == F.col("row"), value)).alias("visits"),
            F.sum(F.when(F.col("col") == goal, value).otherwise(0.0)).alias(
                "goal_chance"
            ),
        )
    )


def _select_independent_blocks(
    chain: DataFrame, goal: str, block_size: int
) -> DataFrame:
    """Return each ``state`` to eliminate next and its ``block``, such that no transition connects two blocks.

    States are assigned to blocks in ascending order of degree. Those with a neighbour in an earlier block are deferred.
    """
    endpoints = chain.select(F.explode(F.array("row", "col")).alias("state")).where(
        F.col("state") != goal
    )
    ranked = with_window_measures(
        endpoints.groupBy("state").count(),
        [],
        ["count", F.xxhash64("state"), "state"],
        rank=row_position(),
    )
    blocks = ranked.select("state", F.ceil(F.col("rank") / block_size).alias("block"))
    for axis in ("row", "col"):
        chain = skew_aware_join(chain, blocks.toDF(axis, f"{axis}_block"), axis)
    later_state = F.when(
        F.col("row_block") > F.col("col_block"), F.col("row")
    ).otherwise(F.col("col"))
    deferred = (
        chain.where(F.col("row_block") != F.col("col_block"))
        .select(later_state.alias("state"))
        .distinct()
    )
    return blocks.join(deferred, "state", "left_anti")


def _solve_blocks(transitions: DataFrame) -> DataFrame:
    """Return three sparse matrices, tagged by ``part``, for walks that stop on leaving their block.

    ``leaving`` holds each state's exit probabilities. ``entering`` holds the expected visits after an inbound
    transition. ``within`` holds the expected visits from each state to itself and to its direct predecessors.
    """

    # A nested function is serialized with the job, so the executors don't need this package installed.
    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        row_in_block = block["row_block"].notna()
        col_in_block = block["col_block"].notna()
        state_index = pd.Index(block["col"][col_in_block].unique())
        rows, cols = (
            state_index.get_indexer(block[axis][row_in_block & col_in_block])
            for axis in ("row", "col")
        )
        matrix = np.eye(len(state_index))
        output_mask = np.eye(len(state_index), dtype=bool)
        matrix[rows, cols] -= block["value"][row_in_block & col_in_block].to_numpy()
        output_mask[cols, rows] = True
        visits = np.linalg.inv(matrix)
        rows, cols = np.nonzero(output_mask)
        parts = [
            pd.DataFrame(
                {
                    "part": "within",
                    "row": state_index[rows],
                    "col": state_index[cols],
                    "value": visits[rows, cols],
                }
            )
        ]

        for part, boundary_edges, inner_axis, outer_axis, visit_matrix in (
            ("leaving", block[~col_in_block], "row", "col", visits),
            ("entering", block[~row_in_block], "col", "row", visits.T),
        ):
            positions = state_index.get_indexer(boundary_edges[inner_axis])
            probs = boundary_edges["value"].to_numpy()
            for neighbour, edge_indices in boundary_edges.groupby(
                outer_axis
            ).indices.items():
                submatrix = visit_matrix[:, positions[edge_indices]]
                nonzero = submatrix.any(axis=1)
                entries = {
                    "part": part,
                    inner_axis: state_index[nonzero],
                    outer_axis: neighbour,
                    "value": submatrix[nonzero] @ probs[edge_indices],
                }
                parts.append(pd.DataFrame(entries))
        return pd.concat(parts)

    return transitions.groupBy("block").applyInPandas(
        solve_block, "part string, row string, col string, value double"
    )


def _back_substitute(inverse: DataFrame, solved: DataFrame) -> DataFrame:
    """Extend the known entries of the inverse to the states eliminated in one pass."""
    within, leaving, entering = (
        _select_matrix(solved, part) for part in ("within", "leaving", "entering")
    )
    # Join each path through an eliminated state to the known expected visits from its exit back to its origin.
    path_segments = entering.toDF("origin", "state", "entering"), leaving.toDF(
        "state", "exit", "leaving"
    )
    paths = skew_aware_join(
        skew_aware_join(*path_segments, "state"),
        inverse.toDF("exit", "origin", "value"),
        ["exit", "origin"],
    )
    outbound = materialize(
        _sum_entries(paths.select("state", "origin", F.col("leaving") * F.col("value")))
    )
    inbound = _sum_entries(
        paths.select("exit", "state", F.col("value") * F.col("entering"))
    )
    reentry_paths = (
        within.drop("value")
        .join(_as_right_operand(entering), "col")
        .join(_as_left_operand(outbound), ["row", "via"])
    )
    return (
        inverse.union(outbound)
        .union(inbound)
        .union(_sum_entries(within.union(_multiply_entries(reentry_paths))))
    )


def _select_matrix(solved: DataFrame, part: str) -> DataFrame:
    return solved.where(F.col("part") == part).select(_MATRIX_COLUMNS)


def _as_left_operand(matrix: DataFrame) -> DataFrame:
    return matrix.toDF("row", "via", "first")


def _as_right_operand(matrix: DataFrame) -> DataFrame:
    return matrix.toDF("via", "col", "second")


def _multiply_entries(paths: DataFrame) -> DataFrame:
    return paths.select("row", "col", F.col("first") * F.col("second"))


def _sum_entries(terms: DataFrame) -> DataFrame:
    return (
        terms.toDF(*_MATRIX_COLUMNS)
        .groupBy("row", "col")
        .agg(F.sum("value").alias("value"))
    )
