"""Balanced sampling by the cube method (Deville and Tillé, 2004), stratified and in blocks (Chauvet, 2009).

The flight phase is a random walk on the inclusion probabilities, restricted to directions that preserve the balancing
totals. It ends when at most one fractional probability per total remains. Every step has zero mean, so each unit keeps
its probability of being selected. The blocks of a stratum run in parallel, and their undecided units are pooled for
another flight phase. The landing phase resolves the last few units by dropping the constraints one at a time.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize_observed

EPSILON = 1e-9
MAX_ATTEMPTS = 32


def draw_balanced_sample(
    units: DataFrame, balance_cols: Sequence[str], block_units: int = 2048
) -> DataFrame:
    """Round each unit's ``chance`` to 0 or 1, preserving the chance-weighted sums of ``balance_cols`` per ``stratum``.

    The constraint on the first column is dropped last. Units also need ``lot``, a hash of their identity that seeds all
    randomness, and two stratum-level columns: ``units``, the stratum size, and ``slack``, the tolerance on the first
    total. A final block that exceeds the tolerance is resampled, eventually with fewer constraints, and the sample
    with the smallest error is used. This biases the inclusion probabilities, but only in strata so small that a single
    unit can exceed the tolerance.
    """
    merge_factor = block_units // len(balance_cols)
    if merge_factor < 2:
        raise ValueError("a block must hold what two blocks leave undecided")

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("lot")
        probs = block["chance"].to_numpy()
        values = np.stack(
            [block[name].to_numpy() for name in balance_cols], axis=1
        ).astype(float)
        rng = np.random.default_rng(
            [abs(block["lot"][0].as_py()), block["blocks"][0].as_py()]
        )
        if block["blocks"][0].as_py() > 1:
            probs = run_flight_phase(probs, values, rng)
        else:
            probs = _draw_within_tolerance(
                block["slack"][0].as_py(), probs, values, rng
            )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", [probs]
        )

    num_blocks = F.ceil(F.col("units") / block_units)
    undecided = units.withColumns(
        {"blocks": num_blocks, "block": F.pmod("lot", num_blocks)}
    )
    is_undecided = ~F.col("chance").isin(0.0, 1.0)
    decided_dfs = []
    while True:
        sampled = undecided.groupBy("stratum", "block").applyInArrow(
            sample_block, undecided.schema.toNullable()
        )
        sampled, metrics = materialize_observed(sampled, count=F.count_if(is_undecided))
        decided_dfs.append(sampled.filter(~is_undecided).drop("blocks", "block"))
        if not metrics["count"]:
            return reduce(DataFrame.union, decided_dfs)
        merged_block_cols = {
            "blocks": F.ceil(F.col("blocks") / merge_factor),
            "block": F.floor(F.col("block") / merge_factor),
        }
        undecided = sampled.filter(is_undecided).withColumns(merged_block_cols)


def run_flight_phase(
    probs: np.ndarray, values: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return probabilities that preserve ``probs @ values``, with at most one fractional entry per ``values`` column.

    Any group with one more unit than there are constraints has a direction that preserves every total. All groups are
    updated at once, each stepping until one of its probabilities reaches 0 or 1.
    """
    probs = probs.copy()
    group_size = values.shape[1] + 1
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) >= group_size:
        groups = undecided[: len(undecided) // group_size * group_size].reshape(
            -1, group_size
        )
        # The last column of a complete QR decomposition lies in the null space of the group's constraints.
        direction = np.linalg.qr(values[groups], mode="complete").Q[:, :, -1]
        current = probs[groups]
        max_forward = _max_step_size(current, direction)
        max_backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(len(groups)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[groups] = np.where(
            np.abs(updated - 0.5) > 0.5 - EPSILON, updated > 0.5, updated
        )
    return probs


def draw_cube_sample(
    probs: np.ndarray, values: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, then the landing phase, which drops the constraints from last to first."""
    for num_constraints in reversed(range(values.shape[1] + 1)):
        probs = run_flight_phase(probs, values[:, :num_constraints], rng)
    return probs


def _draw_within_tolerance(
    tolerance: float, probs: np.ndarray, values: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    def balance_error(sample: np.ndarray) -> float:
        return abs((sample - probs) @ values[:, 0])

    samples = []
    for num_constraints in np.repeat(range(values.shape[1], 0, -1), MAX_ATTEMPTS):
        samples.append(draw_cube_sample(probs, values[:, :num_constraints], rng))
        if balance_error(samples[-1]) <= tolerance:
            break
    return min(samples, key=balance_error)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each group can take along its direction before a probability reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )
