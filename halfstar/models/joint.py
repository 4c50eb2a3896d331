"""Fit all biases jointly by solving the ridge regression that one pass of group means only approximates.

The solver minimises ``sum(error^2) + sum(lam * bias^2)`` with the mean held fixed. The unknowns form two sides: item
and item-year biases, and user and user-genre biases. With one side fixed, the other has a closed-form optimum per item
or user, so the sides are solved by alternating least squares and the model stays fully distributed. The ratings are
partitioned once into ``RatingBlocks``, so an iteration shuffles only biases and their sums, and stores one number per
item and year.

Plain alternation converges slowly in one direction: raising all item biases and lowering all user biases by the same
amount changes no prediction. The optimal shift has a closed form and is applied in each iteration, which halves the
number of iterations.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.errors import NotConvergedError
from halfstar.models.bias_model import BiasModel, FitMethod
from halfstar.models.blocks import (
    ITEMS,
    NO_CELL,
    PACKET_SCHEMA,
    USERS,
    CellBlock,
    RatingBlocks,
)
from halfstar.models.fitting import BiasFit
from halfstar.models.terms import ITEM, ITEM_YEAR, USER, USER_GENRE, Shrinkage
from halfstar.operators.summaries import MIN_GENRE_COUNT
from halfstar.sources.scratch import ScratchFolder, get_current_scope, materialize

logger = logging.getLogger(__name__)

# Bits of precision that shuffled biases keep beyond the remaining error. Further bits are incompressible noise.
HEADROOM_BITS = 30

_SOLVED_SCHEMA = "owner long, cell long, n long, bias double"


@dataclass(frozen=True)
class _Side:
    """Solver for one side. Each *owner* (item or user) has ratings in numbered cells (years or supported genres)."""

    mean: float
    owner_lam: float
    cell_lam: float

    def totals(self, block: CellBlock, shift: float | None = None) -> np.ndarray:
        """Return each cell's residual sum after subtracting the mean and the other side's effects.

        Uses the newly received sums or, if ``shift`` is given, the stored sums with that shift applied.
        """
        other_side_sums = (
            block.received()[0] if shift is None else block.kept() - block.n * shift
        )
        return block.total - block.n * self.mean - other_side_sums

    def solve(
        self, block: CellBlock, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bias of each owner and of each cell.

        A cell's bias absorbs ``n / (n + cell_lam)`` of the residual after the owner bias, so the owner's estimate
        weights that cell by the remaining fraction.
        """
        owner_idx = _owner_indices(block)
        cell_factor = np.where(
            block.cell != NO_CELL, block.n / (block.n + self.cell_lam), 0
        )
        weight = 1 - cell_factor
        owner_bias = np.bincount(owner_idx, weight * totals) / (
            np.bincount(owner_idx, weight * block.n) + self.owner_lam
        )
        return owner_bias, cell_factor * (totals / block.n - owner_bias[owner_idx])

    def effects(
        self, block: CellBlock, error: float, shift: float | None = None
    ) -> np.ndarray:
        """Return this side's contribution to predictions in each cell, quantised more finely as ``error`` falls."""
        owner_bias, cell_bias = self.solve(block, self.totals(block, shift))
        step = 2.0 ** (math.frexp(error)[1] - 1 - HEADROOM_BITS)
        return np.rint((owner_bias[_owner_indices(block)] + cell_bias) / step) * step

    def review(self, block: CellBlock, shift: float) -> pa.Table:
        """Return the newly received sums as state to store, with the convergence metrics ``move`` and ``imbalance``.

        ``move`` is the largest change the sums would cause in any single bias. ``imbalance`` is the amount by which
        the other side's penalised owner biases exceed this side's. Because the other side is optimal, its term equals
        the sum of all errors.
        """
        owner_idx = _owner_indices(block)
        totals = self.totals(block, shift)
        new_totals = self.totals(block)
        owner_bias, cell_bias = self.solve(block, totals)
        delta = new_totals - totals
        cell_updates = (
            np.abs(delta) / (block.n + self.cell_lam) * (block.cell != NO_CELL)
        )
        owner_updates = np.abs(np.bincount(owner_idx, delta)) / (
            np.bincount(owner_idx, block.n) + self.owner_lam
        )
        imbalance = (
            new_totals - block.n * (owner_bias[owner_idx] + cell_bias)
        ).sum() - self.owner_lam * owner_bias.sum()
        state = block.keep(block.received()[0]).append_column(
            "move", [[max(cell_updates.max(), owner_updates.max())]]
        )
        return state.append_column("imbalance", [[imbalance]])

    def penalty(self, block: CellBlock) -> pa.Table:
        return pa.table(
            {"penalty": [float(self.owner_lam * len(np.unique(block.owner)))]}
        )

    def biases(self, block: CellBlock, shift: float | None = None) -> pa.Table:
        """Return one row per cell that has a bias, plus one row per owner with ``cell`` set to ``NO_CELL``."""
        owner_bias, cell_bias = self.solve(block, self.totals(block, shift))
        ids, starts = np.unique(block.owner, return_index=True)
        columns = ["owner", "cell", "n", "bias"]
        owners = pa.table(
            [
                ids,
                np.full_like(ids, NO_CELL),
                np.add.reduceat(block.n, starts),
                owner_bias,
            ],
            columns,
        )
        cells = pa.table([block.owner, block.cell, block.n, cell_bias], columns).filter(
            block.cell != NO_CELL
        )
        return pa.concat_tables([owners, cells])


def _owner_indices(block: CellBlock) -> np.ndarray:
    return np.r_[0, np.cumsum(block.owner[1:] != block.owner[:-1])]


def solve_jointly(
    train: DataFrame,
    catalogue: DataFrame | None = None,
    penalties: Shrinkage = Shrinkage(),
    min_genre_count: int = MIN_GENRE_COUNT,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
    on_iteration: Callable[[int, float], None] | None = None,
    fit: BiasFit | None = None,
) -> BiasModel:
    """Fit all four terms or, without a ``catalogue``, only the item and user biases. Ids must be integers.

    Converges when every bias is within ``tolerance`` of its optimum given all the others. ``on_iteration`` is called
    with the iteration number and the largest such distance. Raises ``NotConvergedError`` after ``max_iterations``.
    Pass an existing ``fit`` of the same tables and threshold to reuse its partitioned ratings.
    """
    if min(penalties) <= 0:
        raise ValueError(
            "penalties must be positive, or the regression has no unique solution"
        )
    fit = fit or BiasFit(train, catalogue, min_genre_count)
    if catalogue is None:
        folder = get_current_scope() or ScratchFolder(train.sparkSession)
        blocks = RatingBlocks(
            train.withColumn("year_rated", lit(NO_CELL)),
            fit.n_train,
            fit.items,
            None,
            folder,
        )
    else:
        blocks = fit.blocks()

    item_side = _Side(fit.mean, penalties.item, penalties.item_year)
    user_side = _Side(fit.mean, penalties.user, penalties.user_genre)
    items, users = _solve_alternating(
        blocks, item_side, user_side, tolerance, max_iterations, on_iteration
    )

    is_owner = col("cell") == NO_CELL
    item_id, user_id = (
        col("owner").cast(train.schema[key].dataType).alias(key)
        for key in ("item_id", "user_id")
    )
    tables = {
        ITEM: items.where(is_owner).select(item_id, "n", "bias"),
        USER: users.where(is_owner).select(user_id, "n", "bias"),
    }
    if catalogue is not None:
        year = col("cell").cast("int").alias("year_rated")
        genre_id = col("cell").alias("genre_id")
        tables[ITEM_YEAR] = items.where(~is_owner).select(item_id, year, "n", "bias")
        tables[USER_GENRE] = blocks.with_genres(
            users.where(~is_owner).select(user_id, genre_id, "n", "bias")
        )
    shrinkage = {term: penalties.of(term) for term in tables}
    return BiasModel(
        fit.mean, fit.n_train, min_genre_count, shrinkage, tables, FitMethod.JOINT
    )


def _solve_alternating(
    blocks: RatingBlocks,
    item_side: _Side,
    user_side: _Side,
    tolerance: float,
    max_iterations: int,
    on_iteration: Callable[[int, float], None] | None,
) -> tuple[DataFrame, DataFrame]:
    """Solve the two sides alternately and return the item and user biases.

    The user biases are exactly optimal given the item biases, so only the items are checked for convergence.
    """
    penalties = blocks.visit(ITEMS, None, item_side.penalty, "penalty double")
    penalties = penalties.union(
        blocks.visit(USERS, None, user_side.penalty, "penalty double")
    )
    spark = penalties.sparkSession
    total_penalty = penalties.selectExpr("sum(penalty)").first()[0]

    scratch = ScratchFolder(spark)
    state = None
    shift = 0.0
    error = 1.0
    for iteration in range(1, max_iterations + 1):
        to_users = blocks.send(
            ITEMS, state, partial(item_side.effects, error=error, shift=shift)
        )
        to_items = blocks.send(USERS, to_users, partial(user_side.effects, error=error))
        messages = to_items if state is None else to_items.union(state)
        next_scratch = ScratchFolder(spark)
        schema = f"{PACKET_SCHEMA}, move double, imbalance double"
        next_state = next_scratch.store(
            blocks.visit(
                ITEMS, messages, partial(item_side.review, shift=shift), schema
            )
        )
        error, imbalance = next_state.selectExpr("max(move)", "sum(imbalance)").first()
        logger.info("joint fit, iteration %d: remaining error %.6f", iteration, error)
        if on_iteration:
            on_iteration(iteration, error)
        if error < tolerance:
            items = materialize(
                blocks.visit(
                    ITEMS, state, partial(item_side.biases, shift=shift), _SOLVED_SCHEMA
                )
            )
            users = materialize(
                blocks.visit(USERS, to_users, user_side.biases, _SOLVED_SCHEMA)
            )
            scratch.discard()
            next_scratch.discard()
            return items, users
        scratch.discard()
        scratch = next_scratch
        state = next_state.drop("move", "imbalance")
        shift = imbalance / total_penalty
    raise NotConvergedError(
        f"the biases are not within {tolerance} of the optimum after {max_iterations} iterations"
    )
