"""Stratified corpus sampling to match target token proportions across multiple dimensions.

Weighting by source alone skews the language distribution, and vice versa. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), rescales the cells of the source x language x topic
contingency table one dimension at a time until all marginals match their targets. A cell's weight,
capped at 1, is then the sampling probability for each of its documents.

The corpus is scanned twice and is only shuffled if there are too many cells to broadcast. Small
cell tables are raked in memory and large ones with joins, using the same arithmetic.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import broadcast_if_small, materialize, text_or_empty
from starforge.operators.frames import create_small_dataframe, union_all
from starforge.operators.joins import lookup

# Relative weights for one dimension's values. In a mapping, the None key covers null and all
# unlisted values, which are excluded if it is absent. A DataFrame has one row per ``value`` with
# its ``weight``; null is treated as a regular value, and values without a row are excluded.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

# Rake up to this many cells on the driver, which saves several Spark jobs per iteration.
_CELLS_IN_MEMORY = 100_000
_TOLERANCE = 1e-6
_MAX_SWEEPS = 2000
# Without a cap, conflicting quotas would drive some weights to infinity.
_MAX_WEIGHT = 1e100

_LOG = logging.getLogger(__name__)


def _capped_quotas(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, capping at ``available`` and redistributing the excess."""
    quotas = np.zeros(len(weights))
    is_uncapped = weights > 0
    while is_uncapped.any():
        remaining_budget = budget - quotas[~is_uncapped].sum()
        quotas[is_uncapped] = (
            remaining_budget * weights[is_uncapped] / weights[is_uncapped].sum()
        )
        exceeds_available = is_uncapped & (quotas > available)
        if not exceeds_available.any():
            break
        quotas[exceeds_available] = available[exceeds_available]
        is_uncapped &= ~exceeds_available
    return quotas


def rake(
    cells: np.ndarray,
    tokens: np.ndarray,
    quotas: list[np.ndarray],
    tolerance: float = _TOLERANCE,
    max_sweeps: int = _MAX_SWEEPS,
) -> tuple[np.ndarray, float]:
    """Return per-cell sampling probabilities and the maximum marginal error relative to the budget.

    ``cells`` has one row per dimension, holding each cell's index into that dimension's quotas.
    """
    weights, budget = np.ones(len(tokens)), max(quotas[0].sum(), 1)

    def compute_marginal(codes: np.ndarray, quota: np.ndarray) -> np.ndarray:
        return np.bincount(codes, tokens * np.minimum(weights, 1), len(quota))

    for _ in range(max_sweeps):
        for codes, quota in zip(cells, quotas):
            marginal = compute_marginal(codes, quota)
            weights *= np.divide(
                quota, marginal, out=np.zeros(len(quota)), where=marginal > 0
            )[codes]
        np.minimum(weights, _MAX_WEIGHT, out=weights)
        max_error = (
            max(
                abs(compute_marginal(*pair) - pair[1]).max()
                for pair in zip(cells, quotas)
            )
            / budget
        )
        if max_error <= tolerance:
            break
    return np.minimum(weights, 1), float(max_error)


def _rake_in_memory(
    cells: DataFrame, dimensions: int, budget: float
) -> tuple[DataFrame, float]:
    """Rake on the driver, returning each cell's ``probability`` and the maximum marginal error."""
    rows = sorted(cells.collect())
    probabilities = np.zeros(0)
    max_error = 0.0
    if rows:
        tokens = np.array([row.tokens for row in rows], float)
        codes_by_dim = []
        quotas = []
        for dim in range(dimensions):
            keys = np.array([row.cell[dim] for row in rows], object)
            _, first_indices, codes = np.unique(
                keys, return_index=True, return_inverse=True
            )
            weights = np.array([rows[i].targets[dim] for i in first_indices])
            codes_by_dim.append(codes)
            quotas.append(_capped_quotas(weights, np.bincount(codes, tokens), budget))
        probabilities, max_error = rake(np.array(codes_by_dim), tokens, quotas)
    probability_rows = zip((row.cell for row in rows), probabilities.tolist())
    return (
        create_small_dataframe(
            cells.sparkSession,
            probability_rows,
            "cell array<string>, probability double",
        ),
        max_error,
    )


def _build_quota_table(cells: DataFrame, dim: int, budget: float) -> DataFrame:
    """Compute ``_capped_quotas`` in Spark for dimension ``dim``, as ``key`` and ``quota`` rows."""
    weight = F.col("weight")
    available = F.col("available")
    marginal = cells.groupBy(F.col("cell")[dim].alias("key")).agg(
        F.max(F.col("targets")[dim]).alias("weight"), F.sum("tokens").alias("available")
    )
    marginal = materialize(marginal, "margin")
    tokens_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = weight * tokens_per_weight > available
        capped_count, capped_tokens, uncapped_weight = marginal.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, available)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return marginal.select(
                "key", F.least(weight * tokens_per_weight, available).alias("quota")
            )
        tokens_per_weight = max(
            tokens_per_weight, (budget - (capped_tokens or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def _rake_by_joins(
    cells: DataFrame, dimensions: int, budget: float
) -> tuple[DataFrame, float]:
    """Run a distributed equivalent of ``_rake_in_memory``, collecting only aggregates."""
    df, probability = cells.select("cell", "tokens"), F.least("weight", F.lit(1.0))
    for dim in range(dimensions):
        quotas = _build_quota_table(cells, dim, budget).withColumnRenamed(
            "quota", f"quota{dim}"
        )
        df = lookup(df.withColumn("key", F.col("cell")[dim]), quotas, "key")
    df = materialize(df.withColumn("weight", F.lit(1.0)), "raking")

    def compute_marginal(dim: int) -> DataFrame:
        return df.groupBy(F.col("cell")[dim].alias("key")).agg(
            F.max(f"quota{dim}").alias("quota"),
            F.sum(F.col("tokens") * probability).alias("drawn"),
        )

    factor = F.coalesce(F.try_divide("quota", "drawn"), F.lit(0.0)).alias("factor")
    for _ in range(_MAX_SWEEPS):
        for dim in range(dimensions):
            weight = F.col("weight") * F.col("factor")
            if dim == dimensions - 1:
                weight = F.least(weight, F.lit(_MAX_WEIGHT))
            keyed = df.withColumn("key", F.col("cell")[dim])
            with_factors = lookup(
                keyed, compute_marginal(dim).select("key", factor), "key"
            )
            df = materialize(
                with_factors.withColumn("weight", weight).drop("key", "factor"),
                "raking",
            )
        marginals = union_all(map(compute_marginal, range(dimensions)))
        max_error = (
            marginals.selectExpr("max(abs(drawn - quota))").first()[0] or 0
        ) / max(budget, 1)
        if max_error <= _TOLERANCE:
            break
    return df.select("cell", probability.alias("probability")), max_error


def _weight_key(value: Column, weights: Weights) -> Column:
    """Build a value's weight join key, which is empty for nulls and values not in a mapping."""
    value = value.cast("string")
    if not isinstance(weights, DataFrame):
        value = F.when(
            value.isin([str(name) for name in weights if name is not None]), value
        )
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities per ``cell`` and the residual marginal error (``gap``)."""

    cell: Column
    chances: DataFrame
    gap: float

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each input ``row`` as a struct, with its ``probability`` and ``is_kept`` flag.

        Sampling uses a hash of the seed, ID and text, so it is deterministic across runs and
        duplicate rows. Rows with a null ID are sampled by their text.
        """
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 11)
            / 2.0**53
        )
        df = docs.select(
            F.struct("*").alias("row"),
            self.cell.alias("cell"),
            uniform_hash.alias("lot"),
        )
        probability = F.coalesce("probability", F.lit(0.0))
        return df.join(self.chances, "cell", "left").select(
            "row",
            probability.alias("probability"),
            (F.col("lot") < probability).alias("is_kept"),
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows selected by ``draw``, unchanged."""
        return self.draw(docs, seed).filter("is_kept").select("row.*")


class CorpusTokenCounts:
    """Corpus token counts for each combination of values in the given dimensions.

    All rows are counted, including duplicates. Null or negative ``tokens`` count as zero, but such
    rows are sampled like the rest of their cell. Long documents are never split or truncated.
    """

    def __init__(
        self, docs: DataFrame, dimensions: Mapping[str, Column], tokens: Column
    ):
        self._dimensions = dict(dimensions)
        values = F.array(*[value.cast("string") for value in dimensions.values()])
        df = docs.select(
            values.alias("values"), F.greatest(tokens, F.lit(0)).alias("tokens")
        )
        self._cells = materialize(
            df.groupBy("values").agg(F.sum("tokens").alias("tokens")), "census"
        )

    def _value(self, dimension: str) -> Column:
        return F.col("values")[list(self._dimensions).index(dimension)]

    def tempered_targets(self, exponent: float = 0.7) -> dict[str, DataFrame]:
        """Return temperature sampling weights (``tokens ** exponent``) that upweight rare values.

        Every value with tokens gets its own weight, including null, regardless of cardinality.
        """
        tokens = F.sum("tokens")
        weight = (
            F.when(tokens > 0, F.pow(tokens, exponent)).otherwise(0.0).alias("weight")
        )
        return {
            dimension: self._cells.groupBy(self._value(dimension).alias("value")).agg(
                weight
            )
            for dimension in self._dimensions
        }

    def _with_targets(self, targets: Targets) -> DataFrame:
        """Return ``tokens`` and ``targets`` for each ``cell`` whose weights are all positive."""
        cell = F.array(
            *[
                _weight_key(self._value(name), dim_weights)
                for name, dim_weights in targets.items()
            ]
        )
        cells = self._cells.groupBy(cell.alias("cell")).agg(
            F.sum("tokens").alias("tokens")
        )
        for dim, dim_weights in enumerate(targets.values()):
            weights_df = dim_weights
            if not isinstance(dim_weights, DataFrame):
                rows = [
                    (name if name is None else str(name), float(dim_weights[name]))
                    for name in dim_weights
                ]
                weights_df = create_small_dataframe(
                    cells.sparkSession, rows, "value string, weight double"
                )
            weights = weights_df.filter(F.col("weight") > 0).select(
                _weight_key(F.col("value"), dim_weights).alias("key"),
                F.col("weight").alias(f"target{dim}"),
            )
            cells = lookup(
                cells.withColumn("key", F.col("cell")[dim]), weights, "key", "inner"
            )
        weights = F.array(
            *[F.col(f"target{dim}").cast("double") for dim in range(len(targets))]
        )
        return cells.select(
            "cell", F.col("tokens").cast("double"), weights.alias("targets")
        )

    def calibrate(self, targets: Targets, fraction: float) -> Mixture:
        """Fit probabilities that sample about ``fraction`` of all tokens in the target proportions.

        Sampling is without replacement: a value with too few tokens for its quota is kept in full.
        Conflicting targets are approximated as closely as raking allows, and a warning is logged.
        """
        if not 0 < fraction <= 1 or not targets:
            raise ValueError(
                "a mixture needs targets, and a fraction above 0 and at most 1"
            )
        cells = materialize(self._with_targets(targets), "cells")
        total_tokens = self._cells.agg(F.sum("tokens")).first()[0] or 0
        num_cells, eligible_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        budget = min(fraction * float(total_tokens), eligible_tokens or 0.0)
        fit = _rake_in_memory if num_cells <= _CELLS_IN_MEMORY else _rake_by_joins
        probabilities, max_error = fit(cells, len(targets), budget)
        if max_error > 0.001:
            _LOG.warning(
                "the targets cannot all hold; one is %.1f%% of tokens off",
                100 * max_error,
            )

        cell = F.array(
            *[
                _weight_key(self._dimensions[name], dim_weights)
                for name, dim_weights in targets.items()
            ]
        )
        return Mixture(cell, broadcast_if_small(probabilities), max_error)
