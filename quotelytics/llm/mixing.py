"""Sample a corpus so that its tokens match target distributions over several attributes at once.

Token counts are aggregated per cell, a combination of attributes such as source, language and
topic. Iterative proportional fitting, or raking (Deming and Stephan, 1940), fits the cell weights
to each marginal in turn. Each document is then sampled with its cell's weight as the probability.
Everything uses DataFrame expressions, and the documents themselves are not shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import isclose
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.session import materialize

MAX_BROADCAST_CELLS = 200_000
_SWEEPS_PER_PLAN = 8
_MAX_WEIGHT = 1e12

# Keywords that identify each topic, with topics in order of precedence.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "://", "();", "-----BEGIN"),
    "contact": ("@",),
}


@dataclass(frozen=True)
class Marginal:
    """Target distribution of sampled tokens over the values of ``attribute``.

    ``shares`` maps each value to a relative weight; unlisted values get zero. If it is omitted, a
    value's share is proportional to its token count raised to ``exponent``: 1 preserves the corpus
    distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    attribute: Column
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def share(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalised share of ``value``, given its ``tokens`` in the corpus."""
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        if any(share < 0 for share in self.shares.values()):
            raise ValueError("a share cannot be negative")
        cases = (
            F.when(value.eqNullSafe(key), float(share))
            for key, share in self.shares.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Target marginals, a per-document ``tokens`` count, and the fraction of tokens to ``keep``.

    Raking converges when every target is met within ``tolerance``, a fraction of the token budget.
    If the targets conflict, it stops after ``max_sweeps`` and the first marginal takes priority.
    """

    marginals: Sequence[Marginal]
    tokens: Column
    keep: float
    seed: int = 42
    tolerance: float = 1e-4
    max_sweeps: int = 64

    def __post_init__(self) -> None:
        if not (self.marginals and 0 < self.keep <= 1):
            raise ValueError(
                "a mixture needs a marginal, and keeps above 0 and at most 1"
            )


def estimate_token_count(text: Column) -> Column:
    """Cheaply estimate the token count as the word count plus one end-of-text token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in ``text``, or "general" if none matches."""
    topics = (
        F.when(reduce(or_, (text.contains(phrase) for phrase in phrases)), topic)
        for topic, phrases in keywords.items()
    )
    return F.coalesce(*topics, F.lit("general"))


def rake(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``tokens`` and sampling ``probability`` per ``cell``, an array of attribute values.

    Sampling is without replacement, so probabilities are capped at 1. A value with too few tokens
    for its share is sampled in full, and the shortfall is redistributed to the other values. Up to
    ``MAX_BROADCAST_CELLS`` cells are raked in a single task and returned with a broadcast hint;
    larger inputs use a distributed version of the same algorithm.
    """
    doc_tokens = documents.select(
        _cell_key(mixture), F.greatest(mixture.tokens, F.lit(0)).alias("tokens")
    )
    cells = materialize(
        doc_tokens.groupBy("cell").agg(F.sum("tokens").alias("tokens")), "cells"
    )
    output_columns = ["cell", "tokens", _sampling_probability().alias("probability")]
    if cells.count() <= MAX_BROADCAST_CELLS:
        return F.broadcast(
            _rake_single_partition(cells, mixture).select(output_columns)
        )
    return _rake_distributed(cells, mixture).select(output_columns)


def with_sampling_decisions(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a calibrated ``probability`` and a ``sampled`` flag to each row of ``documents``.

    Sampling uses a hash of the seed, ``doc_id`` and ``text``; both columns may be null. It is
    deterministic across runs and retries, and duplicate rows get the same decision. Existing
    ``probability`` and ``sampled`` columns are replaced. Empty input gives an empty result.
    """
    decisions = _draw_sample(documents, mixture)
    other_columns = [
        name
        for name in documents.columns
        if name.lower() not in ("probability", "sampled")
    ]
    return decisions.select(
        *(decisions.row[name].alias(name) for name in other_columns),
        "probability",
        "sampled",
    )


def sample_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows sampled by ``with_sampling_decisions``, with their original columns."""
    return _draw_sample(documents, mixture).where("sampled").select("row.*")


def _cell_key(mixture: Mixture) -> Column:
    return F.array(*(m.attribute.cast("string") for m in mixture.marginals)).alias(
        "cell"
    )


def _draw_sample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id", "text"), 11)
        / 2.0**53
    )
    rows = documents.select(
        _cell_key(mixture), draw.alias("draw"), F.struct("*").alias("row")
    )
    return rows.join(rake(documents, mixture), "cell").select(
        "row", "probability", (F.col("draw") < F.col("probability")).alias("sampled")
    )


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _rake_single_partition(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each cell's ``weight``, using one partition so the window functions need no shuffle."""
    axes = range(len(mixture.marginals))
    cells = _with_targets(cells.coalesce(1), mixture)
    cells = cells.withColumn("weight", F.lit(float(mixture.keep)))
    for sweep_batch in _iter_sweep_batches(mixture):
        for axis in sweep_batch:
            cells = cells.withColumn(
                "weight", _raked_weight(f"target_{axis}", _expected_tokens(axis))
            )
        cells = materialize(cells, "raked-cells").coalesce(1)
        errors = F.array(
            *(F.abs(_expected_tokens(axis) - F.col(f"target_{axis}")) for axis in axes)
        )
        exceeds_tolerance = F.array_max(errors) > mixture.tolerance * F.col("budget")
        if cells.select(exceeds_tolerance.alias("missed")).where("missed").isEmpty():
            break
    return cells


def _rake_distributed(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Rake with aggregations and joins, so no single task holds all cells of a frequent value."""
    axes = range(len(mixture.marginals))
    budget = mixture.keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    targets = [
        _compute_value_targets(cells, axis, mixture.marginals[axis], budget)
        for axis in axes
    ]

    def compute_marginal_totals(weighted_cells: DataFrame, axis: int) -> DataFrame:
        expected = F.sum(F.col("tokens") * _sampling_probability()).alias("expected")
        return (
            weighted_cells.groupBy(_value(axis))
            .agg(expected)
            .join(targets[axis], "value")
        )

    cells = cells.withColumn("weight", F.lit(float(mixture.keep)))
    weight = _raked_weight("target", "expected").alias("weight")
    exceeds_tolerance = (
        F.abs(F.col("expected") - F.col("target")) > mixture.tolerance * budget
    )
    for sweep_batch in _iter_sweep_batches(mixture):
        for axis in sweep_batch:
            totals = materialize(compute_marginal_totals(cells, axis), "raked-values")
            cells_with_totals = cells.select("*", _value(axis)).join(totals, "value")
            cells = materialize(
                cells_with_totals.select("cell", "tokens", weight), "raked-cells"
            )
        if all(
            compute_marginal_totals(cells, axis).where(exceeds_tolerance).isEmpty()
            for axis in axes
        ):
            break
    return cells


def _iter_sweep_batches(mixture: Mixture) -> Iterator[list[int]]:
    """Yield the axes to rake, in batches of sweeps. Every sweep ends with the first axis."""
    sweep = [*reversed(range(len(mixture.marginals)))]
    for completed_sweeps in range(0, mixture.max_sweeps, _SWEEPS_PER_PLAN):
        yield sweep * min(_SWEEPS_PER_PLAN, mixture.max_sweeps - completed_sweeps)


def _value(axis: int) -> Column:
    """Return a cell's ``value`` on ``axis``, wrapped in an array to form a null-safe join key."""
    return F.slice("cell", axis + 1, 1).alias("value")


def _compute_value_targets(
    cells: DataFrame, axis: int, marginal: Marginal, budget: float
) -> DataFrame:
    """Compute the same ``target`` per ``value`` as ``_with_targets``, without a global sort.

    Values capped at their supply leave unused budget for the rest, so the scale factor is
    increased until it converges.
    """
    supply, share = F.col("supply"), F.col("share")
    values = cells.groupBy(_value(axis)).agg(F.sum("tokens").alias("supply"))
    values = values.withColumn("share", marginal.share(F.col("value")[0], supply))
    values = materialize(values, "values")
    scale = 0.0
    previous_scale = -1.0
    while not isclose(scale, previous_scale, rel_tol=1e-12):
        is_capped = supply <= scale * share
        previous_scale = scale
        capped_tokens, uncapped_share = values.agg(
            F.sum(F.when(is_capped, supply)), F.sum(F.when(~is_capped, share))
        ).first()
        scale = (
            max(scale, (budget - (capped_tokens or 0)) / uncapped_share)
            if uncapped_share
            else scale
        )
    return values.select("value", F.least(supply, scale * share).alias("target"))


def _expected_tokens(axis: int) -> Column:
    """Return the expected sampled tokens for a cell's value on ``axis`` at the current weights."""
    return F.sum(F.col("tokens") * _sampling_probability()).over(
        Window.partitionBy(f"value_{axis}")
    )


def _raked_weight(target: Column | str, expected: Column | str) -> Column:
    factor = F.coalesce(F.try_divide(target, expected), F.lit(0.0))
    return F.least(factor * F.col("weight"), F.lit(_MAX_WEIGHT))


def _with_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the token ``budget`` and, for each axis, the cell's value and that value's token target.

    The target is the value's share times a common scale factor, capped at its supply
    (water-filling). Assuming that the n values with the lowest supply-to-share ratio are capped
    gives a lower bound on the scale factor. The bound is exact for the correct n, so the maximum
    over all n is used.
    """
    global_window = Window.partitionBy()
    cells = cells.withColumn(
        "budget", mixture.keep * F.sum("tokens").over(global_window)
    )
    for axis, marginal in enumerate(mixture.marginals):
        value = F.col(f"value_{axis}")
        supply = F.col("supply")
        share = F.col("share")
        ratio_asc_window = Window.orderBy(
            F.try_divide(supply, share).asc_nulls_last(), "cell"
        )
        capped_tokens = F.sum("tokens").over(ratio_asc_window) - F.col("tokens")
        ratio_desc_window = Window.orderBy(
            F.try_divide(supply, share).desc_nulls_first(), F.desc("cell")
        )
        uncapped_share = F.sum(share * F.try_divide("tokens", supply)).over(
            ratio_desc_window
        )
        scale = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
        cells = (
            cells.withColumn(f"value_{axis}", F.col("cell")[axis])
            .withColumn("supply", F.sum("tokens").over(Window.partitionBy(value)))
            .withColumn("share", marginal.share(value, supply))
            .withColumn(
                "level", F.try_divide(F.col("budget") - capped_tokens, uncapped_share)
            )
            .withColumn(f"target_{axis}", F.least(supply, scale * share))
        )
    return cells.drop("supply", "share", "level")
