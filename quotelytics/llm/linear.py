"""Feature hashing, bounded training samples and gradient descent for the linear classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.llm.arrays import sizes_to_offsets, row_sums
from quotelytics.llm.tasks import flatten_lists, to_list_array, map_texts, share

FEATURES_SCHEMA = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with one row per text, stored as flat entries and per-row entry counts."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, hashes: np.ndarray, num_rows: int, num_bits: int
    ) -> "SparseRows":
        """Build a count matrix with ``2 ** num_bits`` columns, bucketing hashes by their top bits."""
        flat_indices = rows << num_bits | (hashes >> (64 - num_bits)).view(np.int64)
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        sizes = np.diff(
            np.searchsorted(flat_indices, np.arange(num_rows + 1) << num_bits)
        )
        return cls(
            sizes,
            (flat_indices & (1 << num_bits) - 1).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> "SparseRows":
        """Build a matrix from the Arrow list columns ``columns`` and ``values``."""
        columns, sizes = flatten_lists(table["columns"])
        return cls(sizes, columns, flatten_lists(table["values"])[0])

    def to_arrow(self) -> pa.RecordBatch:
        """Convert to an Arrow record batch that matches ``FEATURES_SCHEMA``."""
        list_arrays = [
            to_list_array(entries, self.sizes)
            for entries in (self.columns, self.values)
        ]
        return pa.record_batch(list_arrays, ["columns", "values"])

    def __len__(self) -> int:
        return len(self.sizes)

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row, given one value per stored matrix entry."""
        return row_sums(entries, sizes_to_offsets(self.sizes))

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Return the same rows with only the entries selected by ``mask``."""
        return SparseRows(self.sums(mask), self.columns[mask], self.values[mask])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return self.sums(weights.take(self.columns) * self.values)

    def transposed_dot(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per original row."""
        return np.bincount(
            self.columns, np.repeat(weights, self.sizes) * self.values, num_columns
        )


Featurizer = Callable[[list[bytes]], SparseRows]


@dataclass(frozen=True)
class LinearScorer:
    """A logistic model over the hashed features of a text."""

    featurize: Featurizer
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return a score from 0 to 1 for each UTF-8 text."""
        return sigmoid(self.featurize(texts).dot(self.weights) + self.bias)


def score_text(spark: SparkSession, scorer: LinearScorer, text: Column) -> Column:
    """Score each text in full. The broadcast model weights have a fixed size."""
    broadcast_scorer = share(spark, scorer)
    return map_texts(
        text,
        lambda texts: pa.array(broadcast_scorer.value.probabilities(texts)),
        "double",
    )


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of distinct texts and total text bytes in a training sample."""

    texts: int = 20_000
    text_bytes: int = 48 << 20


def sample_texts(texts_df: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample the distinct ``text`` values with the smallest hashes, up to ``limits``.

    Texts are deduplicated so that a heavily repeated one cannot dominate a model. Nulls are treated
    as empty strings. The sample does not depend on row order or partitioning.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed_df = texts_df.select(
        F.xxhash64(text).alias("key"),
        F.octet_length(text).alias("size"),
        text.alias("text"),
    ).where(F.col("size") <= limits.text_bytes)
    candidates = (
        hashed_df.select("key", "size")
        .distinct()
        .orderBy("key")
        .limit(limits.texts)
        .toArrow()
    )
    sampled_keys = candidates["key"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= limits.text_bytes
    ]
    is_sampled = (
        F.col("key") <= int(sampled_keys[-1]) if len(sampled_keys) else F.lit(False)
    )
    return hashed_df.where(is_sampled).select("key", "text").distinct()


def extract_features(text: Column, featurize: Featurizer) -> list[Column]:
    """Featurize each text in full and return the two ``FEATURES_SCHEMA`` columns."""
    features = map_texts(
        text,
        lambda texts: featurize(texts).to_arrow().to_struct_array(),
        FEATURES_SCHEMA,
    )
    return [features[name].alias(name) for name in ("columns", "values")]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam and linear learning rate decay, keeping parameters at or above ``lowest``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - (step - 1) / num_steps) * direction, lowest
        )
    return params
