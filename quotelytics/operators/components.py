"""Connected components, for grouping transitively linked stocks.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is polylogarithmic in the component size, and
the edge count never grows. Each step is a ``min`` aggregate and an equi-join, so skew from
high-degree nodes is handled by partial aggregation and adaptive query execution, respectively.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``links`` has the columns ``node`` and ``neighbour``. Root nodes get no row of their own.
    """
    edges = links.where(F.col("node") != F.col("neighbour")).select(
        F.greatest("node", "neighbour").alias("high"),
        F.least("node", "neighbour").alias("low"),
    )
    while True:
        edges = materialize(edges.distinct(), "component-edges")
        if _is_star_forest(edges):
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = _small_star(_large_star(edges))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(_smallest_neighbours(edges), "high").select(
        source.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
