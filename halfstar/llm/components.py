"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from halfstar.llm.corpus import materialize_small
from halfstar.operators.lookup import lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node), given ``left``/``right`` edges.

    The smallest node of each component is omitted. The number of iterations is logarithmic in the component size.
    A node's neighbours are only processed by min aggregations and skew-aware joins, so no single task has to hold
    all of them.
    """
    edges = input_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("smaller")
    )
    edges = edges.where(col("node") != col("smaller"))
    while True:
        parents, converged = _find_parents(edges)
        if converged:
            return parents.withColumnRenamed("parent", "component")
        # Large-star: reconnect each node's larger neighbours to its smallest neighbour.
        rewired = lookup(
            edges, parents.withColumnRenamed("node", "smaller"), ["smaller"]
        )
        edges = materialize_small(
            rewired.select("node", coalesce("parent", "smaller").alias("smaller"))
        )

        parents, converged = _find_parents(edges)
        if converged:
            return parents.withColumnRenamed("parent", "component")
        # Small-star: reconnect each node's smaller neighbours to the smallest of them.
        source_node = when(col("smaller") == col("parent"), col("node")).otherwise(
            col("smaller")
        )
        rewired = lookup(edges, parents, ["node"]).select(
            source_node.alias("node"), col("parent").alias("smaller")
        )
        edges = materialize_small(rewired.distinct())


def _find_parents(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's parent (the minimum of its smaller neighbours) and whether the graph has converged.

    The graph has converged when every component is a star centred on its smallest node.
    """
    endpoints = edges.unionByName(
        edges.select(col("smaller").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("parent"),
        ((F.min("smaller") < F.max("smaller")) | (count("smaller") < count("*"))).alias(
            "unsettled"
        ),
    )
    observation = Observation()
    children = nodes.where(col("parent").isNotNull()).observe(
        observation, count_if("unsettled").alias("unsettled")
    )
    parents = materialize_small(children.drop("unsettled"))
    return parents, not observation.get["unsettled"]
