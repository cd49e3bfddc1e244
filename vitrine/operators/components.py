"""Connected components of a graph with 64-bit node ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), so the number of iterations is logarithmic in the path length. Between iterations, each
task contracts the edges in its partition, similar to a map-side combine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from vitrine.operators.joins import lookup_join
from vitrine.scratch import materialize

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum id in its component.

    ``input_edges`` has two non-null id columns. Edges are undirected and may contain duplicates.
    """
    edges = _contract_partitions(input_edges.toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = _contract_partitions(_small_star(materialize(_large_star(edges))))
    return edges


def _contract_partitions(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.filter(col("node") != col("root")).distinct()
    return materialize(
        distinct_edges.mapInArrow(_contract_batches, "node bigint, root bigint")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if the target has an outgoing edge."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and the targets of its outgoing edges, to the minimum of those targets."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return lookup_join(edges, min_neighbours, ["node"], "inner").select(
        new_source.alias("node"), col("least").alias("root")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_CONTRACTION:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x n edge array to one edge from each non-root node to the minimum node in its component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    roots = ids[parent]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})
