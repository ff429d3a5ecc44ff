"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.session import cut_lineage, release_shuffles, ship_package

#: Links that one task contracts, about.
LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has the columns a and b of one ordered type; direction, repeats and
    self-links don't matter, nulls link nothing. Returns node and root, without the
    roots themselves. Every step sends each node's neighbours to its smallest one,
    so a node with very many links costs rows, not memory.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("m"), F.count_if(F.col("b") < F.col("a")).alias("smaller"),
                                     F.count_if(F.col("b") > F.col("a")).alias("larger"))
        # Done once every node is either linked to one smaller node alone, or has larger neighbours only.
        if near.where("smaller > 1 or smaller = 1 and larger > 0").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        smallest = near.select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.union(lowest.select("a", F.col("m").alias("b"))).distinct())
        release_shuffles(links.sparkSession)


def contract(links: DataFrame) -> DataFrame:
    """Replace each task's links (a, b) by one from every node to the smallest that they connect it with."""

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        nodes, ends = np.unique(np.concatenate([held["a"].to_numpy(), held["b"].to_numpy()]), return_inverse=True)
        a, b = ends.reshape(2, -1)
        own = np.arange(len(nodes))
        root, before = own.copy(), None
        while not np.array_equal(root, before):
            before, of_a, of_b = root.copy(), root[a], root[b]
            np.minimum.at(root, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
            while not np.array_equal(root, root[root]):
                root = root[root]
        linked = root != own
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["a", "b"])

    return links.mapInArrow(stars, "a bigint, b bigint")


def contracted_components(links: DataFrame, links_per_task: int = LINKS) -> DataFrame:
    """The same as ``connected_components`` for whole numbers, with fewer steps over all links.

    Tasks first contract the links they hold, so only what connects nodes of
    different tasks is left for the steps; links that fit into one task leave nothing.
    """
    ship_package(links.sparkSession)
    links = cut_lineage(links.where("a <> b").select("a", "b"))
    tasks = max(-(-links.count() // links_per_task), 1)
    stars = cut_lineage(contract(links.coalesce(tasks)))
    return stars.toDF("node", "root") if tasks == 1 else connected_components(stars)
