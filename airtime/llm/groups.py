"""Similarity groups at scale: links compared in bounded blocks, and connected components."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of a group that one task compares with as many others.
BLOCK_ROWS = 512


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` as stored in the shared folder of ``spark.checkpoint.dir``, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    context = spark.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="airtime-checkpoints-"))
    return df.checkpoint()


def in_blocks(members: DataFrame, group: str, size: str, member: str, rows: int) -> DataFrame:
    """Deal each group's members into blocks and send every pair of blocks to one place.

    Adds ``block_a`` <= ``block_b``, the pair of blocks, and ``block``, the
    member's own. Two members of a group meet exactly once where their blocks
    differ, and once in the pair of their block with itself. However large a
    group is, no place gets more than about twice ``rows`` of its rows.
    """
    blocks = F.ceil(F.col(size) / rows).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit(3)), blocks).cast("int")
    return (members.withColumn("block", own)
            .withColumn("block_a", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("block_b", F.greatest("block", "block_a")).withColumn("block_a", F.least("block", "block_a"))
            .repartition(F.col(group), F.col("block_a"), F.col("block_b"))
            .sortWithinPartitions(group, "block_a", "block_b"))


def by_key(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of sorted batches that agree in the first ``keys`` columns, group by group."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            key = tuple(c[a] for c in columns)
            if kept and key != last:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(a, b - a))
            last = key
    if kept:
        yield pa.Table.from_batches(kept)


def link_rows(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum up the links between members ``a`` and ``b``: each linked id, its linked copies and the smallest id reached."""
    n = len(ids)
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (before == root).all():
            break
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), root[linked]


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (``a``, ``b``) can reach, as (``a``, ``b``), itself left out.

    Rounds of star operations: first every node's larger neighbours, then its
    smaller ones, are joined to the smallest node that it knows.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not finished(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = cut_lineage(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        edges = cut_lineage(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = cut_lineage(edges.groupBy("a").agg(F.min("b").alias("low")))
        joined = edges.join(smallest, "a")
        edges = cut_lineage(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.withColumnRenamed("low", "b")).distinct())
    return edges


def finished(edges: DataFrame) -> bool:
    """Whether each node has one edge, to a node that has none of its own."""
    counts = edges.groupBy("a").agg(F.count("*").alias("n"))
    if not counts.where("n > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()


def classes(rows: DataFrame, ids: DataFrame, contents: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """One row per id with its class, the smallest id that links lead to, and its number of links.

    ``rows`` has the content of each id, ``contents`` each content's first id and
    copies, and ``links`` what ``link_rows`` found between different contents.
    Copies of one content are linked with each other.
    """
    roots = components(links.select(F.col("content").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("content").agg(F.sum("links").alias("links"))
    rooted = cut_lineage(contents.select("content", "first_id", "copies").join(counts, "content", "left")
                         .join(roots.select(F.col("a").alias("content"), F.col("b").alias("root")), "content", "left")
                         .select("content", "first_id", F.coalesce("root", "content").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    lowest = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("class_id")))
    text_class = cut_lineage(rooted.join(lowest, "root").select("content", "class_id", "links"))
    found = rows.join(text_class, "content").groupBy("id").agg(F.min("class_id").alias("class_id"), F.sum("links").alias("n_links"))
    rest = ids.select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return (found.unionByName(rest).groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
            .withColumnRenamed("id", id_column))
