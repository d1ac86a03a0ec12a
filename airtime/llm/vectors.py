"""Near-duplicate embeddings by the pigeonhole principle over subspaces.

Unit vectors with a cosine of at least c lie at most 2 - 2c apart, squared.
Rotated and split into subspaces, two such vectors stay within a subspace's
share of that distance in at least one of them. So each subspace is joined by
range on its own, and only the pairs it lets through are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import by_key, classes, cut_lineage, in_blocks, link_rows

SUBSPACES = 4
CELL_DIMENSIONS = 2
# Members of a cell that one task compares with as many others, and how many rows and pairs of them it works on at a time.
BLOCK_ROWS, STRIPE_ROWS, PAIRS = 4096, 256, 1 << 16
_SLACK = 1e-9


@lru_cache(8)
def rotation(size: int) -> np.ndarray:
    """A fixed orthogonal matrix, which spreads a vector's length evenly over its components."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def subspaces(size: int, least: float) -> list[tuple[slice, float]]:
    """Components of each subspace and its share of the squared distance, in proportion to its dimensions."""
    cuts = np.linspace(0, size, min(SUBSPACES, size) + 1).astype(int).tolist()
    return [(slice(a, b), (2 - 2 * least) * (b - a) / size + _SLACK) for a, b in zip(cuts, cuts[1:])]


def turned(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])


def cells(part: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray]:
    """First and last cell that each vector touches, in the first dimensions of a subspace.

    Cells are twice as wide as the distance allowed, and a vector reaches half
    of that distance to either side, so two vectors in range share a cell.
    """
    reach = np.sqrt(budget)
    part = part[:, :CELL_DIMENSIONS]
    return np.floor((part - reach / 2) / (2 * reach)).astype(np.int64), np.floor((part + reach / 2) / (2 * reach)).astype(np.int64)


def in_range(part: np.ndarray, budget: float, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the rows ``left`` and ``right`` that are at most ``budget`` apart, squared, a stripe at a time.

    Each pair comes once where both sides are the same rows. Single precision
    may let through a few pairs that are slightly further apart, never fewer.
    """
    part = part.astype(np.float32)
    length = (part ** 2).sum(1)
    same = left is right
    for first in range(0, len(left), STRIPE_ROWS):
        a, b = left[first:first + STRIPE_ROWS], right[first if same else 0:]
        i, j = np.nonzero(length[a][:, None] + length[b] - 2 * part[a] @ part[b].T <= np.float32(budget + 1e-5))
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            yield a[i], b[j]


def cosine_join(vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``, in double precision.

    Returns one row per id: ``class_id``, the smallest id that links lead to
    (its own if none), and ``n_links``, the number of other vectors linked to
    it directly. Vectors that are null, empty, zero or hold null or non-finite
    components, and those without a label, link with nothing; nor do vectors
    of different lengths. Rows that share an id are one item with several
    vectors; rows without an id are left out. Other columns are not read.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label")).where("id IS NOT NULL")
    usable = source.where("label IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")
    rows = usable.select("id", F.xxhash64("label", "vector").alias("content"), F.xxhash64("label", F.size("vector")).alias("kind"), "vector")
    contents = cut_lineage(rows.groupBy("content").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                x = turned(part.column(2).flatten().to_numpy().reshape(-1, length))
                for k, (dims, budget) in enumerate(subspaces(length, least)):
                    low, high = cells(x[:, dims], budget)
                    for corner in range(1 << low.shape[1]):
                        chosen = corner >> np.arange(low.shape[1]) & 1
                        cell = np.where(chosen, high, low)
                        fresh = np.flatnonzero(((low != high) | (chosen == 0)).all(1))
                        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(fresh)), part.column(1).take(pa.array(fresh)), pa.array(np.full(len(fresh), k)),
                                                          pa.array(cell[fresh].tolist(), pa.list_(pa.int64()))], names=["content", "kind", "subspace", "cell"])

    members = cut_lineage(contents.select("content", "kind", "vector").mapInArrow(place, "content long, kind long, subspace long, cell array<long>")
                          .select("content", "subspace", "cell", F.xxhash64("kind", "subspace", "cell").alias("place")))
    sizes = members.groupBy("place").agg(F.count("*").alias("size")).where("size > 1")
    placed = in_blocks(members.join(sizes, "place").join(contents.select("content", "copies", "vector"), "content"), "place", "size", "content", BLOCK_ROWS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, 3):
            ids, first = np.unique(group["content"].to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            group = group.take(pa.array(first))
            block, apart = group["block"].to_numpy(), group["block_a"][0] != group["block_b"][0]
            if apart and block.min() == block.max():
                continue
            vector = np.concatenate([part.flatten().to_numpy() for part in group["vector"].chunks]).reshape(len(ids), -1)
            x, unit = turned(vector), vector / np.linalg.norm(vector, axis=1, keepdims=True)
            copies = group["copies"].to_numpy()
            subspace, cell = group["subspace"][0].as_py(), np.array(group["cell"][0].as_py())
            spaces = subspaces(x.shape[1], least)
            sides = (np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())) if apart else (np.arange(len(ids)),) * 2
            low = cells(x[:, spaces[subspace][0]], spaces[subspace][1])[0]

            def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                """Of the pairs that the subspace lets through, those to count here that are similar.

                A pair counts in the first subspace that lets it through, and there in the first cell that both touch.
                """
                counts = (np.maximum(low[a], low[b]) == cell).all(1)
                for k, (dims, budget) in enumerate(spaces[:subspace + 1]):
                    counts &= (((x[a, dims] - x[b, dims]) ** 2).sum(1) <= budget) == (k == subspace)
                counts[counts] = np.einsum("ij,ij->i", unit[a[counts]], unit[b[counts]]) >= least
                return counts

            for a, b in in_range(x[:, spaces[subspace][0]], spaces[subspace][1], *sides):
                good = np.concatenate([similar(a[k:k + PAIRS], b[k:k + PAIRS]) for k in range(0, len(a), PAIRS)])
                if good.any():
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in link_rows(ids, copies, a[good], b[good])], names=["content", "links", "root"])

    links = cut_lineage(placed.select("place", "block_a", "block_b", "block", "content", "copies", "subspace", "cell", "vector")
                        .mapInArrow(link, "content long, links long, root long"))
    return classes(rows.select("id", "content"), source.select("id"), contents, links, id_column)
