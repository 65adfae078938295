"""Finding near-duplicate vectors with an inverted multi-index.

Each half of a vector has its own small codebook, and the pairs of codewords form a grid of
cells.  A vector lives in its nearest cell and visits the next nearest ones in order of
distance (a multi-sequence traversal), as many as it takes to reach a neighbour at the
threshold with the wanted probability.  Vectors that meet in a cell are compared in double
precision.  A pair is found if either of the two visits the other's cell.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.graph import components
from larder.llm.tables import written

# Vectors that the codebooks are learned from, at most; taken by a hash of the id.
TRAINING_VECTORS = 20_000
# Vectors for each codeword pair, about; each codebook has 4 to 256 codewords.
CELL_VECTORS = 512
# Probability with which a vector visits the cell of a neighbour right at the threshold.
RECALL = 0.97
# Vectors of a cell compared by one task are at most two tiles of this size on average.
TILE = 1024


def unit_vector(embedding: Column) -> Column:
    """Each vector scaled to length 1, as packed doubles.

    NULL for a vector that is NULL, empty or zero, or holds a NULL or a non-finite number.
    """
    @F.arrow_udf("binary")
    def scale(vectors: pa.Array) -> pa.Array:
        rows: list[bytes | None] = []
        for vector in vectors:
            values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else []
            values = np.array(values, dtype=float)
            largest = np.abs(values).max(initial=0.0)
            if 0 < largest < np.inf:
                values = values / largest
                rows.append((values / np.linalg.norm(values)).tobytes())
            else:
                rows.append(None)
        return pa.array(rows, pa.binary())

    return scale(embedding)


def k_means(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """``count`` centres for ``points``, or all points if there are fewer."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(axis=0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points to centres."""
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1))


class MultiIndex:
    """Two codebooks and the number of cells that each vector visits."""

    def __init__(self, sample: np.ndarray, codewords: int, cosine: float) -> None:
        self.half = sample.shape[1] // 2
        self.books = (k_means(sample[:, :self.half], codewords), k_means(sample[:, self.half:], codewords))
        # A neighbour right at the threshold, in a random direction from each of some vectors.
        some = sample[:2000]
        away = np.random.default_rng(6).normal(size=some.shape)
        away -= (away * some).sum(axis=1)[:, None] * some
        length = np.linalg.norm(away, axis=1)[:, None]
        near = cosine * some + np.sqrt(1 - cosine ** 2) * away / np.where(length, length, 1)
        # Few vectors at a time: each has a distance to every cell of the grid.
        ranks = [self._ranks(some[at:at + 32], near[at:at + 32]) for at in range(0, len(some), 32)]
        self.visits = int(np.quantile(np.concatenate(ranks), RECALL, method="higher")) + 1

    def _ranks(self, points: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """How many cells are nearer to each point than the home of its neighbour."""
        total, home = self._cell_distances(points), self._cell_distances(neighbours).argmin(axis=1)
        return (total < total[np.arange(len(points)), home][:, None]).sum(axis=1)

    def _cell_distances(self, points: np.ndarray) -> np.ndarray:
        first, second = (distances(half, book) for half, book in zip(self.halves(points), self.books,
                                                                     strict=True))
        return (first[:, :, None] + second[:, None, :]).reshape(len(points), -1)

    def halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points[:, :self.half], points[:, self.half:]

    def nearest_cells(self, point: np.ndarray) -> list[int]:
        """The cells that a vector visits, nearest first."""
        to_first, to_second = (distances(half, book)[0] for half, book in zip(
            self.halves(point[None]), self.books, strict=True))
        first, second = np.argsort(to_first, kind="stable"), np.argsort(to_second, kind="stable")
        a, b = to_first[first].tolist(), to_second[second].tolist()
        waiting, cells = [(a[0] + b[0], 0, 0)], []
        while waiting and len(cells) < self.visits:
            _, i, j = heapq.heappop(waiting)
            cells.append(int(first[i]) * len(b) + int(second[j]))
            if i + 1 < len(a):
                heapq.heappush(waiting, (a[i + 1] + b[j], i + 1, j))
            if i == 0 and j + 1 < len(b):  # so each cell is reached in one way only
                heapq.heappush(waiting, (a[0] + b[j + 1], 0, j + 1))
        return cells


def _visited(index: MultiIndex | None, width: int, unit: Column) -> Column:
    @F.arrow_udf("array<int>")
    def visit(vectors: pa.Array) -> pa.Array:
        rows = []
        for vector in vectors:
            values = np.frombuffer(vector.as_buffer())
            same = index is not None and len(values) == width
            rows.append(index.nearest_cells(values) if same else [0])
        return pa.array(rows, pa.list_(pa.int32()))

    return visit(unit)


def first_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the first one it is connected with by edges a-b."""
    first = np.arange(count)
    while True:
        least = np.minimum(first[a], first[b])
        after = first.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors that meet in one cell, or in two tiles of it.

    Of two vectors that meet in both their home cells, the cell of the smaller node counts.
    """
    cell, tile_a, tile_b = (table.column(c)[0].as_py() for c in ("cell", "tile_a", "tile_b"))
    node, copies, tile = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
    cells = np.array(table.column("cells").to_pylist())
    units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(node), -1)
    home = cells[:, 0]
    found = []
    lived_in = np.flatnonzero(home == cell)
    for at in range(0, len(lived_in), TILE):
        x = lived_in[at:at + TILE]
        i, y = np.nonzero(units[x] @ units.T >= cosine)
        x = x[i]
        both_here = home[y] == cell
        once = np.where(both_here, node[x] < node[y], True)
        if tile_a != tile_b:
            once &= tile[x] != tile[y]
        # The other home cell counts instead if x visits it and y is the smaller node.
        elsewhere = ~both_here & (node[y] < node[x]) & (cells[x] == home[y][:, None]).any(axis=1)
        keep = once & ~elsewhere
        found.append((x[keep], y[keep]))
    x, y = (np.concatenate([np.empty(0, int), *(pair[k] for pair in found)]) for k in (0, 1))
    links = np.zeros(len(node), np.int64)
    np.add.at(links, x, copies[y])
    np.add.at(links, y, copies[x])
    first, some = first_reached(len(node), x, y), links > 0
    return pa.table({"node": node[some], "links": links[some], "other": node[first[some]]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links,
    component_id, kept.

    Vectors are linked if their labels are equal and their cosine is at least ``cosine``.
    n_links counts the other vectors linked directly; component_id is the smallest vec_id
    reachable by links, and only the vector that bears it is kept.  A vector without a label,
    an id or a direction is linked with nothing, and so are vectors of unlike length.
    """
    rows = written(vectors.select("vec_id", "label", unit_vector(F.col("embedding")).alias("unit"))
                   .withColumn("digest", F.sha1("unit")), "unit_vectors")
    usable = rows.where("vec_id is not null and label is not null and unit is not null")
    same = ["label", "digest"]
    nodes = written(usable.groupBy(*same).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit")),
        "distinct_vectors")

    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(TRAINING_VECTORS).select("unit").collect()
    width = max((len(row["unit"]) // 8 for row in sample), default=0)
    points = [np.frombuffer(row["unit"]) for row in sample if len(row["unit"]) == 8 * width]
    codewords = int(np.clip(round((nodes.count() / CELL_VECTORS) ** 0.5), 4, 256))
    index = MultiIndex(np.array(points), codewords, cosine) if width > 1 else None

    # The first cell is a vector's home.
    placed = written(nodes.select(
        *same, "node", "copies", "unit", F.octet_length("unit").alias("width"),
        _visited(index, width, F.col("unit")).alias("cells")), "visited_cells")
    visits = placed.drop("digest").withColumn("cell", F.explode("cells"))
    cell = ["label", "width", "cell"]
    tiles = placed.select("label", "width", F.explode("cells").alias("cell")).groupBy(*cell).agg(
        F.ceil(F.count("*") / (2 * TILE)).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    met = visits.join(tiles, cell).withColumn("tile", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        *cell, "node", "copies", "unit", "cells", "tile",
        F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
    found = written(met.groupBy(*cell, "tile_a", "tile_b").applyInArrow(
        lambda table: _compare(table, cosine), "node bigint, links bigint, other bigint"), "links")

    linked = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.drop("unit").join(degrees, "node", "left").join(linked, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    alone = rows.where("not (vec_id is not null and label is not null and unit is not null)").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = usable.join(known, same).select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
