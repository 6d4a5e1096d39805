"""Approximate nearest neighbours: a forest of random-projection trees, searched through one queue.

Each tree halves the space again and again, by the plane between two vectors of a sample.  A query pops the
nearest unsearched branch of all trees from one priority queue until it has seen enough leaves; the vectors
in them are then ranked by their exact inner product.

How many leaves are enough is measured, not assumed: for `PROBES` queries the true neighbours are found by
brute force, and the search goes as far as it takes to find `RECALL` of them.  Vectors in clusters need few
leaves.  Vectors without any structure need many, as with any index.

The planes are fitted on at most about `SAMPLE` vectors; every vector is indexed.  A leaf that holds very many
(say, copies of one vector) is searched in blocks, so no task holds more than `BLOCK` of them.

Vectors that are null, zero, of unusual length, or that hold null or non-finite components take no part, nor do
null ids.  Rows that repeat an id are one item, whose score is its best.  Equal scores are ranked by id.  A query
never finds its own id.  Empty tables give empty results.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

TREES, DEPTH, SAMPLE, BLOCK = 4, 6, 100_000, 16_384
PROBES, RECALL = 128, 0.95
# Fewer vectors than this in a leaf don't repay the search for it.
LEAST_LEAF = 100

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Planes in heap order: the branches of node i are 2i+1, below its plane, and 2i+2."""

    planes: np.ndarray      # trees x nodes x dimensions
    offsets: np.ndarray     # trees x nodes
    radius: float           # the length of the longest vector
    depth: int

    def sides(self, points: np.ndarray) -> np.ndarray:
        """How far each point lies above the plane of each node, as points x trees x nodes."""
        trees, nodes, size = self.planes.shape
        return (points @ self.planes.reshape(-1, size).T).reshape(-1, trees, nodes) - self.offsets

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree; the leaves of all trees are numbered on."""
        sides, trees = self.sides(points), np.arange(len(self.planes))
        node = np.zeros((len(points), len(trees)), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (sides[np.arange(len(points))[:, None], trees, node] > 0)
        return node - (2**self.depth - 1) + trees * 2**self.depth

    def search(self, sides: np.ndarray, rows: np.ndarray, visits: int, least: int) -> list[int]:
        """The leaves to look into for a query, nearest first: `visits` of them, and `least` rows of one tree.

        A branch is as far away as the planes between, by the sum of their squares.  Empty leaves don't count.
        """
        first_leaf, sides = 2**self.depth - 1, sides.tolist()
        queue = [(0.0, tree, 0) for tree in range(len(sides))]
        found, seen = [], [0] * len(sides)
        while queue and (len(found) < visits or max(seen) < least):
            far, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                side = sides[tree][node]
                near = 2 * node + 1 + (side > 0)
                heapq.heappush(queue, (far + side * side, tree, 4 * node + 3 - near))
                node = near
            leaf = node - first_leaf + tree * 2**self.depth
            if rows[leaf]:
                found.append(leaf)
                seen[tree] += rows[leaf]
        return found


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length: the nearest then has the largest product."""
    rest = np.sqrt(np.maximum(radius**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def query_points(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Queries on the same sphere; their length doesn't change the order of products."""
    return np.column_stack([vectors * (radius / np.linalg.norm(vectors, axis=1))[:, None], np.zeros(len(vectors))])


def fit_forest(sample: np.ndarray, radius: float, depth: int, trees: int = TREES, seed: int = 7) -> Forest:
    """Planes midway through a sample: each node's points are halved across the line between two of them."""
    points, rng = on_sphere(sample, radius), np.random.default_rng(seed)
    nodes = 2**depth - 1
    planes, offsets = np.zeros((trees, nodes, points.shape[1])), np.zeros((trees, nodes))
    for tree in range(trees):
        inside = {0: np.arange(len(points))}
        for node in range(nodes):
            own = inside.pop(node)
            a, b = rng.integers(0, len(own), 2) if len(own) else (0, 0)
            across = points[own[a]] - points[own[b]] if a != b else np.zeros(points.shape[1])
            if not across.any():
                across = rng.normal(size=points.shape[1])
            planes[tree, node] = across / np.linalg.norm(across)
            side = points[own] @ planes[tree, node]
            offsets[tree, node] = np.median(side) if len(own) else 0.0
            inside[2 * node + 1], inside[2 * node + 2] = own[side <= offsets[tree, node]], own[side > offsets[tree, node]]
    return Forest(planes, offsets, radius, depth)


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `k` largest scores of each row; equal ones by id.  Minus infinity is never taken."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _true_neighbours(indexed: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> list:
    """The leaves of the exact neighbours of a few queries, by brute force over all rows."""
    shared = indexed.sparkSession.sparkContext.broadcast((ids, vectors))

    def scan(batches):
        import pyarrow as pa

        ids, vectors = shared.value
        held = None
        for batch in batches:
            other = batch.column("id").to_numpy()
            scores = vectors @ _matrix(batch.column("vector")).T
            scores[ids[:, None] == other] = -np.inf
            row, column = best(scores, other, k)
            new = (row, other[column], scores[row, column], _matrix(batch.column("leaves")).astype(np.int64)[column])
            held = new if held is None else tuple(np.concatenate(x) for x in zip(held, new))
            order = np.lexsort((held[1], -held[2], held[0]))
            order = order[np.arange(len(order)) - np.searchsorted(held[0][order], held[0][order]) < k]
            held = tuple(x[order] for x in held)
        if held is not None and len(held[0]):
            yield pa.RecordBatch.from_pydict({"query": held[0], "id": held[1], "score": held[2], "leaves": list(held[3])})

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = indexed.mapInArrow(scan, "query long, id long, score double, leaves array<long>")
    return found.withColumn("place", place).where(F.col("place") <= k).select("query", "leaves").collect()


def _enough_visits(forest: Forest, truth: list, sides: np.ndarray, rows: np.ndarray, recall: float) -> int:
    """How many leaves a search has to look into to find the share `recall` of the true neighbours."""
    places = []
    for query in range(len(sides)):
        order = {leaf: i for i, leaf in enumerate(forest.search(sides[query], rows, len(rows), 0))}
        places += [min(order[leaf] for leaf in t["leaves"]) for t in truth if t["query"] == query]
    return 1 + int(np.quantile(places, recall, method="higher")) if places else 1


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows that take part, as `id` and `vector`."""
    v = F.col(vector_column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The `k` vectors with the largest inner product with each query: `query_id`, `rank`, `vec_id`, `score`.

    `queries` has the columns of `vectors`, and may be some of its rows.
    """
    spark = vectors.sparkSession
    rows, asked = _usable(vectors, id_column, vector_column), _usable(queries, id_column, vector_column)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square"))
    size = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if size is None or asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (x.where(F.size("vector") == size["size"]) for x in (rows, asked))

    share = min(1.0, SAMPLE / size["n"])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").limit(2 * SAMPLE).toArrow()
    depth = max(1, min(DEPTH, int(size["n"] / LEAST_LEAF).bit_length() - 1))
    forest = fit_forest(_matrix(sample.column("vector").combine_chunks()), size["square"] ** 0.5, depth)
    shared = spark.sparkContext.broadcast(forest)

    def index(batches):
        import pyarrow as pa

        forest = shared.value
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(on_sphere(_matrix(batch.column("vector")), forest.radius))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves))], names=["id", "vector", "leaves"])

    vector_type = dict(rows.dtypes)["vector"]
    indexed = materialize(rows.mapInArrow(index, f"id long, vector {vector_type}, leaves array<long>"), "leaves")
    counts = np.zeros(len(forest.planes) * 2**depth, np.int64)
    for leaf, n in indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        counts[leaf] = n

    probes = asked.orderBy(F.xxhash64("id"), "id").limit(PROBES).toArrow()
    probe_ids, probe_vectors = probes.column("id").to_numpy(), _matrix(probes.column("vector").combine_chunks())
    visits = _enough_visits(forest, _true_neighbours(indexed, probe_ids, probe_vectors, k),
                            forest.sides(query_points(probe_vectors, forest.radius)), counts, recall)
    blocks = -(-counts // BLOCK)

    def search(batches):
        import pyarrow as pa

        forest = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sides = forest.sides(query_points(_matrix(batch.column("vector")), forest.radius))
                leaves = [forest.search(s, counts, visits, k + 1) for s in sides]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    # Each leaf's vectors are dealt over its blocks, and each query goes to all blocks of its leaves.
    of_leaf = F.element_at(F.array(*[F.lit(int(n)).cast("long") for n in blocks]), (F.col("leaf") + 1).cast("int"))
    leaf = F.explode("leaves").alias("leaf")
    held = indexed.select("id", "vector", leaf).select(
        "leaf", F.pmod(F.xxhash64("id"), of_leaf).alias("block"), F.lit(0).alias("asks"), "id", "vector")
    sent = (asked.mapInArrow(search, f"id long, vector {vector_type}, leaves array<long>").select("id", "vector", leaf)
            .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), of_leaf - 1)).alias("block"), F.lit(1).alias("asks"), "id", "vector"))

    def rank(batches):
        import pyarrow as pa

        block, ids, vectors = None, [], []
        for whole in batches:
            keys = np.column_stack([whole.column(c).to_numpy() for c in ("leaf", "block", "asks")])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                own, other = whole.column("id").slice(a, b - a).to_numpy(), _matrix(whole.column("vector").slice(a, b - a))
                if tuple(keys[a, :2]) != block:
                    block, ids, vectors = tuple(keys[a, :2]), [], []
                if not keys[a, 2]:
                    ids.append(own)
                    vectors.append(other)
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for i in range(0, len(own), 256):
                        scores = other[i:i + 256] @ vectors[0].T
                        scores[own[i:i + 256, None] == ids[0]] = -np.inf
                        row, column = best(scores, ids[0], k)
                        yield pa.RecordBatch.from_pydict({"query_id": own[i:i + 256][row], "vec_id": ids[0][column], "score": scores[row, column]})

    found = held.unionByName(sent).repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks").mapInArrow(rank, FOUND)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
