"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Centroids learned from a sample divide the vectors into lists of similar size.
A vector near the boundary of several clusters is put into each of their lists.
A graph over the centroids, small enough for a task's memory, is searched for the
lists of a vector; a query reads every list whose centroid is at most some
ratio farther than the nearest one, and further lists, nearest first, while those
hold few vectors.  The ratio is measured: a few queries are compared with all
vectors, and it is as small as their true neighbours allow.  Inner products
become distances by giving every vector one more component that brings it to
the largest length of all.

Neighbouring lists form regions, which are cut into parts of bounded size and
scanned by a task each.  A query reaches a part once, with the lists it reads
there, and leaves it with its best vectors only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

#: Vectors and queries that one task compares, and queries among them at a time.
_PART_VECTORS, _PART_QUERIES, _BLOCK = 16_384, 8192, 128

#: Queries that are compared with all vectors to find the ratio for the others.
_MEASURED = 100


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


class CentroidGraph:
    """Centroids linked to their neighbours and to some far ones, searched best first."""

    def __init__(self, centres: np.ndarray, longest: float, near: int = 16, far: int = 8) -> None:
        self.centres, self.longest = centres, longest
        n = len(centres)
        rng = np.random.default_rng(n)
        links = [
            np.append(np.argsort(((centres - c) ** 2).sum(axis=1), kind="stable")[1 : near + 1], rng.integers(0, n, far))
            for c in centres
        ]
        self.links = np.array(links, np.int64).reshape(n, -1)
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 16)).astype(int))

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the component that turns the largest inner product into the smallest distance."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack([vectors * (self.longest / length), np.zeros_like(length)])
        return np.hstack([vectors, np.sqrt(np.maximum(0, self.longest**2 - length**2))])

    def lists(
        self, lifted: np.ndarray, ratio: float, most: int | None = None, sizes: np.ndarray | None = None, enough: int = 0
    ) -> Iterator[np.ndarray]:
        """For each vector the centroids found within ``ratio`` times the nearest one's distance, nearest first.

        With the ``sizes`` of all lists, there are as many more centroids as it
        takes for their lists to hold ``enough`` entries together, or all.
        """
        for i in range(0, len(lifted), 256):
            block = lifted[i : i + 256]
            found = self._search(block, ratio, most)
            order = np.argsort(found, axis=1, kind="stable")
            for x, distances, near in zip(block, found, order):
                count = int((distances <= ratio * distances[near[0]]).sum())
                count = max(1, count if most is None else min(count, most))
                if sizes is not None and sizes[near[:count]].sum() < enough:
                    # The search may not have met enough centroids, so all are compared.
                    near = np.argsort(((self.centres - x) ** 2).sum(axis=1), kind="stable")
                    count = max(count, int(np.searchsorted(np.cumsum(sizes[near]), enough)) + 1)
                yield near[:count]

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """Distances of vectors to all centroids."""
        squares = (lifted**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * lifted @ self.centres.T
        return np.sqrt(np.maximum(squares, 0))

    def _search(self, x: np.ndarray, ratio: float, most: int | None) -> np.ndarray:
        """Distances to the centroids that the search has met, infinity for all others.

        It ends when no open centroid is within the ratio, or, if only ``most``
        are wanted, within the nearest few times as many.
        """
        rows = np.arange(len(x))[:, None]
        found = np.full((len(x), len(self.centres)), np.inf)
        opened = np.zeros(found.shape, bool)
        squares, centre_squares = (x**2).sum(axis=1), (self.centres**2).sum(axis=1)
        kept = None if most is None else min(4 * most, len(self.centres)) - 1

        def meet(at: np.ndarray, nodes: np.ndarray) -> None:
            products = np.einsum("qd,qnd->qn", x[at[:, 0]], self.centres[nodes])
            found[at, nodes] = np.sqrt(np.maximum(squares[at] + centre_squares[nodes] - 2 * products, 0))

        meet(rows, np.broadcast_to(self.entries, (len(x), len(self.entries))))
        while True:
            waiting = np.where(opened, np.inf, found)
            nearest = waiting.argmin(axis=1)
            bound = 1.02 * ratio * found.min(axis=1)
            if kept is not None:
                bound = np.minimum(bound, np.partition(found, kept, axis=1)[:, kept])
            distance = waiting[rows[:, 0], nearest]
            going = np.flatnonzero((distance <= bound) & (distance < np.inf))
            if not len(going):
                return found
            opened[going, nearest[going]] = True
            meet(going[:, None], self.links[nearest[going]])


def _balanced_centres(sample: np.ndarray, lists: int, rounds: int = 15) -> np.ndarray:
    """k-means whose smallest clusters are moved into the largest ones between rounds."""
    rng = np.random.default_rng(len(sample))
    centres = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    for i in range(rounds):
        near = np.argmin((centres**2).sum(axis=1) - 2 * sample @ centres.T, axis=1)
        sizes = np.bincount(near, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if i < rounds - 3:
            large, small = np.argsort(-sizes, kind="stable"), np.argsort(sizes, kind="stable")
            for a, b in zip(large, small):
                if sizes[a] < 1.5 * len(sample) / lists or sizes[b] > 0.5 * len(sample) / lists:
                    break
                centres[b] = sample[rng.choice(np.flatnonzero(near == a))]
    return centres


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows with a finite, non-zero vector."""
    values = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return values.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def build_index(vectors: DataFrame, list_size: int = 256, sample_size: int = 20_000) -> CentroidGraph | None:
    """Learn centroids for lists of about ``list_size`` vectors from the ``sample_size`` ids with the smallest hashes.

    There are at most ``sample_size / 8`` lists; with more vectors the lists grow.
    None if there are no vectors.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    if not rows:
        return None
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("vector").toArrow()
    values = _matrix(sample.column("vector"))
    lists = max(1, min(rows // list_size, len(values) // 8))
    lifted = np.hstack([values, np.sqrt(np.maximum(0, longest**2 - (values**2).sum(axis=1, keepdims=True)))])
    centres = _balanced_centres(lifted, lists)
    # Lists with numbers close together are near each other, so that few regions hold what a query reads.
    _, _, axes = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False)
    return CentroidGraph(centres[np.argsort(centres @ axes[0], kind="stable")], longest)


def _with_lists(
    vectors: DataFrame,
    index: CentroidGraph,
    ratio: float,
    most: int | None = None,
    sizes: np.ndarray | None = None,
    enough: int = 0,
) -> DataFrame:
    """Every vector with the numbers of its lists; with ``sizes``, the vectors are queries."""
    shared = vectors.sparkSession.sparkContext.broadcast((index, sizes))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                graph, held = shared.value
                lifted = graph.lift(_matrix(batch.column("vector")), query=held is not None)
                found = [np.sort(f) for f in graph.lists(lifted, ratio, most, held, enough)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), lists], ["vec_id", "vector", "lists"])

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, lists array<int>")


def _best(queries: np.ndarray, q_ids: np.ndarray, vectors: np.ndarray, v_ids: np.ndarray, readable: np.ndarray | None, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and inner products of each query's ``k`` best readable vectors; equal scores go to the smaller id."""
    scores = queries.astype(np.float32) @ vectors.astype(np.float32).T
    scores[q_ids[:, None] == v_ids] = -np.inf
    if readable is not None:
        scores[~readable] = -np.inf
    last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    # Single precision only tells which scores are worth computing exactly.
    slack = 1e-5 * np.linalg.norm(queries, axis=1) * np.sqrt((vectors**2).sum(axis=1).max(initial=0))
    found = []
    for query, row, least in zip(queries, scores, last - slack):
        near = np.flatnonzero((row >= least) & (row > -np.inf))
        exact = (vectors[near] * query).sum(axis=1)
        order = np.lexsort([v_ids[near], -exact])[:k]
        found.append((near[order], exact[order]))
    return found


def _scan(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """One row per query of a part: its best vectors there, among the lists it reads."""
    ids, best = [], []
    if queries.num_rows and postings.num_rows:
        q, v = _matrix(queries.column("vector")), _matrix(postings.column("vector"))
        q_ids, v_ids = queries.column("vec_id").to_numpy(), postings.column("vec_id").to_numpy()
        held = np.unique(postings.column("lists").combine_chunks().flatten().to_numpy())

        def marks(column: pa.ChunkedArray) -> np.ndarray:
            column = column.combine_chunks()
            lists, rows = column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(held, lists), len(held) - 1)
            marked = np.zeros((len(column), len(held)), np.float32)
            marked[rows, at] = held[at] == lists
            return marked

        reads, holds = marks(queries.column("lists")), marks(postings.column("lists"))
        for i in range(0, len(q), _BLOCK):
            block = slice(i, i + _BLOCK)
            for query, (rows, scores) in zip(q_ids[block], _best(q[block], q_ids[block], v, v_ids, reads[block] @ holds.T > 0, k)):
                ids.append(query)
                best.append([{"order": -score, "vec_id": vec} for score, vec in zip(scores.tolist(), v_ids[rows].tolist())])
    kind = pa.list_(pa.struct([("order", pa.float64()), ("vec_id", pa.int64())]))
    return pa.table({"query_id": pa.array(ids, pa.int64()), "best": pa.array(best, kind)})


def _reading_ratio(postings: DataFrame, queries: DataFrame, index: CentroidGraph, k: int, recall: float) -> float:
    """The ratio within which the lists hold a share ``recall`` of the true neighbours of some queries."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_MEASURED).select("vec_id", "vector").toArrow()
    if not sample.num_rows:
        return 1.0
    shared = queries.sparkSession.sparkContext.broadcast((_matrix(sample.column("vector")), sample.column("vec_id").to_numpy()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, ids = shared.value
        for batch in batches:
            if batch.num_rows:
                found = _best(asked, ids, _matrix(batch.column("vector")), batch.column("vec_id").to_numpy(), None, k)
                rows = pa.array(np.concatenate([rows for rows, _ in found]))
                number = pa.array(np.repeat(np.arange(len(found)), [len(rows) for rows, _ in found]))
                scores = pa.array(np.concatenate([scores for _, scores in found]))
                yield pa.RecordBatch.from_arrays([number, scores, batch.column("lists").take(rows)], ["query", "score", "lists"])

    true = postings.mapInArrow(compare, "query long, score double, lists array<int>")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = true.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "lists").collect()
    distances = index.distances(index.lift(shared.value[0], query=True))
    nearest = np.maximum(distances.min(axis=1), 1e-9 * index.longest)
    ratios = np.sort([distances[row["query"], row["lists"]].min() / nearest[row["query"]] for row in true])
    return float(max(1.0, ratios[min(len(ratios) - 1, int(recall * len(ratios)))])) if len(ratios) else 1.0


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    list_size: int = 256,
    boundary_ratio: float = 1.3,
    copies: int = 2,
    recall: float = 0.95,
) -> DataFrame:
    """For every row of ``queries``, the ``k`` vectors of ``df`` found with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision.  A query never finds its own id; equal scores
    go to the smaller id; there are fewer than ``k`` rows if the table is
    smaller.  Null, zero and non-finite vectors, vectors with null components
    and vectors of unusual length take no part on either side.  Ids must be unique.

    A vector is listed under up to ``copies`` centroids within
    ``boundary_ratio`` of the nearest.  A query reads as many lists as it takes
    to find about ``recall`` of all true neighbours, and more until they hold at
    least ``4 * (k + 1)`` different vectors or all there are.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = usable_vectors(df, id_col, vector_col)
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    of_length = F.size("vector") == (usual["n"] if usual else 0)
    vectors = vectors.where(of_length)
    index = build_index(vectors, list_size)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors only the k + 1 smallest ids can be among a query's best.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    listed = vectors.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1).drop("n")
    postings = _with_lists(listed, index, boundary_ratio, copies).checkpoint()
    sizes = np.zeros(len(index.centres), np.int64)
    for row in postings.select(F.explode("lists").alias("list")).groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    usable = usable_vectors(queries, id_col, vector_col).where(of_length)
    ratio = _reading_ratio(postings, usable, index, k, recall)
    # A vector is in at most ``copies`` of the lists that are counted.
    asked = _with_lists(usable, index, ratio, sizes=sizes, enough=copies * 4 * (k + 1)).checkpoint()

    # At most one region per list, so these arrays are small.
    region_of = np.cumsum(sizes) // _PART_VECTORS
    region_of = np.unique(region_of, return_inverse=True)[1]

    def by_region(rows: DataFrame) -> DataFrame:
        regions = F.array_distinct(F.transform("lists", lambda i: F.get(F.lit(region_of.tolist()), i)))
        return rows.withColumn("region", F.explode(regions))

    def parts(rows: DataFrame, size: int) -> Column:
        counts = dict(rows.groupBy("region").count().collect())
        return F.get(F.lit([-(-counts.get(region, 1) // size) for region in range(int(region_of.max()) + 1)]), F.col("region"))

    held, reading = by_region(postings), by_region(asked)
    v_parts, q_parts = parts(held, _PART_VECTORS), parts(reading, _PART_QUERIES)
    part, every = F.pmod(F.xxhash64("vec_id"), v_parts), lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    held = held.withColumn("v", part.cast("int")).withColumn("q", every(q_parts))
    reading = reading.withColumn("q", F.pmod(F.xxhash64("vec_id"), q_parts).cast("int")).withColumn("v", every(v_parts))
    keys = ["region", "v", "q"]
    found = reading.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        lambda a, b: _scan(a, b, k), "query_id long, best array<struct<order: double, vec_id: long>>"
    )
    # A vector of two regions is found twice, with the same score.
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k)
    merged = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "found"))
    return merged.select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", (-F.col("found.order")).alias("score"))
