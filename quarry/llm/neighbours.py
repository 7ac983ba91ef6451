"""Approximate nearest neighbours by inner product, after the SRS method (Sun et al., 2014).

Vectors are projected to a few dimensions with Gaussian (2-stable) coefficients and indexed
by a kd-tree there. A query takes the tree's leaves in order of projected distance and
verifies their vectors in full, until a chi-square test says that a vector nearer than the
k-th best so far would, with high probability, have shown up already. Inner products become
distances by the usual extra coordinate that gives all vectors the same length.

Vectors lie in shards of about equal size, placed by length and position, and each vector
in one shard only. A query searches the shard of its own place first. The k-th best found
there and the chi-square test on each shard's bounds tell which other shards may still hold a
nearer vector, and the query goes to these. A task holds one shard while queries pass by, so
memory does not grow with the data. Vectors without any structure, such as random directions
in many dimensions, have no far shards: there every query visits every shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import job_folder

PROJECTED = 8
LEAF = 64
SHARD = 16_384
# Places are told apart by at most this many cells, found from about so many vectors.
MOST_CELLS = 1_024
SAMPLED = 16_384
CERTAINTY = 0.97
FOUND = "query_id long, vec_id long, score double"
BOUNDS = "shard string, size int, longest double, low array<double>, high array<double>"


def chi_square_below(x: np.ndarray, freedom: int) -> np.ndarray:
    """P(chi-square variable < x) for an even number of degrees of freedom."""
    half = np.minimum(x, 1e3) / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest dimension at its median."""
    open_nodes, leaves = [np.arange(len(points))], []
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        inside = points[rows]
        order = np.argpartition(inside[:, np.ptp(inside, axis=0).argmax()], len(rows) // 2)
        open_nodes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def coefficients(size: int) -> np.ndarray:
    """The projection of vectors of ``size`` numbers and their extra coordinate."""
    return np.random.default_rng(7).normal(size=(size + 1, PROJECTED))


def project(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors, brought to equal length by an extra coordinate and projected, and that length."""
    squares = (vectors**2).sum(1)
    extra = np.sqrt(squares.max() - squares)
    return np.column_stack([vectors, extra]) @ coefficients(vectors.shape[1]), float(np.sqrt(squares.max()))


def may_be_nearer(gap: np.ndarray, longest: np.ndarray | float, limit: np.ndarray, lengths: np.ndarray,
                  certainty: float = CERTAINTY) -> np.ndarray:
    """Whether vectors at the squared projected distance ``gap`` may beat the score ``limit``."""
    known = np.isfinite(limit)
    # Squared distance of a vector with that score: both have length ``longest``.
    distance = 2 * longest**2 - 2 * np.where(known, limit, 0) * longest / lengths
    ratio = np.where(known, gap / np.maximum(distance, 1e-12 * longest**2), 0)
    return chi_square_below(ratio, PROJECTED) < certainty


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                 known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of at least the ``k`` best vectors found for each query.

    ``known`` gives the k-th best score that each query has found elsewhere.
    """
    known = np.full(len(queries), -np.inf) if known is None else known
    low, longest = project(vectors)
    lengths = np.sqrt((queries**2).sum(1))
    asked = queries * (longest / lengths)[:, None] @ coefficients(vectors.shape[1])[:-1]
    leaves = kd_leaves(low)
    floor = np.array([low[rows].min(0) for rows in leaves])
    top = np.array([low[rows].max(0) for rows in leaves])
    gaps = np.zeros((len(queries), len(leaves)))
    for dimension in range(PROJECTED):
        at = asked[:, dimension, None]
        gaps += np.maximum(np.maximum(floor[:, dimension] - at, at - top[:, dimension]), 0) ** 2
    order = gaps.argsort(1)
    # Room for ties at the last place, which are settled on exact scores later.
    kept = 2 * k + 1
    best = np.full((len(queries), kept), -np.inf)
    rows_of = np.full((len(queries), kept), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        limit = best[active].copy()
        limit = np.maximum(np.partition(limit, kept - k - 1, axis=1)[:, kept - k - 1], known[active])
        active = active[may_be_nearer(gaps[active, order[active, step]], longest, limit, lengths[active])]
        if not len(active):
            break
        leaf = order[active, step]
        by_leaf = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
        for group in np.split(by_leaf, cuts):
            asking, rows = active[group], leaves[leaf[group[0]]]
            scores = queries[asking] @ vectors[rows].T
            scores[ids[rows] == query_ids[asking, None]] = -np.inf
            better = scores.max(1) > best[asking].min(1)
            if better.any():
                asking = asking[better]
                merged = np.hstack([best[asking], scores[better]])
                places = np.hstack([rows_of[asking], np.broadcast_to(rows, (len(asking), len(rows)))])
                chosen = np.argpartition(-merged, kept - 1, axis=1)[:, :kept]
                best[asking] = np.take_along_axis(merged, chosen, 1)
                rows_of[asking] = np.take_along_axis(places, chosen, 1)
    query, place = np.nonzero(np.isfinite(best))
    row = rows_of[query, place]
    # Summed in one fixed order, so that equal vectors get equal scores.
    scores = np.concatenate([np.zeros(0)] + [
        (queries[query[i:i + 65_536]] * vectors[row[i:i + 65_536]]).sum(1) for i in range(0, len(row), 65_536)])
    return query, row, scores


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and vector of the rows that can be compared: finite, not null and not all zero."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the place of every vector: its projection and its length."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("vector"))
        sizes = pc.list_value_length(column).to_numpy()
        places = np.zeros((len(column), PROJECTED + 1))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = matrix(column.take(pa.array(rows)))
            places[rows] = np.column_stack([vectors @ coefficients(size)[:-1], np.sqrt((vectors**2).sum(1))])
        yield batch, places


def cut_space(places: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """A complete kd-tree of about ``cells`` leaves: (dimension, bound) of node 1, 2, 3, ..."""
    tree, parts = [], [places]
    while 2 * len(parts) <= cells:
        halves = []
        for inside in parts:
            dimension = int(np.ptp(inside, axis=0).argmax()) if len(inside) else 0
            bound = float(np.median(inside[:, dimension])) if len(inside) else 0.0
            tree.append((dimension, bound))
            left = inside[:, dimension] <= bound
            halves += [inside[left], inside[~left]]
        parts = halves
    return tree


def cell_of(places: np.ndarray, tree: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of ``cut_space`` that each place lies in."""
    node = np.ones(len(places), np.int64)
    if tree:
        dimension, bound = map(np.array, zip(*tree))
        for _ in range((len(tree) + 1).bit_length() - 1):
            value = places[np.arange(len(places)), dimension[node - 1]]
            node = 2 * node + (value > bound[node - 1])
    return node


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shard of sorted vectors: its length and its bounds after projection."""
    for shard, vectors, _, _ in _shards(batches):
        if vectors is not None:
            low, longest = project(vectors)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "size": pa.array([vectors.shape[1]], pa.int32()), "longest": [longest],
                                              "low": [low.min(0)], "high": [low.max(0)]})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray | None, np.ndarray, pa.RecordBatch | None]]:
    """Shards of rows sorted by shard, vectors before queries: each with a batch of its queries at a time.

    A shard without queries comes once, with None.
    """
    shard, held, ids, asked = None, [], [], False

    def whole():
        return (np.concatenate(held) if held else None), (np.concatenate(ids) if ids else np.zeros(0, np.int64))

    for batch in batches:
        names = batch.column(batch.schema.get_field_index("shard"))
        kind = batch.column(batch.schema.get_field_index("is_query")).to_numpy(zero_copy_only=False)
        codes = names.dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(kind.astype(np.int8)) != 0)) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(codes))):
            if a == b:
                continue
            if names[a].as_py() != shard:
                if shard is not None and not asked:
                    yield shard, *whole(), None
                shard, held, ids, asked = names[a].as_py(), [], [], False
            part = batch.slice(a, b - a)
            if kind[a]:
                asked = True
                yield shard, *whole(), part
            else:
                held.append(matrix(part.column(part.schema.get_field_index("vector"))))
                ids.append(part.column(part.schema.get_field_index("id")).to_numpy())
    if shard is not None and not asked:
        yield shard, *whole(), None


def _search(placed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best vectors of ``placed`` (shard, id, vector) for the queries sent to their shard."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors, ids, part in _shards(batches):
            if vectors is None or part is None:
                continue
            query_ids, known = (part.column(part.schema.get_field_index(n)).to_numpy() for n in ("id", "known"))
            queries = matrix(part.column(part.schema.get_field_index("vector")))
            query, row, scores = search_shard(vectors, ids, queries, query_ids, k, known)
            yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": ids[row], "score": scores})

    rows = placed.select("shard", F.lit(False).alias("is_query"), "id", "vector", F.lit(0.0).alias("known")).unionByName(
        asked.select("shard", F.lit(True).alias("is_query"), "id", "vector", "known"))
    return rows.repartition("shard").sortWithinPartitions("shard", "is_query").mapInArrow(search, FOUND)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", shard_size: int = SHARD) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row of ``queries``.

    Vectors that are null, empty, all zero or hold null or non-finite numbers take no part;
    vectors of different lengths are never compared. A query's own id is left out. Ties go
    to the smaller id. Fewer than ``k`` candidates give fewer rows, an empty table none.
    Repeated rows count once. Returns query_id, rank (from 1), vec_id and score.
    """
    spark, folder = table.sparkSession, job_folder(table.sparkSession, "neighbours")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # Of equal vectors only the k + 1 smallest ids can be among the nearest k.
    same = Window.partitionBy("vector").orderBy("vec_id")
    usable = usable_vectors(table, id_column, vector_column).distinct().withColumn("copy", F.row_number().over(same)).filter(
        F.col("copy") <= k + 1).select(F.col("vec_id").alias("id"), "vector")
    asked = usable_vectors(queries, id_column, vector_column).distinct().select(F.col("vec_id").alias("id"), "vector")
    usable = stored(usable, "vectors")
    total = usable.count()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, places in _places(batches):
            yield pa.RecordBatch.from_pydict({"place": list(places)})

    cells = min(MOST_CELLS, total // shard_size)
    some = usable.sample(min(1.0, SAMPLED / max(total, 1)), 7).mapInArrow(sample, "place array<double>").collect() if cells > 1 else []
    tree = cut_space(np.array([row[0] for row in some]).reshape(-1, PROJECTED + 1), cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, places in _places(batches):
            yield batch.append_column("cell", pa.array(cell_of(places, tree), pa.int64()))

    in_cells = [rows.mapInArrow(place, "id long, vector array<double>, cell long").withColumn("size", F.size("vector"))
                for rows in (usable, asked)]
    # A cell may hold many vectors all the same; these are dealt to as many shards as they fill.
    parts = stored(in_cells[0].groupBy("size", "cell").agg(F.ceil(F.count("*") / shard_size).alias("parts")), "cells")
    placed, asked = (rows.join(parts, ["size", "cell"], how).withColumn("shard", F.concat_ws(
        "-", "size", "cell", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))))) for rows, how in zip(in_cells, ("inner", "left")))
    placed = stored(placed.select("shard", "id", "vector"), "shards")
    asked = stored(asked.select("shard", "id", "vector", F.lit(float("-inf")).alias("known")), "queries")
    near = stored(_search(placed, asked, k), "near")

    sorted_rows = placed.withColumn("is_query", F.lit(False)).repartition("shard").sortWithinPartitions("shard")
    bounds = sorted_rows.mapInArrow(_bounds, BOUNDS).collect()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries copied to each other shard that may hold a nearer vector."""
        for batch in batches:
            home = np.array(batch.column(0).to_pylist(), object)
            sizes = pc.list_value_length(batch.column(2)).to_numpy()
            known = batch.column(3).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = matrix(batch.column(2).take(pa.array(rows)))
                lengths = np.sqrt((vectors**2).sum(1))
                flat = vectors / lengths[:, None] @ coefficients(size)[:-1]
                for shard, of_size, longest, low, high in bounds:
                    if of_size != size:
                        continue
                    at = flat * longest
                    gap = (np.maximum(np.maximum(np.array(low) - at, at - np.array(high)), 0) ** 2).sum(1)
                    sent = rows[may_be_nearer(gap, longest, known[rows], lengths) & (home[rows] != shard)]
                    if len(sent):
                        copied = batch.take(pa.array(sent))
                        yield pa.RecordBatch.from_arrays([pa.array([shard] * len(sent)), *copied.columns[1:]], copied.schema.names)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    last = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").alias("limit"))
    limited = asked.join(last, "id", "left").select("shard", "id", "vector", F.coalesce("limit", "known").alias("known"))
    far = _search(placed, limited.mapInArrow(send, limited.schema), k)
    return near.union(far).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
