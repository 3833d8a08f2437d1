"""Nearest vectors by hierarchical navigable small-world graphs, one per shard.

Rows are dealt into shards by a hash of their id. Each shard becomes one row of
an index table: its vectors and, as flat arrays, the neighbours of every node at
every level. A query walks the graph of each shard, and the shards' nearest are
merged.

The nodes of a graph are in random order, and the levels are its beginnings: the
lowest holds all nodes, each higher one the first sixteenth of the one below. A
node's candidates are the nodes nearest to it among those before it, which gives
the early nodes their far-reaching links, and the nodes that chose it. Of these
it keeps the ones that lie nearer to it than to each other, so that links lead
in all directions.

Equal vectors share a node, which lists their ids, so copies neither crowd out
other neighbours nor are lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.materialize import CheckpointTables
from salesflow.operators.ranking import rank_within

SHARD_ROWS = 16_384
MIN_SHARDS = 8
LINKS = 32  # neighbours of a node
CANDIDATES = 32  # from which they are chosen, in each direction
LEVEL_RATIO = 16
BREADTH = 128  # nodes a search keeps in view at the lowest level
QUERY_BLOCK = 8192
_ROWS_AT_ONCE = 512
_VISITS = 8

def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, all entries finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest_before(vectors: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """For every row the nearest of the rows before it, and their squared distances; -1 where there are fewer."""
    n, squares = len(vectors), np.einsum("ij,ij->i", vectors, vectors)
    near, far = np.full((n, many), -1, np.int32), np.full((n, many), np.inf, np.float32)
    for a in range(0, n, _ROWS_AT_ONCE):
        b = min(a + _ROWS_AT_ONCE, n)
        distance = squares[:b] - 2 * (vectors[a:b] @ vectors[:b].T)
        distance[np.arange(b) >= np.arange(a, b)[:, None]] = np.inf
        k = min(many, b)
        chosen = np.argpartition(distance, k - 1, axis=1)[:, :k]
        found = np.take_along_axis(distance, chosen, 1)
        near[a:b, :k] = np.where(np.isinf(found), -1, chosen)
        far[a:b, :k] = found + squares[a:b, None]
    return near, far


def _spread_out(vectors: np.ndarray, near: np.ndarray, far: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates the `links` that lie nearer to it than to one another, then the nearest others."""
    out = np.full((len(near), links), -1, np.int32)
    for a in range(0, len(near), _ROWS_AT_ONCE):
        order = np.argsort(far[a : a + _ROWS_AT_ONCE], axis=1, kind="stable")
        ids, own = (np.take_along_axis(x[a : a + _ROWS_AT_ONCE], order, 1) for x in (near, far))
        points = vectors[ids]
        squares = np.einsum("ijk,ijk->ij", points, points)
        between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            kept[:, c] = (ids[:, c] >= 0) & ~(kept[:, :c] & (between[:, c, :c] < own[:, c, None])).any(axis=1)
        first = np.argsort(np.where(ids < 0, 2, ~kept), axis=1, kind="stable")[:, :links]
        out[a : a + len(ids), : first.shape[1]] = np.take_along_axis(ids, first, 1)
    return out


def _frame(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Centre and greatest extent of a shard; in units of these, single precision tells distances apart."""
    centre = vectors.mean(axis=0, dtype=np.float64)
    return centre, float(np.abs(vectors - centre).max()) or 1.0


def _within(frame: tuple[np.ndarray, float], vectors: np.ndarray) -> np.ndarray:
    return np.clip((vectors - frame[0]) / frame[1], -1e9, 1e9).astype(np.float32)


def build_graph(vectors: np.ndarray, links: int = LINKS, candidates: int = CANDIDATES) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every node, level after level from the lowest, and the number of nodes of each level."""
    near, far = _nearest_before(vectors, candidates)
    node, place = np.nonzero(near >= 0)
    chosen, distance = near[node, place], far[node, place]
    levels, parts = [len(vectors)], []
    while levels[-1] > LEVEL_RATIO * 2:
        levels.append(-(-levels[-1] // LEVEL_RATIO))
    for size in levels:
        # The reverse of each link, nearest first, as many as there are links forwards.
        inside = node < size
        to, by, apart = chosen[inside], node[inside], distance[inside]
        order = np.lexsort((apart, to))
        to, by, apart = to[order], by[order], apart[order]
        rank = np.arange(len(to)) - np.searchsorted(to, to)
        few = rank < candidates
        back, back_far = np.full((size, candidates), -1, np.int32), np.full((size, candidates), np.inf, np.float32)
        back[to[few], rank[few]], back_far[to[few], rank[few]] = by[few], apart[few]
        both, both_far = np.hstack([near[:size], back]), np.hstack([far[:size], back_far])
        parts.append(_spread_out(vectors, both, both_far, links))
    return np.concatenate(parts), np.array(levels, np.int32)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, begin: np.ndarray, breadth: int) -> np.ndarray:
    """The up to `breadth` nodes nearest to each query that a walk over the links finds from `begin`, nearest first.

    All queries walk together. Each step looks at the neighbours of the nearest
    nodes in view that weren't visited yet; what falls out of view never is.
    """
    n, width = len(queries), max(breadth, begin.shape[1], _VISITS + 1)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for no node

    def distances(of: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.where(ids < 0, np.float32(np.inf), squares[ids] - 2 * (vectors[ids] @ queries[of][:, :, None])[:, :, 0])

    view, apart = np.full((n, width), -1, np.int32), np.full((n, width), np.inf, np.float32)
    waiting = apart.copy()  # distances of the nodes in view that weren't visited
    view[:, : begin.shape[1]] = begin
    apart[:, : begin.shape[1]] = waiting[:, : begin.shape[1]] = distances(np.arange(n), begin)
    seen[np.arange(n)[:, None], begin] = True
    going = np.arange(n)
    while len(going):
        row = going[:, None]
        visit = np.argpartition(waiting[going], _VISITS, axis=1)[:, :_VISITS]
        nodes = np.where(np.isinf(waiting[row, visit]), -1, view[row, visit])
        waiting[row, visit] = np.inf
        more = (nodes >= 0).any(axis=1)
        going, row, nodes = going[more], row[more], nodes[more]
        ids = np.where(nodes[:, :, None] < 0, -1, links[nodes]).reshape(len(going), _VISITS * links.shape[1])
        ids.sort(axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        ids[seen[row, ids]] = -1
        seen[row, ids] = True
        far = distances(going, ids)
        all_far = np.hstack([apart[going], far])
        best = np.argpartition(all_far, width - 1, axis=1)[:, :width]
        view[going] = np.take_along_axis(np.hstack([view[going], ids]), best, 1)
        apart[going] = np.take_along_axis(all_far, best, 1)
        waiting[going] = np.take_along_axis(np.hstack([waiting[going], far]), best, 1)
    order = np.argsort(apart, axis=1, kind="stable")[:, :breadth]
    return np.take_along_axis(view, order, 1)


def search_graph(vectors: np.ndarray, links: np.ndarray, levels: np.ndarray, queries: np.ndarray, breadth: int) -> np.ndarray:
    """Nodes near each query, nearest first; -1 where there are fewer than `breadth`."""
    begin = np.tile(np.arange(levels[-1]), (len(queries), 1))
    ends = np.cumsum(levels)
    for end, size in reversed(list(zip(ends, levels))):
        begin = _walk(vectors, links[end - size : end], queries, begin, breadth if size == levels[0] else LEVEL_RATIO)
    return begin


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS, min_shards: int = MIN_SHARDS) -> DataFrame:
    """An index table of `vectors` (vec_id, embedding), one row per shard.

    Rows without vec_id or usable vector are left out. Vectors of different
    lengths lie in different shards. `shard_rows` bounds the memory of a task,
    about 1 KB a row; larger shards make searches cheaper. Small tables are cut
    into `min_shards`, so that several tasks share the work.
    """
    known = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.size("embedding").alias("dims"), "embedding")
    kind = known.schema["embedding"].dataType.simpleString()
    shards = max(min_shards, -(-known.count() // shard_rows))
    dealt = known.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        table = table.sort_by([("dims", "ascending"), ("shard", "ascending"), ("order", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        dims, shard = table["dims"].to_numpy(), table["shard"].to_numpy()
        cuts = np.flatnonzero(np.diff(dims, prepend=-1) | np.diff(shard, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(dims)]):
            own = table["embedding"].slice(a, b - a).combine_chunks().flatten().to_numpy().reshape(b - a, dims[a])
            own = own + own.dtype.type(0)  # minus zero becomes zero
            _, first, node = np.unique(own.view(np.dtype((np.void, own.itemsize * dims[a]))).ravel(), return_index=True, return_inverse=True)
            place = np.empty(len(first), np.int64)
            place[np.argsort(first)] = np.arange(len(first))
            node, points = place[node], own[np.sort(first)]
            ids = table["vec_id"].slice(a, b - a).to_numpy()
            order = np.lexsort((ids, node))
            links, levels = build_graph(_within(_frame(points), points))
            starts = np.searchsorted(node[order], np.arange(len(points) + 1))
            one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(
                [pa.array(dims[a : a + 1]), pa.array(shard[a : a + 1]), one(points.ravel(), None), one(links.ravel(), pa.int32()), one(levels, pa.int32()), one(starts, pa.int32()), one(ids[order], pa.int64())],
                ["dims", "shard", "vectors", "links", "levels", "first", "ids"],
            )

    return dealt.withColumn("order", F.xxhash64("vec_id", F.lit("order"))).repartitionById(shards, F.col("shard")).mapInArrow(
        run, f"dims int, shard int, vectors {kind}, links array<int>, levels array<int>, first array<int>, ids array<long>"
    )


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, breadth: int = BREADTH) -> DataFrame:
    """The `k` nearest indexed vectors of each query (vec_id, embedding), by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the distance in double
    precision; equal distances rank by smaller vec_id. A query isn't its own
    neighbour: rows with its id are left out. Queries without id or usable
    vector, or of a length that the index doesn't hold, have no result. Queries
    come in blocks, and each block is sent to each shard once.
    """
    known = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    known = known.select(F.col("vec_id").alias("query_id"), F.size("embedding").alias("dims"), F.col("embedding").cast("array<double>").alias("embedding"))
    shards = index.agg(F.max("shard")).first()[0]
    if shards is None:
        return known.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = -(-known.count() // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1)))
    blocked = known.groupBy("dims", block.alias("block")).agg(F.collect_list(F.struct("query_id", "embedding")).alias("queries"))
    sent = blocked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                flat = lambda name: batch.column(name)[r].values.to_numpy()
                dims = batch.column("dims")[r].as_py()
                vectors, links, first, ids = flat("vectors").reshape(-1, dims), flat("links").reshape(-1, LINKS), flat("first"), flat("ids")
                asked = batch.column("queries")[r].values
                frame = _frame(vectors)
                single = _within(frame, vectors)
                query_ids, points = asked.field("query_id").to_numpy(), asked.field("embedding").flatten().to_numpy().reshape(-1, dims)
                for a in range(0, len(points), _ROWS_AT_ONCE):
                    part = points[a : a + _ROWS_AT_ONCE]
                    found = search_graph(single, links, flat("levels"), _within(frame, part), breadth)
                    exact = np.sqrt(((vectors[found].astype(np.float64) - part[:, None]) ** 2).sum(axis=2))
                    # k + 1 ids of a node are enough, also if one is the query's own.
                    count = np.where(found < 0, 0, np.minimum(first[found + 1] - first[found], k + 1))
                    row = np.repeat(np.repeat(np.arange(len(part)), found.shape[1]), count.ravel())
                    step = np.arange(len(row)) - np.repeat(np.cumsum(count.ravel()) - count.ravel(), count.ravel())
                    vec_id, score = ids[np.repeat(first[found].ravel(), count.ravel()) + step], np.repeat(exact.ravel(), count.ravel())
                    query_id = query_ids[a + row]
                    other = vec_id != query_id
                    row, query_id, vec_id, score = row[other], query_id[other], vec_id[other], score[other]
                    order = np.lexsort((vec_id, score, row))
                    best = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < k]
                    yield pa.RecordBatch.from_arrays([pa.array(query_id[best]), pa.array(vec_id[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])

    pairs = index.join(sent, ["dims", "shard"]).select("dims", "vectors", "links", "levels", "first", "ids", "queries")
    found = pairs.mapInArrow(run, "query_id long, vec_id long, score double")
    ranked = rank_within(found, ["query_id"], [F.asc("score"), F.asc("vec_id")], keep_top=k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Index `vectors`, write the index, and search it for `queries`; see `build_index` and `nearest`."""
    return nearest(CheckpointTables(vectors.sparkSession, "neighbours")(build_index(vectors)), queries, k)
