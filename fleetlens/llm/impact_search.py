"""Exact nearest vectors by inner product, from an index ordered by impact.

The index deals vectors over blocks. A block's postings (vector, dimension, value) are grouped into segments
by dimension and by impact: the number of bits of the value's size. A search adds up the segments of the
highest impact for all vectors first, then those of the next one, and so on. What is still missing of a score
is at most the product of the lengths of what is missing of both vectors. The search of a block stops when this
bound proves that only few vectors can still be among the best; these are scored in full.

Queries meet every block, in slices, and the best of the blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import is_finite
from ..session import Scratch

#: Vectors of a block and queries of a slice, so that a task holds a bounded part of both.
BLOCK_VECTORS, SLICE_QUERIES = 8192, 2048

#: Queries that are compared with a block at a time.
STEP_QUERIES = 256

SEGMENT = "block int, impact int, dimension int, members array<int>, values array<long>, vec_ids array<long>"


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.coalesce(F.forall(vector, is_finite), F.lit(False))


def _parts(df: DataFrame, rows: int) -> int:
    return max(1, -(-df.count() // rows))


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(cuts, len(values)), pa.int32()), pa.array(values, kind))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row that each one comes from."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def build_index(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Segments of `vectors` (vec_id long, values array<long>), for `search`; write them to keep the index.

    A segment lists the vectors of a block, by number, whose value in a dimension has an impact, with these
    values; zeros have no posting. One more row per block, without dimension, gives the ids of its vectors.
    Vectors may differ in length. An empty table gives no rows.
    """
    blocks = _parts(vectors, block_vectors)

    def segments(block: pa.Table) -> pa.Table:
        values, member = _flat(block["values"])
        dimension = np.arange(len(values)) - np.searchsorted(member, member)
        impact = np.frexp(np.abs(values.astype(np.float64)))[1]
        order = np.lexsort((member, dimension, -impact))[:np.count_nonzero(values)]
        values, member, dimension, impact = values[order], member[order], dimension[order], impact[order]
        cuts = np.flatnonzero(np.append(True, (np.diff(impact) != 0) | (np.diff(dimension) != 0)))[:len(order)]
        ids = block["vec_id"].combine_chunks()
        number = pa.array([block["block"][0].as_py()] * (len(cuts) + 1), pa.int32())
        return pa.Table.from_arrays([
            number, pa.array([*impact[cuts].tolist(), None], pa.int32()), pa.array([*dimension[cuts].tolist(), None], pa.int32()),
            pa.concat_arrays([_lists(member, cuts, pa.int32()), pa.nulls(1, pa.list_(pa.int32()))]),
            pa.concat_arrays([_lists(values, cuts, pa.int64()), pa.nulls(1, pa.list_(pa.int64()))]),
            pa.concat_arrays([pa.nulls(len(cuts), pa.list_(pa.int64())), _lists(ids, np.array([0]), pa.int64())])],
            names=["block", "impact", "dimension", "members", "values", "vec_ids"])

    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "values")
    return dealt.groupBy("block").applyInArrow(segments, SEGMENT)


class Block:
    """The vectors of a block as the postings of each impact, highest first."""

    def __init__(self, index: pa.Table, dimensions: int):
        directory = index.filter(pa.compute.is_valid(index["vec_ids"]))
        self.ids = _flat(directory["vec_ids"])[0]
        segments = index.filter(pa.compute.is_valid(index["dimension"])).sort_by([("impact", "descending"), ("dimension", "ascending")])
        members, row = _flat(segments["members"])
        values, dimension = _flat(segments["values"])[0], segments["dimension"].to_numpy()[row]
        impact = segments["impact"].to_numpy()[row]
        known = dimension < dimensions  # the queries have no other dimensions
        members, values, dimension, impact = members[known], values[known], dimension[known], impact[known]
        self.vectors = np.zeros((len(self.ids), dimensions), np.int64)
        self.vectors[members, dimension] = values
        self.segments = [(members[same], dimension[same], values[same]) for same in (impact == i for i in np.unique(impact)[::-1])]


def _best(block: Block, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of all pairs that can be among the `k` best of a query in the block."""
    length = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    missing = (block.vectors.astype(np.float64) ** 2).sum(1)
    longest = np.sqrt(missing)
    # Scores stay within the product of the lengths, so these kinds of numbers hold them exactly.
    top = length.max(initial=0) * longest.max(initial=0)
    kind = np.float32 if top < 2 ** 24 else np.float64 if top < 2 ** 53 else np.int64
    weights, scores = queries.T.astype(kind), np.zeros((len(block.ids), len(queries)), kind)
    possible = block.ids[:, None] != ids[None, :]
    others = possible.copy()
    for members, dimension, values in block.segments:
        postings = np.zeros(block.vectors.shape, kind)
        postings[members, dimension] = values
        scores += postings @ weights
        missing -= np.bincount(members, values.astype(np.float64) ** 2, len(missing))
        reach = np.sqrt(np.maximum(missing, 0)) + longest * 1e-6  # more than rounding can take away
        if len(block.ids) <= k or (missing > longest ** 2 / 64).any():
            continue  # too early to tell vectors apart
        spread = reach[:, None] * length[None, :] + 1
        least = np.where(others, scores - spread, -np.inf)
        bar = np.partition(least, len(least) - k, axis=0)[len(least) - k]
        possible = others & (scores + spread >= bar)
        if possible.sum() <= 8 * k * len(queries):
            break
    vector, query = np.nonzero(possible)
    return query, vector, np.einsum("ij,ij->i", block.vectors[vector], queries[query])


def _search_block(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The `k` best vectors of a block for each query, equal scores by the smaller id."""
    values, row = _flat(queries["values"])
    place = np.arange(len(values)) - np.searchsorted(row, row)
    vectors = np.zeros((len(queries), int(place.max(initial=-1)) + 1), np.int64)
    vectors[row, place] = values
    ids, block, found = queries["query_id"].to_numpy(), Block(index, vectors.shape[1]), []
    for at in range(0, len(ids), STEP_QUERIES):
        query, vector, score = _best(block, ids[at:at + STEP_QUERIES], vectors[at:at + STEP_QUERIES], k)
        order = np.lexsort((block.ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((ids[at + query[first]], block.ids[vector[first]], score[first]))
    return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))


def search(index: DataFrame, queries: DataFrame, k: int = 5, slice_queries: int = SLICE_QUERIES) -> DataFrame:
    """The `k` vectors with the highest inner product for each of `queries` (query_id long, values array<long>).

    Returns query_id, rank (from 1), vec_id and score; equal scores by the smaller vec_id, and fewer rows if the
    index holds fewer vectors. Vectors with the query's own id are left out. Components that one side lacks
    count as 0. Scores must fit a long. An empty index or no queries give no rows.
    """
    slices, blocks = _parts(queries, slice_queries), (index.agg(F.max("block")).first()[0] or 0) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("slice", every(slices)).groupBy("block", "slice")
    right = queries.select("query_id", "values", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int").alias("slice"),
                           every(blocks).alias("block")).groupBy("block", "slice")

    def scan(segments: pa.Table, some: pa.Table) -> pa.Table:
        if not len(segments) or not len(some):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        return _search_block(segments, some, k)

    found = left.cogroup(right).applyInArrow(scan, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, chosen: Column, k: int = 5) -> DataFrame:
    """`search` over all usable rows of `vectors` (vec_id, embedding) for those that `chosen` picks."""
    scratch = Scratch(vectors.sparkSession, "impact-search")
    numbers = vectors.where(usable("embedding")).select("vec_id", whole_numbers("embedding").alias("values"), chosen.alias("chosen"))
    numbers = scratch.table(numbers, "vectors")
    index = scratch.table(build_index(numbers), "index")
    return search(index, numbers.where("chosen").select(F.col("vec_id").alias("query_id"), "values"), k)
