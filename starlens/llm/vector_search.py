"""Nearest neighbours by inner product, found with forests of hash prefixes.

Each tree of a forest keeps the vectors sorted by a string of bits, the sides
of random planes on which a vector lies, so vectors with a common prefix are
neighbours in one sorted array. A query descends each tree to its longest
prefix and then ascends all trees together, one bit at a time, until the
matches are enough; these are scored exactly.

The vectors are dealt over blocks of bounded size with a forest each, and every
block answers the queries in batches. A query meets the same share of the
vectors however many there are, so recall does not depend on their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one forest, and queries that it answers at a time, about.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096
TREES, HASH_BITS = 64, 12
#: Ascending ends when the trees' matches add up to this many times the block.
MATCH_SHARE = 1.5


class PrefixForest:
    """Sorted arrays of hash strings over the rows of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = HASH_BITS):
        self.trees, self.bits = trees, bits
        self.planes = np.random.default_rng(0).standard_normal((vectors.shape[1], trees * bits))
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, its first bit the highest."""
        found = [(part @ self.planes > 0).reshape(-1, self.trees, self.bits) @ (1 << np.arange(self.bits)[::-1])
                 for part in np.array_split(vectors, len(vectors) // 2048 + 1)]
        return np.concatenate(found).T.astype(np.int32)

    def matches(self, queries: np.ndarray, share: float = MATCH_SHARE):
        """For each query, the rows that match its longest prefixes in any tree."""
        codes, size = self.codes(queries), self.order.shape[1]
        low = np.zeros((self.bits + 1, *codes.shape), np.int32)
        high = np.zeros_like(low)
        for depth in range(self.bits + 1):
            rest = self.bits - depth
            start = codes >> rest << rest
            for tree, known in enumerate(self.sorted):
                low[depth, tree] = np.searchsorted(known, start[tree])
                high[depth, tree] = np.searchsorted(known, start[tree] + (1 << rest))
        enough = (high - low).sum(1) >= share * size
        depths = np.where(enough.any(0), self.bits - enough[::-1].argmax(0), 0)
        for query, depth in enumerate(depths):
            found = np.zeros(size, bool)
            for tree, order in enumerate(self.order):
                found[order[low[depth, tree, query]:high[depth, tree, query]]] = True
            yield np.flatnonzero(found)


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: F.Column, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` nearest rows of ``vectors`` (vec_id, embedding) for each row where ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. A row is no neighbour of
    its own id. Rows without an id, and vectors that are NULL, zero or hold a
    NULL or non-finite component, take no part. Only vectors of the same length
    are compared. Of equal vectors only those with the smallest ids can be
    among the nearest, so no more of them are searched.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")).dropDuplicates(["vec_id", "embedding"])
    queries = rows.where("is_query")
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    known = rows.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= neighbours + 1)
    count = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    blocks, batches = count["rows"] // BLOCK_VECTORS + 1, count["queries"] // BLOCK_QUERIES + 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "embedding", "width", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if block.num_rows and batch.num_rows:
            data, asked = (np.asarray(pa.concat_arrays(t["embedding"].chunks).flatten()).reshape(t.num_rows, -1)
                           for t in (block, batch))
            ids, asking = np.asarray(block["vec_id"]), np.asarray(batch["vec_id"])
            for k, near in enumerate(PrefixForest(data).matches(asked)):
                near = near[ids[near] != asking[k]]
                # einsum adds up in the same order for every row, so equal vectors get equal scores.
                score = np.einsum("ij,j->i", data[near], asked[k])
                if len(near) > neighbours:
                    top = score >= np.partition(score, -neighbours)[-neighbours]
                    near, score = near[top], score[top]
                best = np.lexsort((ids[near], -score))[:neighbours]
                found["query_id"].append(np.full(len(best), asking[k]))
                found["vec_id"].append(ids[near[best]])
                found["score"].append(score[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *parts]).astype(kinds[name])
                         for name, parts in found.items()})

    key = ["width", "block", "batch"]
    near = (dealt(known, "block", blocks, "batch", batches).groupBy(*key)
            .cogroup(dealt(queries, "batch", batches, "block", blocks).groupBy(*key))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
