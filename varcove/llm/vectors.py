"""Exact top-k search by inner product, with whole blocks pruned by upper bounds.

Vectors are cut into blocks. For each block the largest and smallest value of every
dimension are known, which bounds the score that a query can reach there: the sum over
its dimensions of the larger product. A query visits blocks from the highest bound
down, scores a block through its stored matrix, and stops when the next bound falls
below its k-th best score. The result is exact.

Queries and vectors are dealt to a grid of bounded groups, each searched on its own;
the best of a query's groups make its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.hashing import lists
from varcove.sources.tables import read_table

BLOCK = 256
GROUP_VECTORS = 20_000
GROUP_QUERIES = 2_000
EXACT = float(1 << 53)
FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column; shorter ones end with zeros."""
    offsets, values = lists(column)
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _products(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where that is exact."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * queries.shape[1]
    if top < EXACT:
        return (queries.astype(np.float64) @ block.T.astype(np.float64)).astype(np.int64)
    return queries @ block.T


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query, vector, score) of each query, ties to the smaller vector id."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    # Vectors with the same strongest dimension stand together, which tightens the bounds.
    strongest = np.abs(vectors).argmax(axis=1) if width else np.zeros(len(vectors), np.int64)
    sign = np.take_along_axis(vectors, strongest[:, None], axis=1)[:, 0] > 0 if width else strongest
    order = np.lexsort((ids, sign, strongest))
    ids, vectors = ids[order], vectors[order]
    heads = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, heads), np.minimum.reduceat(vectors, heads)
    bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
    found = []
    for q, (query_id, query) in enumerate(zip(query_ids.tolist(), queries)):
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in np.argsort(-bounds[q], kind="stable").tolist():
            if len(best) == k and bounds[q, b] < best[-1]:
                break
            own = slice(heads[b], heads[b] + BLOCK)
            scores = _products(query[None], vectors[own])[0]
            other = ids[own] != query_id
            best_ids, best = np.concatenate([best_ids, ids[own][other]]), np.concatenate([best, scores[other]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found += zip([query_id] * len(best), best_ids.tolist(), best.tolist())
    return found


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search results of each cell, from rows sorted by cell."""
    held: list[pa.RecordBatch] = []

    def done() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        asks = rows.column("is_query")
        sides = [rows.filter(asks), rows.filter(pa.compute.invert(asks))]
        (qi, qm), (vi, vm) = ((s.column("id").to_numpy(), _matrix(s.column("vector"))) for s in sides)
        found = search_blocks(qi, qm, vi, vm, k) if len(qi) and len(vi) else []
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    for batch in batches:
        cell = batch.column("cell").to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and held[0].column("cell")[0].as_py() != cell[start]:
                yield done()
                held.clear()
            held.append(batch.slice(start, end - start))
    if held:
        yield done()


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables have the columns id (long) and vector (array of long). The score is the
    inner product; a shorter vector counts as if zeros followed. Ties go to the smaller
    id. A vector with the query's own id is no match for it. Rows without an id or
    vector take no part. Repeated query rows count once, repeated vectors each. An empty
    table on either side gives an empty result.
    """
    whole = "id IS NOT NULL AND vector IS NOT NULL"
    queries, vectors = queries.where(whole).dropDuplicates(["id"]), vectors.where(whole)
    rows, columns = 1 + queries.count() // GROUP_QUERIES, 1 + vectors.count() // GROUP_VECTORS
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = queries.select("id", "vector", F.lit(True).alias("is_query"), own(rows).alias("row"), spread(columns).alias("column"))
    held = vectors.select("id", "vector", F.lit(False).alias("is_query"), spread(rows).alias("row"), own(columns).alias("column"))
    cells = asked.unionByName(held).withColumn("cell", F.col("row") * columns + F.col("column"))
    found = cells.repartition(rows * columns, "cell").sortWithinPartitions("cell").mapInArrow(lambda b: _search(b, k), FOUND)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("under"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "match"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("match.vec_id").alias("vec_id"), (-F.col("match.under")).alias("score"))


def run_top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches among all ``embeddings`` for every hundredth of them."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(sound).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_matches(vectors.where("id % 100 = 0"), vectors)
