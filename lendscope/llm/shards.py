"""Nearest rows of a stated query set among all vectors, searched shard by shard.

Vectors are dealt into shards of similar size by a hash of their id, so equal or popular vectors
spread. A shard's vectors reach its task first, and its index is built once; the queries follow in
a stream and are answered in blocks, so that no task holds more than a shard and a block. A window keeps
each query's best rows, and Spark applies that limit before the shuffle as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shared import checkpointed

SHARD_ROWS = 2048
QUERY_BLOCK = 1024
#: Takes ids and vectors of queries, and how many to find; returns per query the positions in the
#: shard and their scores (position -1: none).
Search = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
#: Builds a shard's index from its ids and vectors.
Index = Callable[[np.ndarray, np.ndarray], Search]
_FOUND = "query_id long, vec_id long, score double"


def finite_vectors(table: DataFrame, allow_zero: bool = True) -> DataFrame:
    """(vec_id, embedding as doubles) of the usable rows, one per id.

    Left out: a NULL id, a NULL or empty vector, NULL or non-finite components and, unless allowed,
    the zero vector. Of rows that repeat an id, the least vector counts.
    """
    e = F.col("embedding")
    usable = F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (table.select("vec_id", e.cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & (F.size(e) > 0) & usable))
    if not allow_zero:
        rows = rows.filter(F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of rows whose vectors have one length."""
    return rows["vec_id"].to_numpy(), rows["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, tuple[np.ndarray, np.ndarray]]]:
    """Runs of rows of one shard and kind: (width, shard), whether they ask, and their ids and vectors."""
    for batch in batches:
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(int) for c in ("width", "shard", "asks")], 1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, end in zip(starts, starts[1:]):
            if start < end:
                yield tuple(keys[start, :2]), bool(keys[start, 2]), _matrix(batch.slice(start, end - start))


def answers(batches: Iterator[pa.RecordBatch], index: Index, k: int, query_block: int) -> Iterator[pa.RecordBatch]:
    """What each shard finds for its queries; rows come shard by shard, vectors before queries."""
    for _, pieces in groupby(_pieces(batches), lambda piece: piece[0]):
        ids, search, held, count = None, None, [], 0

        def answer() -> pa.RecordBatch:
            query_ids, queries = map(np.concatenate, zip(*held))
            rows, score = search(query_ids, queries, k)
            some = rows >= 0
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, rows.shape[1])[some.ravel()]), pa.array(ids[rows[some]]),
                 pa.array(score[some].astype(float))], names=["query_id", "vec_id", "score"])

        for _, asks, piece in pieces:
            if not asks:
                held.append(piece)
                continue
            if search is None:
                if not held:
                    continue  # no vector of this length in the shard
                ids, vectors = map(np.concatenate, zip(*held))
                search, held = index(ids, vectors), []
            while len(piece[0]):
                room = query_block - count
                held.append((piece[0][:room], piece[1][:room]))
                count += len(held[-1][0])
                piece = piece[0][room:], piece[1][room:]
                if count == query_block:
                    yield answer()
                    held, count = [], 0
        if count:
            yield answer()


def nearest(vectors: DataFrame, is_query: str, k: int, index: Index, largest_first: bool,
            shard_rows: int = SHARD_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best other vectors, ties to the lesser id.

    ``vectors`` has vec_id and embedding; ``is_query`` is an SQL condition on it. Only vectors of equal
    length are compared.
    """
    vectors = checkpointed(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                                          F.size("embedding").alias("width")))
    shards = max(1, -(-vectors.count() // shard_rows))
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = (vectors.select("*", dealt.alias("shard"), F.lit(False).alias("asks"))
            .union(vectors.filter(is_query).select("*", every.alias("shard"), F.lit(True).alias("asks"))))
    # A stated number, because adaptive execution would join partitions that are small but take long.
    tasks = min(shards, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = (rows.repartition(tasks, "width", "shard").sortWithinPartitions("width", "shard", "asks")
             .mapInArrow(lambda batches: answers(batches, index, k, query_block), _FOUND))
    best = F.desc("score") if largest_first else F.asc("score")
    order = Window.partitionBy("query_id").orderBy(best, F.asc("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
