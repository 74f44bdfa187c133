"""Exact top-k by inner product over an impact-ordered index, processed score at a time.

A shard's index holds, for each component, postings (vector, value) in segments of equal quantised
impact, the size of the value. All segments of one impact are added to the scores before any of a
lower one. What a vector has not contributed yet is bounded by Cauchy-Schwarz: the norm of its
unprocessed components times the query's norm. Processing stops once few vectors can still reach
the top ``k`` of each query by that bound; those are then scored exactly. If the bound never becomes
tight enough, all segments are processed and the scores are exact anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shards import SHARD_ROWS, finite_vectors, nearest

IMPACT_LEVELS = 6


def impact_segments(vectors: np.ndarray, levels: int = IMPACT_LEVELS) -> list[tuple[list, np.ndarray]]:
    """Per impact, highest first: its segments (component, rows, values) and each row's norm left."""
    size = np.abs(vectors)
    level = (size * levels // (size.max() + 1)).astype(int)
    out = []
    for impact in range(levels - 1, -1, -1):
        segments = [(c, rows, vectors[rows, c]) for c in range(vectors.shape[1])
                    if len(rows := np.flatnonzero(level[:, c] == impact))]
        left = np.sqrt((np.where(level < impact, vectors, 0) ** 2).sum(1))
        out.append((segments, left))
    return out


def impact_index(levels: int = IMPACT_LEVELS):
    """Builds a shard's postings and returns the search over them; see ``lendscope.llm.shards``."""
    def index(ids, vectors):
        vectors = vectors.astype(np.int64)
        postings = impact_segments(vectors, levels)
        return lambda query_ids, queries, k: search_postings(postings, ids, vectors, query_ids, queries, k)

    return index


def search_postings(postings: list, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                    queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the rows of its ``k`` highest inner products, highest first, and these."""
    n, k = len(ids), min(k, len(ids))
    score = np.zeros((len(queries), n))
    own = query_ids[:, None] == ids
    norm, size = (np.sqrt((x.astype(float) ** 2).sum(1)) for x in (queries, vectors))
    for segments, left in postings:
        # One product adds all segments of this impact to the scores of all queries.
        added = np.zeros((len(segments), n))
        for segment, (_, rows, values) in zip(added, segments):
            segment[rows] = values
        score += queries[:, [component for component, *_ in segments]] @ added
        if left.max() > np.abs(vectors).max():
            continue  # far from any proof yet
        slack = norm[:, None] * (left + 1e-9 * size)  # with room for rounding
        low = np.where(own, -np.inf, score - slack)
        reach = np.partition(low, n - k, axis=1)[:, n - k, None]
        possible = (score + slack >= reach) & ~own
        if possible.sum() <= max(8 * k * len(queries), n) or not left.any():
            break
    queries = queries.astype(np.int64)
    at = np.full((len(queries), k), -1)
    best = np.zeros((len(queries), k), np.int64)
    for q in range(len(queries)):
        rows = np.flatnonzero(possible[q])
        exact = vectors[rows] @ queries[q]
        top = np.lexsort((ids[rows], -exact))[:k]
        at[q, :len(top)], best[q, :len(top)] = rows[top], exact[top]
    return at, best


def top_inner_products(table: DataFrame, is_query: str, k: int = 5, scale: int = 256,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of floor(scale * x) vectors.

    Vectors that ``finite_vectors`` rejects take no part; an empty table gives no rows. Scores are
    exact while they stay below 2**53.
    """
    whole = finite_vectors(table).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))
    return (nearest(whole, is_query, k, impact_index(), largest_first=True, shard_rows=shard_rows)
            .withColumn("score", F.col("score").cast("long")))
