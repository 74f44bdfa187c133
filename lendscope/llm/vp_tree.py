"""Approximate nearest neighbours with one vantage-point tree per shard.

A node splits its vectors at the median distance from one of them, the vantage point, and keeps
each half's range of distances. By the triangle inequality no vector of a half is nearer to the
query than the gap between the query's own distance and that range. A half is skipped when the gap
times ``relax`` exceeds the k-th best distance so far: factor 1 gives exact search, larger
factors skip more. All queries of a block walk the tree together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from lendscope.llm.shards import SHARD_ROWS, finite_vectors, nearest

LEAF_ROWS = 64
RELAX = 1.3


def build_tree(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF_ROWS) -> dict:
    """Nested nodes: a leaf has ``rows``; others a vantage row and halves with distance ranges."""
    if len(rows) <= leaf:
        return {"rows": rows}
    # The row farthest from the first one: a vantage point at the edge splits best.
    vantage = rows[np.argmax(((vectors[rows] - vectors[rows[0]]) ** 2).sum(1))]
    far = np.sqrt(((vectors[rows] - vectors[vantage]) ** 2).sum(1))
    order = np.argsort(far, kind="stable")
    halves = [(part, far[part].min(), far[part].max()) for part in np.array_split(order, 2)]
    return {"vantage": vantage,
            "halves": [(build_tree(vectors, rows[part], leaf), low, high) for part, low, high in halves]}


def tree_index(relax: float = RELAX, leaf: int = LEAF_ROWS):
    """Builds a shard's tree and returns the search over it; see ``lendscope.llm.shards``."""
    def index(ids, vectors):
        tree = build_tree(vectors, np.arange(len(ids)), leaf)
        return lambda query_ids, queries, k: search_tree(tree, ids, vectors, query_ids, queries, k, relax)

    return index


def search_tree(root: dict, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
    """Per query the rows of its ``k`` nearest vectors found, nearest first, and their distances."""
    at = np.full((len(queries), k), -1)
    best = np.full((len(queries), k), np.inf)

    def visit(node: dict, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if "rows" in node:
            rows = node["rows"]
            for part in np.array_split(asked, -(-len(asked) * len(rows) * vectors.shape[1] // 2**21)):
                gap = np.sqrt(((queries[part][:, None] - vectors[rows][None]) ** 2).sum(2))
                gap[query_ids[part][:, None] == ids[rows][None]] = np.inf
                d = np.concatenate([best[part], gap], 1)
                a = np.concatenate([at[part], np.broadcast_to(rows, gap.shape)], 1)
                keep = np.lexsort((np.where(a < 0, np.iinfo(np.int64).max, ids[a]), d), axis=1)[:, :k]
                best[part], at[part] = np.take_along_axis(d, keep, 1), np.take_along_axis(a, keep, 1)
            return
        d = np.sqrt(((queries[asked] - vectors[node["vantage"]]) ** 2).sum(1))
        (inner, _, edge), _ = node["halves"]
        inside = d <= edge
        for turn in (inside, ~inside):  # the half that holds the query first, then the other
            for half, here in zip(node["halves"], (turn, ~turn)):
                tree, low, high = half
                bound = np.maximum(np.maximum(low - d[here], d[here] - high), 0) * relax
                visit(tree, asked[here][bound <= best[asked[here], -1]])

    visit(root, np.arange(len(queries)))
    at[np.isinf(best)] = -1
    return at, best


def nearest_vectors(table: DataFrame, is_query: str, k: int = 10, relax: float = RELAX,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): ``k`` near neighbours by Euclidean distance, nearest first.

    Zero vectors and those that ``finite_vectors`` rejects take no part; an empty table gives no rows.
    """
    return nearest(finite_vectors(table, allow_zero=False), is_query, k, tree_index(relax),
                   largest_first=False, shard_rows=shard_rows)
