"""Shards against the best contiguous partition found by trying every capacity."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm.sharding import Ranges, contiguous_cuts, shard_documents


def needed(sizes, capacity):
    shards, filled = 1, 0
    for size in sizes:
        if filled + size > capacity:
            shards, filled = shards + 1, 0
        filled += size
    return shards


@pytest.mark.parametrize("seed, range_bits", [(1, 2), (2, 4), (3, 16), (4, 1)])
def test_cuts_have_the_least_capacity(spark, seed, range_bits):
    rng = random.Random(seed)
    groups = sorted((rng.randrange(-2**63, 2**63), rng.choice([rng.randrange(1, 50), rng.randrange(1, 3000)]))
                    for _ in range(300))
    cuts = contiguous_cuts(spark.createDataFrame(groups, "group long, bytes long"), 7, range_bits)
    filled = defaultdict(int)
    for key, size in groups:
        filled[sum(cut <= key for cut in cuts)] += size
    sizes = [size for _, size in groups]
    least = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(sizes, c) <= 7)
    assert max(filled.values()) == least and len(filled) <= 7


def test_bounds_of_a_walk_over_ranges():
    rng = np.random.default_rng(5)
    keys, sizes = np.arange(200), rng.integers(1, 100, 200)
    single = Ranges(np.stack([keys, sizes, sizes, np.ones(200, int)], 1))
    whole = Ranges(np.array([[i, sizes[i:i + 10].sum(), sizes[i:i + 10].max(), 10] for i in range(0, 200, 10)]))
    for capacity in range(150, 3000, 50):
        exact = single.walk(capacity, 6, True)
        least, most = (whole.walk(capacity, 6, hopeful) for hopeful in (False, True))
        assert all(a <= b for a, b in zip(least, exact)) and all(a <= b for a, b in zip(exact, most))


def test_shards_of_documents(spark):
    rng = random.Random(3)
    texts = ["copied " * 40] * 900 + ["x" * rng.randrange(200) + str(i) for i in range(2000)] + [None, "", "y" * 90_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(1, "again", "s")] * 2 + [(None, "n", "s")],
                                 "doc_id long, text string, shard string").repartition(4)
    got = shard_documents(docs, 8).withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))) + 16).collect()
    assert len(got) == len(texts) + 3
    slots, sizes, shards_of = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        shards_of[r.text or ""].add(r.shard)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())
    # The two large groups have shards of their own; the others share the rest nearly evenly.
    even = sorted(sizes.values())[:-2]
    assert max(even) - min(even) < 0.05 * max(even)
    assert shard_documents(docs.limit(0), 8).count() == 0
    assert {r.shard for r in shard_documents(docs.limit(1), 8).collect()} <= set(range(8))
