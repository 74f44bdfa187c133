"""Shards of near equal size by a minimax contiguous partition.

Documents with equal texts form a group that stays in one shard. The groups stand in the order of a
hash of their text. The smallest capacity with which a greedy walk over their sizes needs no more than the
wanted number of shards is found by bisection, and the shards are cut where that walk cuts.

The driver never holds all groups. It starts with the sizes of fixed ranges of the hash. A walk over
ranges gives a lower and an upper bound of each cut and so of the capacity; only ranges in which a cut
can still fall are split further, until the cuts are exact.

A group as large as an even share of what is left has a shard of its own, so that one enormous group
doesn't let the walk fill few shards to its size and leave the others empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shared import stored, text_of

SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: The driver holds the sizes of about 2 ** RANGE_BITS ranges of groups.
RANGE_BITS = 16
#: Rows of a shard that one task numbers, about.
ROWS_NUMBERED = 100_000


class Ranges:
    """Consecutive ranges of groups: least group, bytes, most bytes of a group, number of groups."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows = rows[np.argsort(rows[:, 0])]
        self.first, self.bytes, self.largest, self.groups = rows.T
        self.ends = np.cumsum(self.bytes)
        self.starts = self.ends - self.bytes

    def walk(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where greedily filled shards end at most (hopeful) or at least, in bytes from the first group."""
        ends, at = [], 0
        while at < self.ends[-1] and len(ends) < shards:
            full = at + capacity
            i = int(np.searchsorted(self.ends, full, "right"))  # the range with the group that doesn't fit
            if i == len(self.ends):
                at = int(self.ends[-1])
            elif self.groups[i] == 1:
                at = int(self.starts[i])
            else:
                at = full if hopeful else max(int(self.starts[i]), full - int(self.largest[i]) + 1)
            ends.append(at)
        return ends

    def capacity(self, shards: int, hopeful: bool) -> int:
        """The least capacity with which the walk reaches the last group."""
        total = int(self.ends[-1])
        low, high = max(int(self.largest.max()), -(-total // shards)), total
        while low < high:
            middle = (low + high) // 2
            if self.walk(middle, shards, hopeful)[-1] == total:
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, shards: int) -> np.ndarray:
        """The ranges of several groups in which a cut can fall."""
        least = self.walk(self.capacity(shards, True), shards, False)
        most = self.walk(self.capacity(shards, False), shards, True)
        found = np.zeros(len(self.first), bool)
        for a, b in zip(least, [*most, *[int(self.ends[-1])] * len(least)]):
            found |= (self.starts < max(b, a + 1)) & (self.ends > a)
        return np.flatnonzero(found & (self.groups > 1))


def contiguous_cuts(groups: DataFrame, shards: int, range_bits: int = RANGE_BITS) -> list[int]:
    """The first group of each shard but the first; ``groups`` has group (a hash) and bytes."""
    def summed(some: DataFrame, bits: int) -> np.ndarray:
        rows = some.groupBy(F.shiftright("group", 64 - bits)).agg(
            F.min("group"), F.sum("bytes"), F.max("bytes"), F.count(F.lit(1))).collect()
        return np.array([r[1:] for r in rows], np.int64).reshape(-1, 4)

    bits = range_bits
    ranges = Ranges(summed(groups, bits))
    if not len(ranges.first):
        return []
    while len(split := ranges.undecided(shards)):
        inside = groups.sparkSession.createDataFrame(
            [(int(k) >> (64 - bits),) for k in ranges.first[split]], "range long")
        parts = groups.join(F.broadcast(inside), F.shiftright("group", 64 - bits) == F.col("range"), "left_semi")
        bits = min(64, bits + max(1, range_bits - len(split).bit_length()))
        ranges = Ranges(np.concatenate([np.delete(ranges.rows, split, 0), summed(parts, bits)]))
    cuts = ranges.walk(ranges.capacity(shards, True), shards, True)[:-1]
    return [int(ranges.first[np.searchsorted(ranges.starts, at)]) for at in cuts]


def shard_documents(docs: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES,
                    range_bits: int = RANGE_BITS) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (its place there, gapless from 0).

    A document's size is its text's UTF-8 bytes plus ``row_bytes``. A NULL text counts as empty.
    Rows that repeat a ``doc_id`` or a whole row are documents of their own. With fewer groups than
    shards, some shards stay empty. Input columns named ``shard`` or ``slot`` are replaced.
    """
    rest = [c for c in docs.columns if c not in ("shard", "slot")]
    group = F.xxhash64(text_of())  # texts whose hashes collide stay together, which breaks nothing
    sizes = docs.select(group.alias("group"), (F.octet_length(text_of()) + row_bytes).cast("long").alias("bytes"))
    groups = stored(sizes.groupBy("group").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")),
                    "text_groups")
    left, rows = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    own = []  # groups with a shard of their own
    for key, size in groups.orderBy(F.desc("bytes"), "group").select("group", "bytes").limit(shards - 1).collect():
        if size * (shards - len(own)) < left:
            break
        own.append(key)
        left -= size
    cuts = contiguous_cuts(groups.filter(~F.col("group").isin(own)), shards - len(own), range_bits)

    # Renamed, so that no column clashes with those added here, yet unread ones stay in the scan.
    keyed = docs.select(*(F.col(f"`{c}`").alias(f"own {c}") for c in rest), group.alias("group"),
                        F.xxhash64("doc_id").alias("order"))
    among = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut <= F.col("group")))
    alone = F.array_position(F.array(*map(F.lit, own)).cast("array<long>"), F.col("group"))
    shard = F.when(alone > 0, shards - alone).otherwise(among).cast("int")
    # Each shard is numbered in parts, as one of them may hold much of the table.
    placed = (keyed.withColumn("shard", shard)
              .withColumn("part", F.pmod("order", F.lit(1 + rows // ROWS_NUMBERED))).drop("group"))
    before = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order", "own doc_id"))
    return (placed.withColumn("within", within).join(before, ["shard", "part"])
            .select(*(F.col(f"`own {c}`").alias(c) for c in rest), "shard",
                    (F.col("before") + F.col("within") - 1).alias("slot")))
