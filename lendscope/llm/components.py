"""Connected components of a graph given as links between long keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import checkpointed


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label): the least node of each linked node's component.

    Every round hands each node the least label among its neighbours and then the label of the
    node that its own label names, which shortens long chains quickly. A hub costs one row per
    task, because the least label is combined before the shuffle. Rounds are checkpointed, so a
    lost executor costs one round. Loops and repeated links are harmless.
    """
    a, b = links.columns
    both = checkpointed(links.select(F.col(a).alias("node"), F.col(b).alias("next"))
                        .union(links.select(F.col(b), F.col(a))).distinct())
    labels = checkpointed(both.groupBy("node").agg(F.least("node", F.min("next")).alias("label")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("next"), "label"), "next")
                .groupBy("node").agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                F.least("label", "near").alias("label"))
        via = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        step = checkpointed(step.join(via, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("further", "label")).alias("label")))
        moved = step.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = step.select("node", "label")
        if not moved:
            return labels
