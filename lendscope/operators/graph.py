"""Households: loans linked through survey respondents who answered for several of them.

Connected components of the bipartite loan-respondent graph are found by
iterative minimum-label propagation, each round two joins and two
aggregations on the edge list, plus a pointer-jumping step that shortcuts
chains of labels. Labels only decrease, so the loop ends when a round
changes no label; with the shortcut the number of rounds grows with the
logarithm of the longest chain of links inside one household, not with the
data volume, and no round forms pairs of loans. Lineage is cut every few
rounds with ``checkpoint()`` into the cluster's checkpoint folder, so a lost
executor recomputes at most those rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.sources.store import ensure_checkpoint_dir

CHECKPOINT_EVERY = 3


def household_edges(surveys: DataFrame) -> DataFrame:
    """Distinct (loan_id, respondent_id) links from scored survey responses."""
    return (surveys.filter(F.col("loan_id").isNotNull() & F.col("respondent_id").isNotNull())
            .select("loan_id", "respondent_id").distinct())


def loan_components(edges: DataFrame) -> DataFrame:
    """(loan_id, label): the least loan_id of each loan's connected component."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("loan_id", F.col("loan_id").alias("label")).distinct()
    cached = None
    rounds = 0
    while True:
        rounds += 1
        per_respondent = (edges.join(labels, "loan_id")
                          .groupBy("respondent_id").agg(F.min("label").alias("rlabel")))
        pulled = (edges.join(per_respondent, "respondent_id")
                  .groupBy("loan_id").agg(F.min("rlabel").alias("new_label")))
        stepped = (labels.join(pulled, "loan_id", "left")
                   .select("loan_id", F.col("label").alias("_old"),
                           F.least("label", F.coalesce("new_label", "label")).alias("label")))
        # Pointer jumping: take the label of the loan your label names. Labels
        # are loan ids of the same component, so this only shortcuts chains,
        # halving their length each round instead of advancing one hop.
        hop = stepped.select(F.col("loan_id").alias("_via"), F.col("label").alias("_via_label"))
        updated = (stepped.join(hop, stepped["label"] == hop["_via"], "left")
                   .select("loan_id",
                           F.least("label", F.coalesce("_via_label", "label")).alias("label"),
                           "_old")
                   .withColumn("_moved", F.col("label") < F.col("_old")).drop("_old"))
        if rounds % CHECKPOINT_EVERY == 0:
            updated = updated.checkpoint()
        else:
            updated = updated.persist(StorageLevel.MEMORY_AND_DISK)
        changed = updated.filter(F.col("_moved")).count()
        if cached is not None:
            cached.unpersist()
        cached = updated if rounds % CHECKPOINT_EVERY != 0 else None
        labels = updated.select("loan_id", "label")
        if changed == 0:
            return labels


def household_links(surveys: DataFrame) -> DataFrame:
    """Per loan in the survey graph: household id and the household's loans and respondents."""
    edges = household_edges(surveys)
    labels = loan_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_loans"))
    people = (edges.join(labels, "loan_id").select("label", "respondent_id").distinct()
              .groupBy("label").agg(F.count(F.lit(1)).alias("household_respondents")))
    return (labels.join(sizes, "label").join(people, "label")
            .select("loan_id", F.col("label").alias("household_id"),
                    F.col("household_loans").cast("bigint").alias("household_loans"),
                    F.col("household_respondents").cast("bigint").alias("household_respondents")))
