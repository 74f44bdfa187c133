"""Free-text survey reasons: word counts, topics and review samples.

Words are maximal runs of Unicode letters and decimal digits, lower-cased;
everything else, emoji and punctuation included, separates words. Splitting
and counting run as built-in expressions over whole texts.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import share2
from lendscope.sources.store import kept_once

SCORED_CATEGORIES = ("Promoter", "Passive", "Detractor")
WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"

# Keyword lists of the reason topics; a reason belongs to every topic one of
# whose words it contains.
TOPIC_KEYWORDS = {
    "battery": ("battery", "charge", "charging", "charger", "drains", "power"),
    "locking": ("lock", "locked", "locking", "locks", "unlock", "blocked"),
    "payments": ("pay", "paying", "payment", "payments", "price", "fees", "fee", "charges",
                 "expensive", "weekly", "wallet", "instalment", "installment", "deposit"),
    "service": ("agent", "support", "care", "staff", "shop", "customer", "service", "called",
                "answer", "delivery"),
    "device": ("screen", "camera", "storage", "cracked", "freezes", "device", "phone"),
    "app": ("app", "reminds", "reminder", "notification"),
}


def usable_reason() -> Column:
    """True where a reason says anything."""
    text = F.col("main_reason")
    return text.isNotNull() & (F.trim(text) != "") & ~F.lower(text).isin("none", "n/a")


def reason_words(surveys: DataFrame) -> DataFrame:
    """(submission_id, nps_category, word) for every word of every non-NULL reason."""
    words = F.split("main_reason", WORD_SEPARATOR)
    return (surveys.filter(F.col("main_reason").isNotNull())
            .select("submission_id", "nps_category", F.explode(words).alias("word"))
            .withColumn("word", F.lower("word"))
            .filter(F.col("word") != ""))


def _top_k_per_category(counts: DataFrame, k: int, order) -> DataFrame:
    """Top k rows of each scored category, one global top-k per category.

    The categories are the three the scoring rule can produce, so each branch
    is a TakeOrderedAndProject that keeps at most k rows per partition.
    """
    parts = []
    for cat in SCORED_CATEGORIES:
        top = counts.filter(F.col("nps_category") == cat).orderBy(*order).limit(k)
        parts.append(top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reason_word_counts(surveys: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent reason words per NPS category, with the responses using them."""
    per_response = (reason_words(surveys).groupBy("nps_category", "submission_id", "word")
                    .agg(F.count(F.lit(1)).alias("n")))
    counts = per_response.groupBy("nps_category", "word").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("responses"))
    top = _top_k_per_category(counts, k, [F.desc("occurrences"), F.asc("word")])
    return top.select("nps_category", "rank", "word", "occurrences", "responses")


def reason_topic_flags(surveys: DataFrame) -> DataFrame:
    """One row per response with a non-NULL reason and a boolean per topic."""
    words = F.transform(F.split("main_reason", WORD_SEPARATOR), F.lower)
    flags = [F.arrays_overlap(words, F.array(*[F.lit(w) for w in kws])).alias(topic)
             for topic, kws in TOPIC_KEYWORDS.items()]
    return (surveys.filter(F.col("main_reason").isNotNull())
            .select("submission_id", "nps_category", "nps_score", *flags))


def reason_topic_mentions(surveys: DataFrame) -> DataFrame:
    """Per listed topic and NPS category: responses mentioning the topic and their share.

    share_pct is the percentage of the category's responses with a reason that
    mention the topic; a response can mention several topics.
    """
    flags = reason_topic_flags(surveys)
    topics = list(TOPIC_KEYWORDS)
    per_cat = flags.groupBy("nps_category").agg(
        F.count(F.lit(1)).alias("_with_reason"),
        *[F.sum(F.col(t).cast("int")).alias(t) for t in topics])
    stacked = F.stack(F.lit(len(topics)), *[x for t in topics for x in (F.lit(t), F.col(t))])
    long = per_cat.select("nps_category", "_with_reason", stacked.alias("topic", "responses"))
    return long.select(
        "topic", "nps_category", F.col("responses").cast("bigint").alias("responses"),
        F.col("_with_reason").cast("bigint").alias("responses_with_reason"),
        share2("responses", "_with_reason").alias("share_pct"))


def reason_topics(surveys: DataFrame, topics: int = 8, vocabulary: int = 5000, top_words: int = 8,
                  rounds: int = 60, share: float = 0.2, seed: int = 11) -> DataFrame:
    """Topics learned from the reasons, with their leading words and how often each NPS category raises them.

    Latent Dirichlet allocation finds words that occur together, so new subjects appear without a list. It
    knows the ``vocabulary`` most common words but English stop words and numbers. Every response with a known
    word counts for its strongest topic. A topic's words are those that are most frequent in it and
    rarer elsewhere. ``share_pct`` is the percentage of the category's counted responses.
    """
    lower = F.transform(F.split("main_reason", WORD_SEPARATOR), F.lower)
    words = F.filter(lower, lambda w: (F.length(w) > 1) & ~w.rlike(r"^\p{Nd}+$"))
    reasons = surveys.filter(usable_reason()).select("nps_category", words.alias("all"))
    reasons = StopWordsRemover(inputCol="all", outputCol="words").transform(reasons).drop("all")
    reasons = kept_once(reasons.filter(F.size("words") > 0))
    shape = "topic int, top_words array<string>, nps_category string, responses bigint, share_pct double"
    if reasons.isEmpty():
        return surveys.sparkSession.createDataFrame([], shape)
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary).fit(reasons)
    known = F.array_max(vector_to_array("features")) > 0
    counted = kept_once(counter.transform(reasons).filter(known).select("nps_category", "features"))
    counted.persist(StorageLevel.MEMORY_AND_DISK)
    model = LDA(k=topics, maxIter=rounds, seed=seed, optimizer="online", subsamplingRate=share).fit(counted)
    counted.unpersist()

    # One column per topic and one row per known word: bounded by the vocabulary.
    weight = model.topicsMatrix().toArray()
    weight = weight / weight.sum(0)
    lead = weight * np.log(weight / weight.mean(1, keepdims=True))
    named = surveys.sparkSession.createDataFrame(
        [(t, [counter.vocabulary[i] for i in np.argsort(-lead[:, t], kind="stable")[:top_words]])
         for t in range(topics)], "topic int, top_words array<string>")

    mixture = vector_to_array("topicDistribution")
    strongest = (F.array_position(mixture, F.array_max(mixture)) - 1).cast("int")
    found = model.transform(counted).groupBy(strongest.alias("topic"), "nps_category").agg(
        F.count(F.lit(1)).alias("responses"))
    whole = F.sum("responses").over(Window.partitionBy("nps_category"))
    return (found.withColumn("share_pct", share2("responses", whole)).join(F.broadcast(named), "topic")
            .select("topic", "top_words", "nps_category", "responses", "share_pct"))


def survey_review_sample(surveys: DataFrame, per_category: int = 200, seed: int = 7) -> DataFrame:
    """A seeded uniform sample without replacement of usable reasons per NPS category.

    Each response gets a pseudo-random key from a hash of the seed and its
    submission id; the sample of a category is its ``per_category`` smallest
    keys, a per-partition-bounded top-k. The same seed and input always give
    the same sample, whatever the partitioning.
    """
    keyed = (surveys.filter(usable_reason())
             .select("submission_id", "nps_category", "nps_score", "main_reason",
                     F.xxhash64(F.lit(seed), F.col("submission_id")).alias("_key")))
    parts = []
    for cat in SCORED_CATEGORIES:
        parts.append(keyed.filter(F.col("nps_category") == cat)
                     .orderBy("_key", "submission_id").limit(per_category))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("submission_id", "nps_category", "nps_score", "main_reason")
