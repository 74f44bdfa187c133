"""What goes together: common combinations of survey answers, and common courses of loans."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import share2
from lendscope.operators.portfolio import bucket_or_unknown
from lendscope.sources.store import kept_once

ANSWER_COLUMNS = ("nps_category", "is_happy_with_device", "is_happy_with_service", "experienced_payment_delay",
                  "had_support_difficulty", "has_battery_issue", "uses_app", "preferred_contact_channel")
#: Least share of all responses, and of all loans, in percent.
LEAST_RESPONSES_PCT, LEAST_LOANS_PCT = 5, 1


def answer_combinations(surveys: DataFrame, columns: tuple[str, ...] = ANSWER_COLUMNS,
                        least_pct: int = LEAST_RESPONSES_PCT) -> DataFrame:
    """Every set of two or more answers that at least ``least_pct`` percent of the responses have.

    Responses are first counted by their full set of answers. These are few, so that all parts of each
    can be listed: ``lift`` above 1 means that the answers occur together more often than by chance.
    """
    answers = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in columns]
    full = surveys.groupBy(F.array_compact(F.array(*answers)).alias("full")).agg(F.count(F.lit(1)).alias("n"))
    total = surveys.select(F.count(F.lit(1))).scalar()

    chosen = F.filter("full", lambda _, i: F.getbit(F.col("part"), i) == 1)
    parts = (full.filter("size(full) > 0").withColumn("part", F.explode(F.expr("sequence(1, int(pow(2, size(full))) - 1)")))
             .groupBy(F.sort_array(chosen).alias("items")).agg(F.sum("n").alias("responses"))
             .filter(F.col("responses") * 100 >= total * least_pct))
    # Each part of a common combination is common itself, so the single answers here are few and complete.
    single = parts.filter("size(items) = 1").select(F.map_from_entries(F.collect_list(F.struct(
        F.col("items")[0], F.col("responses") / total)))).scalar()
    chance = F.aggregate("items", F.lit(1.0), lambda share, item: share * F.element_at("single", item))
    return parts.filter("size(items) > 1").withColumn("single", single).select(
        F.array_join("items", " & ").alias("combination"), F.size("items").alias("answers"), "responses",
        share2("responses", total).alias("share_pct"), (F.col("responses") / total / chance).alias("lift"))


def delinquency_courses(state: DataFrame) -> DataFrame:
    """(loan_id, course): each loan's states in date order, with equal neighbours merged into one.

    A loan with several state rows at a date is left out there.
    """
    status = F.lower("account_status_l1")
    named = (F.when(status.contains("write off"), "Written Off").when(status.contains("paid off"), "Paid Off")
             .otherwise(bucket_or_unknown()))
    months = state.groupBy("loan_id", "date").agg(F.count(F.lit(1)).alias("rows"), F.max(named).alias("state"))
    states = F.transform(F.sort_array(F.collect_list(F.struct("date", "state"))), lambda m: m["state"])
    return (months.filter("rows = 1").groupBy("loan_id").agg(states.alias("states")).select(
        "loan_id", F.filter("states", lambda s, i: (i == 0) | (s != F.get("states", i - 1))).alias("course")))


def delinquency_paths(state: DataFrame, least_pct: int = LEAST_LOANS_PCT) -> DataFrame:
    """Sequences of two or more states, in this order but with others between, that many loans go through."""
    courses = delinquency_courses(state).select(F.transform("course", lambda s: F.array(s)).alias("sequence"))
    courses = kept_once(courses)
    total = courses.count()
    # Slightly below the share, and checked exactly after, as the miner rounds its least count up.
    miner = PrefixSpan(minSupport=least_pct / 100 * (1 - 1e-9), maxPatternLength=1000)
    found = miner.findFrequentSequentialPatterns(courses)
    states = F.flatten("sequence")
    return (found.filter((F.size(states) > 1) & (F.col("freq") * 100 >= total * least_pct))
            .select(F.array_join(states, " > ").alias("pattern"), F.size(states).alias("states"),
                    F.col("freq").alias("loans"), share2("freq", F.lit(total)).alias("loans_pct")))
