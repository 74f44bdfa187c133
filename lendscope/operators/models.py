"""Scoring models: delinquency risk, cure propensity, detractors, returned handsets and customer clusters.

Examples and features are built with joins and aggregations on the loans'
monthly state rows; training and scoring use Spark ML (logistic regression
and k-means), whose optimisers aggregate gradients across executors, so no
step gathers the data in one place. A loan's own history is at most one row
per month of its life, which bounds the per-loan windows used for lag
features.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, Imputer, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.text import strict_date
from lendscope.sources.store import kept_once

SEED = 17
#: Slots that the words of a text feature are hashed into.
TEXT_SLOTS = 256
#: Months between a loan's features and its delinquency label.
HORIZON_MONTHS = 3


def customers_by_date(loan_dates: DataFrame, periods: DataFrame) -> DataFrame:
    """``loan_dates`` with f_income and f_age by the customer version that held at the end of each date.

    ``periods`` is the customer history. A loan has a handful of versions, so they are brought to its rows as
    one array: rows that already lie together by loan are not dealt out again.
    """
    born = F.year(strict_date("date_of_birth", periods.schema["date_of_birth"].dataType))
    known = periods.groupBy("loan_id").agg(F.collect_set(F.struct(
        "valid_from", "valid_to", F.col("monthly_income").cast("double").alias("income"), born.alias("born"))).alias("_known"))
    end = F.date_add("date", 1).cast("timestamp_ntz")
    held = F.filter("_known", lambda v: (v["valid_from"] < end) & (v["valid_to"].isNull() | (v["valid_to"] >= end)))
    return loan_dates.join(known, "loan_id", "left").withColumn("_known", held).withColumns({
        "f_income": F.array_max(F.transform("_known", lambda v: v["income"])),
        "f_age": F.array_max(F.transform("_known", lambda v: F.year("date") - v["born"])).cast("double")}).drop("_known")


def single_state_rows(credit: DataFrame) -> DataFrame:
    """Per (loan_id, date) with one state row: its days_past_due, and the figures delivered first.

    The extract's rows are dealt out once, by loan and date. A pair has one state row if the least and the
    greatest of its latest rows are the same. Of several rows delivered first, the greatest of each figure counts.
    """
    keys = ["loan_id", "date"]
    moments = credit.groupBy(*keys).agg(F.min("extracted_at").alias("_first"), F.max("extracted_at").alias("_latest"))
    latest = F.when(F.col("extracted_at") == F.col("_latest"), F.struct(*(c for c in credit.columns if c not in keys)))
    figures = ("arrears", "balance", "total_paid", "total_due_today", "weekly_rate", "sale_date", "account_status_l1")
    first = {"first_dpd": "days_past_due"} | {c: c for c in figures}
    return (credit.join(moments, keys).groupBy(*keys).agg(
        F.min(latest).alias("_least"), F.max(latest).alias("_greatest"),
        *(F.max(F.when(F.col("extracted_at") == F.col("_first"), F.col(c))).alias(name) for name, c in first.items()))
        .filter(F.col("_least").eqNullSafe(F.col("_greatest")))
        .select(*keys, F.col("_greatest.days_past_due").alias("days_past_due"), *first))


def _month() -> F.Column:
    """Calendar months counted through the years."""
    return F.year("date") * 12 + F.month("date")


def late_after(months: int) -> F.Column:
    """1.0 if the loan is over 30 days past due at the month-end ``months`` on, else 0.0; NULL without that row.

    For rows with ``month``, one per loan and date. Reads only rows of the same loan, so rows that lie together
    by loan are not dealt out again.
    """
    late = (F.coalesce("days_past_due", F.lit(0)) > 30).cast("double")
    then = Window.partitionBy("loan_id").orderBy("month").rangeBetween(months, months)
    return F.max(F.when(F.col("date") == F.last_day("date"), late)).over(then)


def loan_month_features(credit: DataFrame, sales: DataFrame, periods: DataFrame,
                        late_months: int | None = None) -> DataFrame:
    """Per (loan_id, date) with one state row: numeric features known at that date.

    Figures are those delivered first for each month-end, so no later restatement shows, and customers are
    as recorded by then (``periods`` is the customer history). Lags and running maxima look only
    backwards along the loan's own monthly history (at most one row per month). ``days_past_due`` is
    the corrected figure, for labels and for choosing loans; no feature uses it. With ``late_months``
    there is also ``label``, see ``late_after``.
    """
    status = F.lower("account_status_l1")
    rows = single_state_rows(credit).select(
        "*", _month().alias("month"), F.coalesce("first_dpd", F.lit(0)).alias("dpd"),
        status.contains("default").alias("defaulted"),
        (status.contains("inactive") | status.contains("blocked")).alias("inactive")).drop("first_dpd", "account_status_l1")
    hist = Window.partitionBy("loan_id").orderBy("month", "date")  # the label's order too, so rows are sorted once
    upto = hist.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Features are derived after the windows, so that only the plain figures are dealt out by loan.
    with_hist = rows.select(
        "*", F.lag("dpd", 1, 0).over(hist).alias("lag1"), F.lag("dpd", 2, 0).over(hist).alias("lag2"),
        F.max("dpd").over(upto).alias("dpd_max"), F.count(F.lit(1)).over(upto).alias("months_seen"))
    label = []
    if late_months is not None:
        with_hist, label = with_hist.withColumn("label", late_after(late_months)), ["label"]
    due = F.col("total_due_today").cast("double")
    base = with_hist.select(
        "loan_id", "date", "days_past_due", *label,
        F.col("dpd").cast("double").alias("f_dpd"),
        F.coalesce(F.col("arrears").cast("double"), F.lit(0.0)).alias("f_arrears"),
        F.coalesce(F.col("balance").cast("double"), F.lit(0.0)).alias("f_balance"),
        F.when(due > 0, F.col("total_paid").cast("double") / due).alias("f_paid_ratio"),
        F.when(due > 0, F.col("arrears").cast("double") / due).alias("f_arrears_ratio"),
        F.col("weekly_rate").cast("double").alias("f_weekly_rate"),
        F.datediff("date", "sale_date").cast("double").alias("f_loan_age"),
        F.when(F.col("defaulted"), 1.0).otherwise(0.0).alias("f_default_status"),
        F.when(F.col("inactive"), 1.0).otherwise(0.0).alias("f_inactive_status"),
        F.col("lag1").cast("double").alias("f_dpd_lag1"),
        F.col("lag2").cast("double").alias("f_dpd_lag2"),
        F.col("dpd_max").cast("double").alias("f_dpd_max"),
        F.col("months_seen").cast("double").alias("f_months_seen"))
    sale = (sales.filter(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.max(F.col("cash_price").cast("double")).alias("f_cash_price"),
        F.max("markup_percentage").alias("f_markup_pct")))
    return (customers_by_date(base.join(sale, "loan_id", "left"), periods)
            .withColumn("f_instalment_to_income",
                        F.when(F.col("f_income") > 0,
                               F.col("f_weekly_rate") * 4 / F.col("f_income"))))


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def _classifier(features: list[str], categorical: tuple[str, ...] = (), texts: tuple[str, ...] = (),
                text_slots: int = TEXT_SLOTS, penalty: float = 0.001) -> Pipeline:
    """Impute, index categories, hash the words of texts, assemble, scale and fit a logistic regression."""
    imputed = [f"{c}_i" for c in features]
    stages = [Imputer(inputCols=features, outputCols=imputed, strategy="median")]
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec"))
        encoded.append(f"{c}_vec")
    for c in texts:
        stages.append(RegexTokenizer(inputCol=c, outputCol=f"{c}_words", pattern=r"[^\p{L}\p{N}]+"))
        stages.append(HashingTF(inputCol=f"{c}_words", outputCol=f"{c}_vec", numFeatures=text_slots, binary=True))
        encoded.append(f"{c}_vec")
    stages += [VectorAssembler(inputCols=imputed + encoded, outputCol="raw_features",
                               handleInvalid="keep"),
               StandardScaler(inputCol="raw_features", outputCol="features"),
               LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                                  regParam=penalty)]
    return Pipeline(stages=stages)


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on a persisted copy of the examples, so the several passes of the
    imputer, scaler and optimiser read it once instead of recomputing features."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def _probability(df: DataFrame, out: str) -> DataFrame:
    return df.withColumn(out, vector_to_array("probability")[1].cast("double"))


def _date_col(value) -> F.Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def save_model(spark, model: PipelineModel, path: str, cutoff) -> None:
    """Store a trained pipeline with its training cut-off date beside it."""
    model.write().overwrite().save(f"{path}/model")
    (spark.range(1).select(_date_col(cutoff).alias("training_cutoff"))
     .write.mode("overwrite").parquet(f"{path}/cutoff"))


# -------------------------------------------------------- delinquency risk

def delinquency_examples(features: DataFrame, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Feature rows labelled with days past due > 30 at the month-end ``horizon`` later."""
    return (features.withColumn("month", _month()).withColumn("label", late_after(horizon_months)).drop("month")
            .filter(F.col("label").isNotNull()))


def delinquency_risk_model(credit: DataFrame, sales: DataFrame, periods: DataFrame,
                           cutoff="2024-12-31", model_path: str | None = None):
    """Train on labels known by ``cutoff``; return (model, scores of the latest date).

    Only the rows that are learned from or scored are stored.
    """
    known = F.col("label").isNotNull() & (F.last_day(F.add_months("date", HORIZON_MONTHS)) <= _date_col(cutoff))
    is_latest = F.col("date") == credit.select(F.max("date")).scalar()
    feats = kept_once(loan_month_features(credit, sales, periods, late_months=HORIZON_MONTHS).filter(known | is_latest))
    train = feats.filter(known)
    model = _fit(_classifier(_feature_columns(feats)), train)
    if model_path:
        save_model(credit.sparkSession, model, model_path, cutoff)
    scored = _probability(model.transform(feats.filter(is_latest)), "risk_score")
    return model, scored.select("loan_id", F.col("date").alias("snapshot_date"), "risk_score")


# ---------------------------------------------------------- cure propensity

def survey_features_by_date(features: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per (loan_id, date): surveys submitted by that date, their mean score and detractors."""
    s = (surveys.filter(F.col("loan_id").isNotNull() & F.col("submitted_at").isNotNull())
         .select(F.col("loan_id").alias("_loan"), F.to_date("submitted_at").alias("_day"),
                 F.col("nps_score").cast("double").alias("_score"),
                 (F.col("nps_category") == "Detractor").cast("double").alias("_det")))
    keys = features.select("loan_id", "date")
    joined = keys.join(s, (F.col("loan_id") == F.col("_loan")) & (F.col("_day") <= F.col("date")))
    return joined.groupBy("loan_id", "date").agg(
        F.count(F.lit(1)).cast("double").alias("f_surveys"),
        F.avg("_score").alias("f_mean_score"),
        F.max("_det").alias("f_detractor"))


def cure_examples(features: DataFrame) -> DataFrame:
    """Overdue feature rows labelled with zero days past due at the next month-end.

    Labels are found for the bare keys first, so that the features are dealt out by loan and date only.
    """
    target = features.select(
        "loan_id", F.col("date").alias("_target_date"),
        (F.col("days_past_due") == 0).cast("double").alias("label"))
    overdue = features.filter(F.col("days_past_due") > 0)
    labels = (overdue.select("loan_id", "date", F.last_day(F.add_months("date", 1)).alias("_target_date"))
              .join(target.filter(F.col("label").isNotNull()), ["loan_id", "_target_date"]))
    return overdue.join(labels, ["loan_id", "date"])


def cure_propensity_model(credit: DataFrame, sales: DataFrame, periods: DataFrame,
                          surveys: DataFrame, cutoff="2024-12-31",
                          model_path: str | None = None):
    """Train on labels known by ``cutoff``; score overdue loans at the latest date."""
    feats = kept_once(loan_month_features(credit, sales, periods))

    def with_surveys(rows: DataFrame) -> DataFrame:
        return (rows.join(survey_features_by_date(rows, surveys), ["loan_id", "date"], "left")
                .fillna(0.0, subset=["f_surveys", "f_detractor"]))

    train = with_surveys(cure_examples(feats).filter(F.col("_target_date") <= _date_col(cutoff)))
    model = _fit(_classifier(_feature_columns(train)), train)
    if model_path:
        save_model(credit.sparkSession, model, model_path, cutoff)
    latest = feats.filter((F.col("date") == credit.select(F.max("date")).scalar())
                          & (F.col("days_past_due") > 0))
    scored = _probability(model.transform(with_surveys(latest)), "cure_score")
    return model, scored.select("loan_id", F.col("date").alias("snapshot_date"), "cure_score")


# --------------------------------------------------------------- detractors

DETRACTOR_NUMERIC = ("days_past_due", "arrears_amount", "payment_completion_rate",
                     "debt_to_income_ratio", "days_since_purchase", "total_issues_count")
DETRACTOR_FLAGS = ("is_happy_with_device", "is_happy_with_service", "uses_app",
                   "experienced_payment_delay", "had_support_difficulty", "has_battery_issue",
                   "is_delinquent")
DETRACTOR_CATEGORIES = ("preferred_contact_channel", "delinquency_bucket", "risk_category",
                        "loan_status_summary", "product_brand", "price_tier", "gender",
                        "age_group", "income_bracket", "payment_status")
DETRACTOR_TEXTS = ("main_reason", "improvement_suggestion", "product_name")


def detractor_frame(survey_facts: DataFrame) -> DataFrame:
    """Survey fact rows as model inputs: numeric, flag, time, category and text features plus the label."""
    num = [F.col(c).cast("double").alias(f"f_{c}") for c in DETRACTOR_NUMERIC]
    flags = [F.col(c).cast("double").alias(f"f_{c}") for c in DETRACTOR_FLAGS]
    cats = [F.when(F.col(c).isNull(), "(none)").when(F.trim(F.col(c).cast("string")) == "",
                                                       "(empty)")
            .otherwise(F.col(c).cast("string")).alias(f"c_{c}") for c in DETRACTOR_CATEGORIES]
    times = [part("submitted_at").cast("double").alias(f"f_{name}")
             for name, part in (("month", F.month), ("weekday", F.dayofweek), ("hour", F.hour))]
    texts = [F.coalesce(c, F.lit("")).alias(f"t_{c}") for c in DETRACTOR_TEXTS]
    label = (F.col("nps_category") == "Detractor").cast("double").alias("label")
    return survey_facts.select("submission_id", *num, *flags, *times, *cats, *texts, label)


def detractor_model(survey_facts: DataFrame, holdout: float = 0.2, seed: int = SEED):
    """Train on a random 80%; return (model, per-submission scores, held-out rows scored)."""
    frame = detractor_frame(survey_facts)
    bucket = F.abs(F.xxhash64(F.lit(seed), F.col("submission_id"))) % 1000
    frame = frame.withColumn("_holdout", bucket < int(holdout * 1000))
    features = [c for c in frame.columns if c.startswith("f_")]
    categories = tuple(c for c in frame.columns if c.startswith("c_"))
    texts = tuple(c for c in frame.columns if c.startswith("t_"))
    model = _fit(_classifier(features, categories, texts), frame.filter(~F.col("_holdout")))
    scored = _probability(model.transform(frame), "detractor_score")
    per_submission = scored.groupBy("submission_id").agg(
        F.avg("detractor_score").cast("double").alias("detractor_score"))
    held_out = scored.filter(F.col("_holdout")).select("submission_id", "label",
                                                       "detractor_score")
    return model, per_submission, held_out


# ------------------------------------------------------- returned handsets

SALE_NUMBERS = ("loan_age_days", "cash_price", "loan_price", "markup_percentage", "current_age", "monthly_income")
SALE_CATEGORIES = ("price_tier", "seller_type", "gender", "age_group", "income_bracket")
SALE_TEXTS = ("product_name", "seller_name")


def return_scores(loans: DataFrame) -> DataFrame:
    """``loans`` (one row each) with ``match_score``, the learned chance that the handset is returned.

    Learned from the sale and the customer only, never from payments or status. A missing number
    counts as 0 and is marked as missing.
    """
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in SALE_NUMBERS]
    missing = [F.col(c).isNull().cast("double").alias(f"f_no_{c}") for c in SALE_NUMBERS]
    season = [F.coalesce(part("sale_date").cast("double"), F.lit(0.0)).alias(f"f_{name}")
              for name, part in (("month", F.month), ("weekday", F.dayofweek))]
    squares = [(F.col(f"f_{c}") ** 2).alias(f"f_{c}_squared") for c in ("loan_age_days", "cash_price")]
    categories = [F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("(none)")).alias(f"c_{c}") for c in SALE_CATEGORIES]
    texts = [F.coalesce(c, F.lit("")).alias(f"t_{c}") for c in SALE_TEXTS]
    rows = (loans.select("*", *numbers, *missing, *season, *categories, *texts,
                         F.col("is_returned").cast("double").alias("label")).select("*", *squares))
    if rows.isEmpty():
        return loans.withColumn("match_score", F.lit(None).cast("double"))
    features = [c for c in rows.columns if c.startswith("f_")]
    # Few slots and a strong penalty: loans need comparable scores, not the sharpest forecast.
    pipeline = _classifier(features, tuple(f"c_{c}" for c in SALE_CATEGORIES), tuple(f"t_{c}" for c in SALE_TEXTS),
                           text_slots=32, penalty=0.01)
    return _probability(_fit(pipeline, rows).transform(rows), "match_score").select(*loans.columns, "match_score")


# ----------------------------------------------------------------- clusters

CLUSTER_FEATURES = ("f_dpd", "f_paid_ratio", "f_arrears_ratio", "f_dpd_max", "f_cash_price",
                    "f_income", "f_age", "f_instalment_to_income")


def customer_clusters(credit: DataFrame, sales: DataFrame, periods: DataFrame,
                      k: int = 5, seed: int = SEED) -> DataFrame:
    """Segment loans at the latest date by repayment, price and demographics (k-means)."""
    feats = loan_month_features(credit, sales, periods)
    latest = kept_once(feats.filter(F.col("date") == credit.select(F.max("date")).scalar()))
    cols = list(CLUSTER_FEATURES)
    imputed = [f"{c}_i" for c in cols]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    model = _fit(pipeline, latest)
    out = model.transform(latest)
    return out.select("loan_id", F.col("date").alias("snapshot_date"),
                      F.col("cluster").cast("int").alias("cluster"), "f_dpd", "f_paid_ratio",
                      "f_cash_price", "f_income", "f_age")


def area_under_roc(scored: DataFrame, score_col: str, label_col: str = "label") -> float:
    """Area under the ROC curve of a score against a 0/1 label, computed on Spark."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score_col).cast("double"),
                                     F.col(label_col).cast("double")))
