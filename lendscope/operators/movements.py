"""How balances, payments and lateness move along the month-end dates.

All reports here first reduce the state rows to one row per loan and date, so
a loan with very many rows combines before the shuffle. Windows along a loan's
life then hold one row per month at most. Dates are numbered once over the
distinct month-ends, so "the next date" means the extract's next date and not
the loan's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import pct
from lendscope.operators.portfolio import bucket_or_unknown
from lendscope.sources.store import kept_once

LOSS_DATES = 12


def _life():
    """A loan's dates in order."""
    return Window.partitionBy("loan_id").orderBy("n")


def numbered_dates(credit: DataFrame) -> DataFrame:
    """(date, n, after): distinct snapshot dates numbered from 1, and how many follow each.

    The windows run over the distinct month-ends, a few hundred rows at most.
    """
    dates = credit.select("date").filter(F.col("date").isNotNull()).distinct()
    return dates.select("date", F.row_number().over(Window.orderBy("date")).alias("n"),
                        (F.row_number().over(Window.orderBy(F.desc("date"))) - 1).alias("after"))


def _written_off() -> Column:
    return F.coalesce(F.lower("account_status_l1").contains("write off"), F.lit(False))


def _per_loan(credit: DataFrame, state: DataFrame, **figures: Column) -> DataFrame:
    """One row per loan and date with its number of state rows and ``figures``."""
    rows = state.groupBy("loan_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in figures.items()])
    return rows.join(numbered_dates(credit), "date")


def collection_efficiency(credit: DataFrame, state: DataFrame) -> DataFrame:
    """Cash received against instalments that fell due, per month and delinquency bucket.

    Counts loans with exactly one state row, and known totals, at both a date and the next one.
    """
    known = _per_loan(credit, state, dpd=F.max("days_past_due"), paid=F.max("total_paid"),
                      due=F.max("total_due_today")).filter("rows = 1 and paid is not null and due is not null")
    moves = known.select(
        F.col("date").alias("from_date"), F.lead("date").over(_life()).alias("to_date"),
        bucket_or_unknown("dpd").alias("from_bucket"), (F.lead("n").over(_life()) - F.col("n")).alias("step"),
        (F.lead("due").over(_life()) - F.col("due")).alias("fell_due"),
        (F.lead("paid").over(_life()) - F.col("paid")).alias("received")).filter("step = 1")
    sums = moves.groupBy("from_date", "to_date", "from_bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("fell_due").cast("decimal(38,2)").alias("fell_due"),
        F.sum("received").cast("decimal(38,2)").alias("received"))
    return sums.withColumn("efficiency_pct", F.when(F.col("fell_due") > 0, pct("received", "fell_due")))


def delinquency_episodes(credit: DataFrame, state: DataFrame) -> DataFrame:
    """Each loan's separate spells of being overdue: length, depth and how they ended.

    Within a spell the date's number and the overdue row's own number rise together, so their
    difference names the spell.
    """
    days = _per_loan(credit, state, days=F.max("days_past_due")).select(
        "loan_id", "date", "n", "after", "days",
        F.struct((F.lead("n").over(_life()) == F.col("n") + 1).alias("seen"),
                 F.lead("days").over(_life()).alias("days")).alias("next"))
    overdue = days.filter("days > 0").withColumn("spell", F.col("n") - F.row_number().over(_life()))
    spells = overdue.groupBy("loan_id", "spell").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("snapshots"), F.max("days").alias("peak_days_past_due"),
        F.min("after").alias("after"), F.max_by("next", "n").alias("next"))
    outcome = (F.when(F.col("after") == 0, "Open").when(~F.coalesce("next.seen", F.lit(False)), "Exited")
               .when(F.col("next.days").isNull(), "Unknown").otherwise("Cured"))
    number = F.row_number().over(Window.partitionBy("loan_id").orderBy("start_date"))
    return spells.select("loan_id", number.alias("episode_no"), "start_date", "end_date", "snapshots",
                         "peak_days_past_due", outcome.alias("outcome"))


def portfolio_bridge(credit: DataFrame, state: DataFrame) -> DataFrame:
    """Each month's change in outstanding balance by cause, for the month-end close.

    opening + new + returning + increases - decreases - written off - other exits = closing.
    """
    loans = _per_loan(credit, state, balance=F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(38,2)"),
                      lost=F.max(_written_off()))
    moves = loans.select(
        "n", "balance", "lost", F.lag("n").over(_life()).alias("before"),
        (F.col("balance") - F.lag("balance").over(_life())).alias("change"),
        F.coalesce(F.lead("n").over(_life()) > F.col("n") + 1, F.lit(True)).alias("leaves"))
    stays = F.col("before") == F.col("n") - 1

    def total(name: str, which: Column, what: Column | str = "balance") -> Column:
        return F.sum(F.when(which, F.col(what) if isinstance(what, str) else what)).alias(name)

    sums = moves.groupBy("n").agg(
        F.sum("balance").alias("closing_balance"), total("new_loans", F.col("before").isNull()),
        total("returning_loans", F.col("before") < F.col("n") - 1),
        total("increases", stays & (F.col("change") > 0), "change"),
        total("decreases", stays & (F.col("change") < 0), -F.col("change")),
        total("_lost", F.col("leaves") & F.col("lost")), total("_left", F.col("leaves") & ~F.col("lost")))
    month = Window.orderBy("date")  # one row per date
    dates = numbered_dates(credit).join(sums, "n", "left")
    columns = {"opening_balance": F.lag("closing_balance").over(month), "new_loans": F.col("new_loans"),
               "returning_loans": F.col("returning_loans"), "increases": F.col("increases"),
               "decreases": F.col("decreases"), "written_off": F.lag("_lost").over(month),
               "other_exits": F.lag("_left").over(month), "closing_balance": F.col("closing_balance")}
    return dates.select(F.col("date").alias("snapshot_date"), *[
        F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(name) for name, c in columns.items()])


def loss_provision(state: DataFrame, dates: int = LOSS_DATES) -> DataFrame:
    """Expected credit loss per bucket: exposure times the share written off within ``dates`` dates.

    The share is observed on every date that has that many later ones, over loans with one state
    row there that is not written off.
    """
    # Both sides come from these narrow rows, which are stored once.
    rows = kept_once(state.select("loan_id", "date", "days_past_due", "balance", _written_off().alias("lost")))
    loans = rows.groupBy("loan_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lost").alias("lost"), F.max("days_past_due").alias("days_past_due"))
    # There are a few hundred month-ends at most; a join by date would deal all loans out to as few tasks.
    # Only observed and lost months matter from here on.
    observed = (F.col("rows") == 1) & ~F.col("lost") & (F.col("after") >= dates)
    history = loans.join(F.broadcast(numbered_dates(rows)), "date").select(
        "loan_id", "n", "days_past_due", observed.alias("observed"), F.when(F.col("lost"), F.col("n")).alias("lost_at")
    ).filter("observed or lost_at is not null")
    next_loss = F.min("lost_at").over(_life().rowsBetween(1, Window.unboundedFollowing))
    rates = (history.withColumn("loses", F.coalesce(next_loss <= F.col("n") + dates, F.lit(False))).filter("observed")
             .groupBy(bucket_or_unknown().alias("delinquency_bucket"))
             .agg(F.count(F.lit(1)).alias("observed"), F.count_if("loses").alias("lost")))
    latest = rows.filter((F.col("date") == rows.select(F.max("date")).scalar()) & ~F.col("lost"))
    exposed = latest.groupBy(bucket_or_unknown().alias("delinquency_bucket")).agg(F.sum("balance").alias("exposure"))
    both = (rates.join(exposed, "delinquency_bucket", "full").fillna(0, ["observed", "lost"])
            .withColumn("exposure", F.coalesce("exposure", F.lit(0)).cast("decimal(38,2)"))
            .withColumn("loss_rate", F.expr("try_divide(double(lost), double(observed))")))
    return both.select("delinquency_bucket", "observed", "lost", "loss_rate", "exposure",
                       (F.col("exposure").cast("double") * F.col("loss_rate")).alias("provision"))


def ledger_reconciliation(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Financed sales against credit accounts: missing on either side, or priced differently.

    ``sales`` are cleaned sales and ``accounts`` the current credit rows. What an account has paid
    and still owes is its price; each of several sales on one loan is compared with all of it.
    """
    price = F.col("total_paid") + F.col("balance")
    account = accounts.groupBy(F.col("loan_id").alias("account")).agg(
        F.when(F.count(price) == F.count(F.lit(1)), F.sum(price)).cast("decimal(38,2)").alias("account_price"),
        F.min("sale_date").alias("opened"))
    both = (sales.filter("loan_id is not null").select("loan_id", "sale_id", "sale_date", "loan_price")
            .join(account, F.col("loan_id") == F.col("account"), "full"))
    gap = (F.col("account_price") - F.col("loan_price")).cast("decimal(38,2)")
    status = (F.when(F.col("account").isNull(), "No Account").when(F.col("loan_id").isNull(), "No Sale")
              .when(gap.isNull(), "Price Unknown").when(gap != 0, "Price Differs").otherwise("Agrees"))
    return both.select(F.coalesce("loan_id", "account").alias("loan_id"), "sale_id",
                       F.col("loan_price").alias("sale_price"), "account_price", gap.alias("price_gap"),
                       F.datediff("opened", "sale_date").alias("date_gap_days"), status.alias("status"))
