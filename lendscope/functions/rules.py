"""Business rules as Column -> Column functions.

Each rule is a chain of ``when`` clauses in which the first match wins and a
NULL condition does not match, so NULL inputs fall through to the last branch
unless a rule says otherwise. All thresholds are keyword arguments with the
project's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.numeric import pct


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- customers

def customer_age(date_of_birth: Column | str, as_of: Column) -> Column:
    """Whole calendar years between the birth year and the year of ``as_of``; birthdays ignored."""
    return (F.year(as_of) - F.year(_col(date_of_birth))).cast("int")


def age_group(age: Column | str) -> Column:
    """Age band; minors fall into 18-24 and NULL into 55+."""
    a = _col(age)
    return (F.when(a < 25, "18-24").when(a < 35, "25-34").when(a < 45, "35-44")
            .when(a < 55, "45-54").otherwise("55+"))


def income_bracket(income: Column | str) -> Column:
    """Monthly income band; NULL falls into Very High."""
    i = _col(income)
    return (F.when(i < 30000, "Low").when(i < 50000, "Medium").when(i < 70000, "High")
            .otherwise("Very High"))


# -------------------------------------------------------------------- sales

def financing_markup(cash_price: Column | str, loan_price: Column | str) -> Column:
    """Credit price minus cash price."""
    return (_col(loan_price) - _col(cash_price)).cast("decimal(18,2)")


def markup_percentage(markup: Column | str, cash_price: Column | str) -> Column:
    """Markup as a percentage of the cash price (NULL for a zero or missing price)."""
    return pct(markup, cash_price)


def product_brand(product_name: Column | str) -> Column:
    """Apple iPhone, Samsung or Other, matched ignoring case; NULL names are Other."""
    n = F.lower(_col(product_name))
    return (F.when(n.contains("iphone"), "Apple iPhone").when(n.contains("samsung"), "Samsung")
            .otherwise("Other"))


def price_tier(cash_price: Column | str) -> Column:
    """Price band of the cash price; NULL falls into Luxury."""
    p = _col(cash_price)
    return (F.when(p < 30000, "Budget").when(p < 60000, "Mid-Range").when(p < 100000, "Premium")
            .otherwise("Luxury"))


def is_true_text(c: Column | str) -> Column:
    """True only for the text 'true' in any case; not trimmed; NULL is false."""
    return F.lower(_col(c).cast("string")).eqNullSafe("true")


# ------------------------------------------------------------------ surveys

def nps_category(score: Column | str, promoter_min: int = 9, passive_min: int = 7) -> Column:
    """Promoter / Passive / Detractor by threshold; NULL score is No Response."""
    s = _col(score)
    return (F.when(s >= promoter_min, "Promoter").when(s >= passive_min, "Passive")
            .when(s.isNotNull(), "Detractor").otherwise("No Response"))


def is_yes(c: Column | str) -> Column:
    """True only for 'yes' in any case; not trimmed; NULL is false."""
    return F.lower(_col(c)).eqNullSafe("yes")


def uses_app(answer: Column | str, pattern: str = "%satisfied%") -> Column:
    """True when the answer, lower-cased, matches ``pattern``; NULL is false.

    With the default pattern 'Dissatisfied' counts as a user and 'Yes' does not,
    which is the project's rule.
    """
    return F.coalesce(F.lower(_col(answer)).like(pattern), F.lit(False))


def issue_count(*flags: Column) -> Column:
    """Number of true flags, 0..len(flags); never NULL."""
    total = F.lit(0)
    for f in flags:
        total = total + F.when(f, 1).otherwise(0)
    return total.cast("int")


# -------------------------------------------------------------------- loans

def is_delinquent(days_past_due: Column | str) -> Column:
    """days_past_due > 0; NULL stays NULL."""
    return _col(days_past_due) > 0


def delinquency_bucket(days_past_due: Column | str) -> Column:
    """Current (<= 0), 1-30, 31-60, 61-90, 91-120, 121+; NULL stays NULL."""
    d = _col(days_past_due)
    return (F.when(d <= 0, "Current").when(d <= 30, "1-30").when(d <= 60, "31-60")
            .when(d <= 90, "61-90").when(d <= 120, "91-120").when(d.isNotNull(), "121+"))


def risk_category(days_past_due: Column | str) -> Column:
    """High / Medium / Low Risk past 90 / 60 / 30 days; everything else, NULL too, is Current."""
    d = _col(days_past_due)
    return (F.when(d > 90, "High Risk").when(d > 60, "Medium Risk").when(d > 30, "Low Risk")
            .otherwise("Current"))


def loan_status_summary(account_status: Column | str, delinquent: Column | str) -> Column:
    """Closed / defaulted by the level-1 status text, else active by the delinquency flag."""
    s = F.lower(_col(account_status))
    return (F.when(s.contains("paid off"), "Closed - Paid")
            .when(s.contains("write off"), "Closed - Written Off")
            .when(s.contains("default"), "Defaulted")
            .when(_col(delinquent), "Active - Delinquent")
            .otherwise("Active - Current"))


def days_since_purchase(sale_date: Column | str, submitted_at: Column | str) -> Column:
    """Calendar days from the sale to the day of the survey; may be negative."""
    return F.datediff(F.to_date(_col(submitted_at)), _col(sale_date)).cast("int")


def customer_segment(category: Column | str, delinquent: Column | str) -> Column:
    """Segment from satisfaction and repayment; NULL delinquency gives Standard."""
    c, d = _col(category), _col(delinquent)
    return (F.when((c == "Detractor") & d, "At-Risk Customer")
            .when((c == "Promoter") & ~d, "Healthy Customer")
            .when((c == "Promoter") & d, "Recovery Opportunity")
            .when((c == "Detractor") & ~d, "Service Issue")
            .otherwise("Standard"))


def issue_severity(issues: Column | str, category: Column | str, delinquent: Column | str) -> Column:
    """2 per issue, 3 for a Detractor, 2 when delinquent (0..11)."""
    return (_col(issues) * 2
            + F.when(_col(category) == "Detractor", 3).otherwise(0)
            + F.when(_col(delinquent), 2).otherwise(0)).cast("int")


# -------------------------------------------------------------- collections

def collections_priority(days_past_due: Column | str, arrears: Column | str,
                         category: Column | str, issues: Column | str) -> Column:
    """Urgency score 5..94: days part + arrears part + survey part + 3 per issue."""
    d, a, c = _col(days_past_due), _col(arrears), _col(category)
    days_part = (F.when(d > 120, 50).when(d > 90, 40).when(d > 60, 30).when(d > 30, 20)
                 .otherwise(0))
    arrears_part = (F.when(a > 50000, 20).when(a > 30000, 15).when(a > 10000, 10).otherwise(5))
    survey_part = F.when(c == "Detractor", 15).when(c.isNull(), 5).otherwise(0)
    issue_part = F.coalesce(_col(issues) * 3, F.lit(0))
    return (days_part + arrears_part + survey_part + issue_part).cast("int")


def recommended_action(days_past_due: Column | str, category: Column | str) -> Column:
    """Next collections step by lateness, escalating unhappy customers to care."""
    d, c = _col(days_past_due), _col(category)
    return (F.when(d > 120, "Legal Action").when(d > 90, "Intensive Collections")
            .when(d > 60, "Standard Collections")
            .when((d > 30) & (c == "Detractor"), "Customer Care Escalation")
            .when(d > 30, "Early Collections").otherwise("Monitor"))


def recovery_probability(completion: Column | str, category: Column | str,
                         days_past_due: Column | str) -> Column:
    """High / Medium / Low / Very Low; a loan without a survey is never High."""
    r, c, d = _col(completion), _col(category), _col(days_past_due)
    return (F.when((r > 80) & (c != "Detractor"), "High").when(r > 50, "Medium")
            .when(d < 90, "Low").otherwise("Very Low"))
