"""Column-level building blocks: exact arithmetic, text parsing and business rules."""

from lendscope.functions.numeric import count_true, exact_round_ratio, mean2, pct, rate2, share2
from lendscope.functions.rules import (
    age_group,
    collections_priority,
    customer_age,
    customer_segment,
    days_since_purchase,
    delinquency_bucket,
    financing_markup,
    income_bracket,
    is_delinquent,
    is_true_text,
    is_yes,
    issue_count,
    issue_severity,
    loan_status_summary,
    markup_percentage,
    nps_category,
    price_tier,
    product_brand,
    recommended_action,
    recovery_probability,
    risk_category,
    uses_app,
)
from lendscope.functions.text import norm_text, strict_date, strict_minute_timestamp

__all__ = [
    "age_group", "collections_priority", "count_true", "customer_age", "customer_segment",
    "days_since_purchase", "delinquency_bucket", "exact_round_ratio", "financing_markup",
    "income_bracket", "is_delinquent", "is_true_text", "is_yes", "issue_count", "issue_severity",
    "loan_status_summary", "markup_percentage", "mean2", "norm_text", "nps_category", "pct",
    "price_tier", "product_brand", "rate2", "recommended_action", "recovery_probability",
    "risk_category", "share2", "strict_date", "strict_minute_timestamp", "uses_app",
]
