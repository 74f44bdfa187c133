"""Business rules as SQL functions, for users who query the published views in SQL.

They are SQL-bodied temporary functions, so Catalyst inlines them into the
plan like any built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "nps_category": """
        CREATE OR REPLACE TEMPORARY FUNCTION nps_category(
            score INT, promoter_min INT DEFAULT 9, passive_min INT DEFAULT 7)
        RETURNS STRING
        RETURN CASE WHEN score >= promoter_min THEN 'Promoter'
                    WHEN score >= passive_min THEN 'Passive'
                    WHEN score IS NOT NULL THEN 'Detractor'
                    ELSE 'No Response' END""",
    "risk_category": """
        CREATE OR REPLACE TEMPORARY FUNCTION risk_category(days_past_due INT)
        RETURNS STRING
        RETURN CASE WHEN days_past_due > 90 THEN 'High Risk'
                    WHEN days_past_due > 60 THEN 'Medium Risk'
                    WHEN days_past_due > 30 THEN 'Low Risk'
                    ELSE 'Current' END""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the rule functions for this session and return their names."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)
    return list(SQL_FUNCTIONS)
