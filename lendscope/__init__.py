"""lendscope: analytics for handsets sold on weekly-instalment credit, on Spark.

Cleans the month-end credit extract, customer records, device sales and
satisfaction surveys; joins them into loan and survey fact tables; ranks
overdue loans for collections; reports how satisfaction relates to repayment;
and checks data quality. Every step is a DataFrame function built from Spark's
own expressions.
"""

__version__ = "0.1.0"
