"""Seller, product and return reports against figures worked out by hand for a few made-up sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from lendscope.operators import sales as SL


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sellers_and_returns(spark):
    day = dt.date(2025, 1, 10)
    sales = spark.createDataFrame(
        [("Ann", "L1", True, 20.0, "Samsung", "A05", day, dt.date(2025, 1, 20)),
         ("Ann", "L1", False, 25.0, "Samsung", "A05", day, None),  # the device that replaced it
         ("Ann", None, None, None, "Samsung", "A05", day, None),
         (None, "L2", True, 30.0, "Nokia", "C32", day, None),
         ("Bob", "L9", False, 10.0, "Nokia", "C32", None, None)],
        "seller_name string, loan_id string, is_returned boolean, markup_percentage double, product_brand string, "
        "product_model string, sale_date date, return_date date")
    loans = spark.createDataFrame([("L1", None), ("L1", True), ("L2", False)], "loan_id string, is_delinquent boolean")
    assert found(SL.seller_scorecard(sales, loans)) == [
        ("Ann", 3, 2, 1, 22.5, 1, 1, 100.0), ("Bob", 1, 1, 0, 10.0, 0, 0, None), (None, 1, 1, 1, 30.0, 1, 0, 0.0)]
    assert found(SL.return_rates_by_model(sales)) == [
        ("Nokia", "C32", 2, 1, 50.0, None), ("Samsung", "A05", 3, 1, 33.33, 10.0)]


def test_product_risk(spark):
    loans = spark.createDataFrame(
        [("Samsung", "Budget", "12M", True, "Defaulted", 40.0, D("10.50")),
         ("Samsung", "Budget", "12M", False, "Active - Current", 95.5, D("0.25")),
         ("Samsung", "Budget", "12M", None, "Active - Current", None, None),
         (None, None, None, False, None, 100.0, D(0))],
        "product_brand string, price_tier string, loan_term string, is_delinquent boolean, loan_status_summary string, "
        "payment_completion_rate double, arrears_amount decimal(18,2)")
    assert found(SL.product_risk_matrix(loans)) == [
        ("Samsung", "Budget", "12M", 3, 33.33, 33.33, 67.75, D("10.75")), (None, None, None, 1, 0.0, 0.0, 100.0, D("0.00"))]
