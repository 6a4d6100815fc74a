"""A small hand-worked set of raw exports whose expected results are worked out by hand.

Report date 2024-06-30; dates without a year are in 2024. Every row is made
up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mrrkit.sources.exports import CUSTOMER_EXPORT, ORDER_EXPORT, PRODUCT_EXPORT, SUBSCRIPTION_EXPORT

AS_OF = "2024-06-30"
LOADED = dt.datetime(2024, 7, 1, 12, 0, 0)


def products(spark: SparkSession) -> DataFrame:
    rows = [
        ("1", "P-1", "Domain plan", "SG1", "G1", "Domains-0", "Domains,,,,"),
        ("2", "P-2", "App plan", "SG2", "G2", "Apps-0", "Applications,"),
        ("3", None, "Retired plan", "SG3", "G3", "Apps-1", "Applications"),
    ]
    return spark.createDataFrame(rows, PRODUCT_EXPORT)


def customers(spark: SparkSession) -> DataFrame:
    rows = [
        (1, " IT ", "2024-01-10", "Ret-E"),
        (2, "", "2024-01-20", "ret-n "),
        (3, None, "NULL", "Res"),
        (4, "IT", "2016-10-27", "obp"),
    ]
    return spark.createDataFrame(rows, CUSTOMER_EXPORT)


def _order(client, code, day, sub, product, qty, price, months, recurring):
    return (client, code, "R1", f"2024-{day}", "2025-01-01", sub, product, qty, price, "EUR", months, recurring, LOADED)


def orders(spark: SparkSession) -> DataFrame:
    rows = [
        _order(1, "A", "01-15", "10", 1, 1, 120.0, "12", 1),
        _order(1, "A", "01-15", "10", 1, 1, 120.0, "12", 1),
        _order(1, "A", "01-15", "11", 2, 2, 30.0, "12", 1),
        _order(1, "B", "02-10", "NULL", 1, 1, 20.0, "1", 1),
        _order(1, "C", "02-20", "10", 1, 1, -24.0, "12", 1),
        _order(1, "D", "04-05", "10", 1, 1, 60.0, "12", 1),
        _order(2, "E", "01-31", "12", 1, 1, 10.0, "3", 1),
        _order(2, "F", "02-01", "12", 1, 1, 10.0, "0", 1),
        _order(2, "G", "04-01", "12", 99, 1, 8.0, "1", 1),
        _order(3, "H", "02-03", "13", 2, 1, 0.01, "12", 1),
        _order(3, "I", "02-03", "13", 2, 0, 50.0, "12", 1),
        _order(3, "J", "02-03", "13", 2, 1, 50.0, "12", 0),
        _order(4, "K", "01-02", "14", 1, 1, 24.0, "12", 1),
        _order(4, "L", "02-02", "14", 1, 1, 24.0, "12.0", 1),
    ]
    return spark.createDataFrame(rows, ORDER_EXPORT)


def subscriptions(spark: SparkSession) -> DataFrame:
    rows = [
        (10, "2024-01-01", "2024-01-01", "2024-06-30", None, "P-1"),
        (11, "2024-01-01", "2024-01-01", "2024-05-31", "NULL", "P-2"),
        (12, "2024-01-01", "2024-01-01", "2024-05-30", "UNPAID", "P-1"),
        (13, "2024-01-01", "2024-01-01", "2024-02-15", "LOST", "P-2"),
        (14, "2024-01-01", "2024-01-01", "2024-01-01", "TO VERIFY", "P-1"),
        (15, "2024-01-01", "2024-01-01", "2025-01-01", " CANCELLED", "P-1"),
        (16, "2024-01-01", "2024-01-01", None, None, "P-1"),
        (17, "2024-01-01", "2024-01-01", "2025-01-01", "CANCELLED", " P-1"),
    ]
    return spark.createDataFrame(rows, SUBSCRIPTION_EXPORT)
