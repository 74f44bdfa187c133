"""Reading the raw input tables.

Each raw table is a Parquet dataset named after the table under one source
folder. Reads always use the declared schema, so column pruning and filter
pushdown reach the Parquet scan and types never depend on inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendscope.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The four business inputs, read lazily from one source folder."""

    credit: DataFrame
    customers: DataFrame
    sales: DataFrame
    surveys: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        return cls(
            credit=read_raw(spark, source_dir, "credit_snapshots"),
            customers=read_raw(spark, source_dir, "customer_records"),
            sales=read_raw(spark, source_dir, "device_sales"),
            surveys=read_raw(spark, source_dir, "nps_submissions"),
        )
