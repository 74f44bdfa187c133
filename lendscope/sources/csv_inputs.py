"""Loading headed CSV files as typed, stored tables.

A NULL is an unquoted empty field and an empty text a quoted one. Quoted fields may hold commas, doubled
quotes and line breaks. Every field is read as text and then converted exactly: a value that doesn't fit
its column's type stops the load instead of becoming NULL.

A table is a file or a folder of files, each with a header. Line breaks within fields mean that Spark
can't split a file, so large tables come as folders.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendscope.schemas import RAW_TABLES
from lendscope.sources.store import publish_table

#: Inputs of a load, by the name of their file or folder without .csv.
CSV_TABLES = ("credit_snapshots", "customer_records", "device_sales", "nps_submissions")
#: What the reader returns for an unquoted empty field; U+FFFF is no character, so no text holds it.
_NOTHING = "\uffffnull"


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a headed CSV file or folder, with the columns of ``schema`` in this order."""
    texts = StructType([StructField(f.name, StringType()) for f in schema])
    rows = spark.read.csv(path, schema=texts, header=True, multiLine=True, lineSep="\n", escape='"', mode="FAILFAST",
                          nullValue=_NOTHING, emptyValue="", ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False, encoding="UTF-8")
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def load_csv_inputs(spark: SparkSession, folder: str, output: str,
                    tables: Iterable[str] = CSV_TABLES) -> dict[str, DataFrame]:
    """Each ``<table>.csv`` of ``folder`` stored under ``output``; returns the stored tables by name."""
    return {name: publish_table(read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", RAW_TABLES[name]),
                                f"{output.rstrip('/')}/{name}") for name in tables}


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the given tables; texts compare exactly.

    All columns are counted together as (column's number, value as text) rows.
    """
    names = [(name, column) for name, table in tables.items() for column in table.columns]
    values = []
    for name, table in tables.items():
        fields = [x for c in table.columns for x in (F.lit(names.index((name, c))), F.col(c).cast("string"))]
        values.append(table.select(F.stack(F.lit(len(table.columns)), *fields).alias("column", "value")))
    counts = reduce(DataFrame.union, values).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    # A column of an empty table has no values, but still a line in the profile.
    every = counts.sparkSession.range(0, len(names), 1, 1).select(
        F.col("id").cast("int"), F.lit(None).cast("string"), F.lit(0).cast("long"))
    profile = counts.union(every).groupBy("column").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"))
    name = F.array(*(F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in names))[F.col("column")]
    return profile.select(name["table"].alias("table_name"), name["column"].alias("column_name"),
                          "row_count", "null_count", "distinct_count")
