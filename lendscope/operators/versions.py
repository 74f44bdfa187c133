"""Choosing the latest version of each key without a window over the key.

Extracts and customer records arrive in several versions per key. The current
version is the set of distinct rows whose version column equals the key's
greatest value. A window partitioned by the key would send every row of a hot
key (one group account holds a large share of the credit extract) to a single
task. Instead the greatest value per key is found with an aggregation, which
Spark combines map-side so a hot key shrinks to one row per input partition,
and the rows are then kept with a semi join on key plus version value, whose
hash spreads a hot key's many versions over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATEST = "__latest_version"


def latest_version_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Distinct rows of ``df`` whose ``version_col`` is the greatest for their ``keys``.

    Exact repeats are kept once; distinct rows that tie on the greatest version
    are all kept. Rows with a NULL version never win.
    """
    keys = list(keys)
    latest = df.groupBy(*keys).agg(F.max(version_col).alias(_LATEST))
    cond = [df[k] == latest[k] for k in keys] + [df[version_col] == latest[_LATEST]]
    return df.join(latest, on=cond, how="left_semi").distinct()


def max_scalar(df: DataFrame, col: str):
    """The greatest value of ``col`` as a scalar-subquery Column.

    Comparing a column with it keeps the plan declarative: Spark runs the
    subquery once and pushes the comparison into the Parquet scan.
    """
    return df.select(F.max(col)).scalar()
