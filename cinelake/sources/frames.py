"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cinelake.schema import Columns, to_ddl


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame, such as job metrics, via Arrow so it needs no Python worker."""
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(columns)}
    )
    return spark.createDataFrame(arrow_table, to_ddl(columns))


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
