"""Read Parquet data and validate that every file contains the required columns.

Spark infers the schema from one file and returns null for columns missing from the others. A merge
would then overwrite valid values with those nulls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cinelake.schema import SchemaError
from cinelake.sources.location import Location, literal_pattern

# A sentinel value for each data type, chosen to fall outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "-9223372036854775807L",
    "double": "-1.7E308D",
    "date": "DATE '9999-12-30'",
    "timestamp": "TIMESTAMP '9999-12-30 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:00'",
}


def read_with_required_columns(
    spark: SparkSession, paths: Sequence[str], required: Iterable[str]
) -> DataFrame:
    """Read `paths` recursively with the stored types. Fail if any file lacks a required column."""
    df, required = spark.read.parquet(*paths, recursiveFileLookup=True), set(required)
    _require_columns(required, df, paths[0])
    if required and not (len(paths) == 1 and Location(spark, paths[0]).is_file()):
        fields = [field for field in df.schema if field.name in required]
        for (uri,) in _find_files_with_sentinels(
            spark, paths, fields
        ).toLocalIterator():
            _require_columns(
                required,
                spark.read.parquet(literal_pattern(unquote(uri))),
                unquote(uri),
            )
    return df


def _find_files_with_sentinels(
    spark: SparkSession, paths: Sequence[str], fields: list[StructField]
) -> DataFrame:
    """Find the files that return a sentinel when it is set as the default for missing columns.

    The scan runs on the executors. When a column exists, its Parquet statistics rule out the
    sentinel, so little more than the file footers is read.
    """
    read_fields, predicates = [], []
    for field in fields:
        dtype = field.dataType.simpleString()
        sentinel = _MISSING_COLUMN_SENTINELS.get(dtype, f"CAST(-127 AS {dtype})")
        read_fields.append(
            StructField(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
        )
        predicates.append(F.col(field.name) == F.expr(sentinel))
    df = spark.read.schema(StructType(read_fields)).parquet(
        *paths, recursiveFileLookup=True
    )
    return df.filter(reduce(or_, predicates)).select("_metadata.file_path").distinct()


def _require_columns(required: set[str], df: DataFrame, path: str) -> None:
    if missing := required - set(df.columns):
        raise SchemaError(f"{path} lacks the columns {', '.join(sorted(missing))}")
