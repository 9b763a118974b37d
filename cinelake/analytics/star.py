"""Star schema built from silver: a film fact table, dimension tables and weighted bridge tables.

Each bridge row has weight 1/n, where n is its film's member count in that bridge, so summing weight
times revenue never double-counts a film.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import reported_or_null
from cinelake.operators.skew import HotKeys, salted_lookup_join
from cinelake.schema import CREDITS_FEED, LISTS, MOVIES, TableSpec
from cinelake.session import run_concurrently
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.lake import Lake
from cinelake.sources.location import Location

FACTS = "film_facts"
BRIDGES = {spec: f"bridge_{spec.name}" for spec in LISTS}
DIMENSIONS = {
    spec: f"dim_{'people' if spec.feed is CREDITS_FEED else spec.name}"
    for spec in LISTS
}


class BrokenStarError(ValueError):
    """Raised when a star schema has a duplicate or null key, or an orphaned bridge row."""


def publish_star_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema and return film counts and allocated revenue per dimension member.

    The fourteen tables are written to a new directory in the `output` lake and validated. Only then
    is a pointer file committed, making them the version that `read_star_schema` returns.
    """
    catalogue = Catalogue(spark, folder)
    root = _get_star_schema_location(Lake(spark, output))
    version_id = uuid.uuid4().hex

    def write_table(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet((root / version_id / name).path)
        return spark.read.schema(df.schema).parquet((root / version_id / name).path)

    def write_dimension(name: str) -> dict[str, DataFrame]:
        specs = [spec for spec in LISTS if DIMENSIONS[spec] == name]
        bridges = {
            BRIDGES[spec]: write_table(
                BRIDGES[spec], _build_bridge_table(catalogue, spec)
            )
            for spec in specs
        }
        referenced_keys = union_all(bridges.values()).select("member").distinct()
        name_variants = union_all(_members(catalogue, spec) for spec in specs)
        names = name_variants.groupBy("member").agg(F.min("name").alias("name"))
        return bridges | {
            name: write_table(name, names.join(referenced_keys, "member", "left_semi"))
        }

    tables = {FACTS: write_table(FACTS, views.read_films(catalogue))}
    for written_tables in run_concurrently(
        spark, write_dimension, set(DIMENSIONS.values())
    ):
        tables |= written_tables
    validate_star_schema(tables)

    staged_pointer = root / "_editions" / f"_{version_id}"
    staged_pointer.write_text(version_id)
    staged_pointer.publish_as(root / "_editions" / f"{_latest_number(root) + 1:012d}")
    return _compute_allocations(tables)


def read_star_schema(lake: Lake) -> dict[str, DataFrame]:
    """Read the tables of the latest published version, keyed by table name."""
    root = _get_star_schema_location(lake)
    version_dir = (
        root / (root / "_editions" / f"{_latest_number(root):012d}").read_text()
    )
    table_names = [FACTS, *BRIDGES.values(), *DIMENSIONS.values()]
    return {
        name: lake.spark.read.parquet((version_dir / name).path) for name in table_names
    }


def validate_star_schema(tables: dict[str, DataFrame]) -> None:
    """Raise unless primary keys are unique and non-null and every foreign key has a match."""

    def select_keys(table: str, col_name: str, target: str) -> DataFrame:
        key = F.col(col_name).cast("string").alias("key")
        is_primary = F.lit(table == target)
        return tables[table].select(
            F.lit(target).alias("target"), key, is_primary.alias("defines")
        )

    key_dfs = [
        select_keys(table, "movie_id", FACTS) for table in [FACTS, *BRIDGES.values()]
    ]
    key_dfs += [
        select_keys(BRIDGES[spec], "member", DIMENSIONS[spec]) for spec in LISTS
    ]
    key_dfs += [
        select_keys(table, "member", table) for table in set(DIMENSIONS.values())
    ]
    key_counts = (
        union_all(key_dfs)
        .groupBy("target", "key")
        .agg(F.count_if("defines").alias("n"))
    )
    if violation := key_counts.filter("n != 1 OR key IS NULL").first():
        raise BrokenStarError(
            f"{violation.target} has {violation.n} rows for the key {violation.key}"
        )


def _get_star_schema_location(lake: Lake) -> Location:
    return lake.root / "derived" / "star"


def _latest_number(root: Location) -> int:
    return max(map(int, (root / "_editions").names()), default=0)


def _members(catalogue: Catalogue, spec: TableSpec) -> DataFrame:
    """Read (movie_id, member, name) rows, excluding null members and list placeholders."""
    member_key = F.col("id")
    if spec.feed is not CREDITS_FEED:
        member_key = F.nullif(spec.entry_key, F.lit(spec.placeholder))
    df = catalogue.table(spec).select("movie_id", member_key.alias("member"), "name")
    return df.dropna(subset="member")


def _build_bridge_table(catalogue: Catalogue, spec: TableSpec) -> DataFrame:
    film_members = _members(catalogue, spec).drop("name").dropna()
    hot_keys = HotKeys.find(film_members, "movie_id")
    pairs = hot_keys.cluster(film_members).distinct()
    weights = pairs.groupBy("movie_id").agg((1 / F.count("*")).alias("weight"))
    return hot_keys.join(
        pairs, weights.join(catalogue.table(MOVIES), "movie_id", "left_semi")
    )


def _compute_allocations(tables: dict[str, DataFrame]) -> DataFrame:
    def union_tables(table_names: dict[TableSpec, str]) -> DataFrame:
        key = F.col("member").cast("string")
        return union_all(
            tables[name].withColumns({"table_name": F.lit(spec.name), "member": key})
            for spec, name in table_names.items()
        ).withColumnRenamed("member", "entry_key")

    revenues = tables[FACTS].select("movie_id", reported_or_null("revenue"))
    totals = (
        salted_lookup_join(union_tables(BRIDGES), revenues, "movie_id")
        .groupBy("table_name", "entry_key")
        .agg(
            F.count("*").alias("n_films"),
            F.sum("weight").alias("film_weight"),
            F.sum(F.col("weight") * F.col("revenue")).alias("allocated_revenue"),
        )
    )
    return union_tables(DIMENSIONS).join(totals, ["table_name", "entry_key"])
