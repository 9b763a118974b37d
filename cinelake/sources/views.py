"""Reporting views over the silver tables, excluding null keys, placeholders and duplicates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.skew import HotKeys
from cinelake.schema import GENRES, MOVIES, TableSpec
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize

DIRECTOR = "Director"


def read_films(catalogue: Catalogue) -> DataFrame:
    """Read the films with a non-null `movie_id`."""
    return catalogue.table(MOVIES).filter("movie_id IS NOT NULL")


def read_dated_films(catalogue: Catalogue) -> DataFrame:
    """Read the films with a non-null `movie_id` and `release_date`."""
    return read_films(catalogue).filter("release_date IS NOT NULL")


def read_list_entries(catalogue: Catalogue, spec: TableSpec, key: str) -> DataFrame:
    """Read each film's distinct valid keys from one of the five list tables, aliased as `key`."""
    return (
        _read_valid_entries(catalogue, spec)
        .select("movie_id", F.col("key").alias(key))
        .distinct()
    )


def read_film_genres(catalogue: Catalogue) -> DataFrame:
    """Read the distinct (`movie_id`, `genre_id`) pairs."""
    return read_list_entries(catalogue, GENRES, "genre_id")


def read_entry_sets(catalogue: Catalogue, spec: TableSpec, name: str) -> DataFrame:
    """Like `read_list_entries`, with one sorted array per film. For low-cardinality lists only."""
    sorted_keys = F.sort_array(F.collect_set("key")).alias(name)
    return _read_valid_entries(catalogue, spec).groupBy("movie_id").agg(sorted_keys)


def names(df: DataFrame, key: str, name: str = "name") -> DataFrame:
    """Build a lookup of one name (the minimum) per `id`, aliased as `key` and `name`."""
    return df.groupBy(F.col("id").alias(key)).agg(F.min("name").alias(name))


class Credits:
    """Cast and/or crew rows with non-null film and person IDs, along with their hot keys.

    If `name` is given, keep only the credits of people credited under that name at least once.
    """

    def __init__(
        self, catalogue: Catalogue, *specs: TableSpec, name: str | None = None
    ) -> None:
        df = union_all(
            catalogue.table(spec)
            .filter("movie_id IS NOT NULL AND id IS NOT NULL")
            .withColumns({"person_id": F.col("id"), "table_name": F.lit(spec.name)})
            for spec in specs
        )
        if name is not None:
            person_ids = materialize(
                df.filter(F.col("name") == name).select("person_id").distinct()
            )
            df = df.join(person_ids, "person_id", "left_semi")
        self.rows = df

    @cached_property
    def by_film(self) -> HotKeys:
        """The hot `movie_id` keys: films with a very large number of credits."""
        return HotKeys.find(self.rows, "movie_id")

    @cached_property
    def by_person(self) -> HotKeys:
        """The hot `person_id` keys: people with a very large number of credits."""
        return HotKeys.find(self.rows, "person_id")

    @cached_property
    def film_wise(self) -> DataFrame:
        """The credits, partitioned so that aggregating and joining by film share one shuffle."""
        return self.by_film.cluster(self.rows)

    def with_films(
        self, films: DataFrame, *agg_exprs: Column, how: str = "inner"
    ) -> DataFrame:
        """Aggregate credits to one row per person and film using `agg_exprs`, then join `films`."""
        df = self.film_wise
        keys = ["person_id", "movie_id"]
        pairs = (
            df.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else df.select(*keys).distinct()
        )
        return self.by_film.join(pairs, films, how)

    def links(self) -> DataFrame:
        """Return the distinct (`person_id`, `movie_id`) pairs."""
        return self.rows.select("person_id", "movie_id").distinct()

    def directed(self) -> DataFrame:
        """Return the distinct (`director_id`, `movie_id`) pairs."""
        director_credits = self.rows.filter(F.col("job") == DIRECTOR)
        return director_credits.select(
            F.col("id").alias("director_id"), "movie_id"
        ).distinct()


def _read_valid_entries(catalogue: Catalogue, spec: TableSpec) -> DataFrame:
    df = catalogue.table(spec).select("movie_id", F.col(spec.entry_key).alias("key"))
    return df.filter(F.col("movie_id").isNotNull() & (F.col("key") != spec.placeholder))
