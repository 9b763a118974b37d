"""Schema definitions for the two feeds and the eight silver tables.

Parsing, casting, deduplication, merging and table creation are all derived from these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

# Placeholders for missing source keys, so that every movie has a row in each list table.
MISSING_ID = -9999
MISSING_CODE = "XX"
MISSING_CREDIT = "0000000000"

LANDING_COLUMNS = {
    "record_no": "bigint",
    "exported_at": "timestamp_ntz",
    "landed_on": "date",
}
# Metadata column, hidden from readers, that identifies the source record of each silver row.
RECENCY = "_recency"
RECENCY_COLUMN = {
    RECENCY: "struct<exported_at:timestamp_ntz,record_no:bigint,precedence:int>"
}
EXPORT_COLUMNS = {
    "file_id": "bigint",
    "dataset": "string",
    "exported_at": "timestamp_ntz",
    "content": "string",
}


class SchemaError(ValueError):
    """Raised when data does not match its declared columns or types."""


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A CSV source feed: its fields in file order and the name of its movie id field."""

    name: str
    film_id: str
    fields: Columns

    @property
    def columns(self) -> Columns:
        """The bronze schema: landing metadata followed by the source fields."""
        return {**LANDING_COLUMNS, **self.fields}

    @property
    def tables(self) -> list[TableSpec]:
        """The silver tables populated from this feed."""
        return [spec for spec in TABLES if spec.feed is self]

    @property
    def lists(self) -> list[TableSpec]:
        """The silver tables populated from this feed's JSON list columns."""
        return [spec for spec in self.tables if spec.entry_key]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema and keys of a silver table.

    A table with an `entry_key` has a row per element of the feed's JSON list of the same name, and
    `placeholder` replaces a missing key. Source rows are deduplicated on the `identity` columns.
    """

    name: str
    feed: Feed
    columns: Columns
    identity: tuple[str, ...]
    entry_key: str | None = None
    placeholder: int | str | None = None

    @property
    def merge_key(self) -> list[str]:
        """The columns used to match source rows to target rows in a merge."""
        return ["movie_id", self.entry_key] if self.entry_key else ["movie_id"]

    @property
    def can_conflict(self) -> bool:
        """Whether rows can still share a merge key after deduplication."""
        return set(self.identity) != set(self.merge_key)

    @property
    def film_columns(self) -> list[str]:
        """Columns taken from the source record's top-level fields, excluding the movie id."""
        id_columns = {"movie_id", self.feed.film_id}
        return [
            name
            for name in self.columns
            if name in self.feed.fields and name not in id_columns
        ]

    @property
    def element_columns(self) -> Columns:
        """Columns taken from each list element: the declared fields of the JSON objects."""
        parent_columns = {"movie_id", *self.film_columns}
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in parent_columns
        }

    @property
    def bronze_columns(self) -> list[str]:
        """The bronze columns required to build this table."""
        list_columns = [self.name] if self.entry_key else []
        return [
            "record_no",
            "exported_at",
            self.feed.film_id,
            *self.film_columns,
            *list_columns,
        ]


MOVIES_FEED = Feed(
    name="movies",
    film_id="id",
    fields={
        "budget": "string",
        "genres": "string",
        "homepage": "string",
        "id": "bigint",
        "keywords": "string",
        "original_language": "string",
        "original_title": "string",
        "overview": "string",
        "popularity": "double",
        "production_companies": "string",
        "production_countries": "string",
        "release_date": "string",
        "revenue": "string",
        "runtime": "string",
        "spoken_languages": "string",
        "status": "string",
        "tagline": "string",
        "title": "string",
        "vote_average": "double",
        "vote_count": "bigint",
    },
)
CREDITS_FEED = Feed(
    name="credits",
    film_id="movie_id",
    fields={
        "movie_id": "bigint",
        "title": "string",
        "cast": "string",
        "crew": "string",
    },
)
FEEDS = (MOVIES_FEED, CREDITS_FEED)


def select_feeds(name: str | None) -> list[Feed]:
    """Return the feed with the given name, or all feeds if `name` is None."""
    feeds = [feed for feed in FEEDS if name in (None, feed.name)]
    if not feeds:
        raise ValueError(f"there is no feed {name}")
    return feeds


def _id_list_spec(name: str) -> TableSpec:
    columns = {"movie_id": "string", "id": "int", "name": "string"}
    return TableSpec(name, MOVIES_FEED, columns, tuple(columns), "id", MISSING_ID)


def _code_list_spec(name: str, code_column: str) -> TableSpec:
    columns = {"movie_id": "string", code_column: "string", "name": "string"}
    return TableSpec(
        name, MOVIES_FEED, columns, ("movie_id", code_column), code_column, MISSING_CODE
    )


MOVIES = TableSpec(
    name="movies",
    feed=MOVIES_FEED,
    columns={
        "movie_id": "string",
        "title": "string",
        "budget": "double",
        "homepage": "string",
        "original_language": "string",
        "original_title": "string",
        "overview": "string",
        "popularity": "float",
        "release_date": "date",
        "revenue": "double",
        "runtime": "int",
        "status": "string",
        "tagline": "string",
        "vote_average": "float",
        "vote_count": "int",
    },
    identity=("movie_id",),
)
GENRES = _id_list_spec("genres")
KEYWORDS = _id_list_spec("keywords")
COMPANIES = _id_list_spec("production_companies")
COUNTRIES = _code_list_spec("production_countries", "iso_3166_1")
LANGUAGES = _code_list_spec("spoken_languages", "iso_639_1")
CAST = TableSpec(
    name="cast",
    feed=CREDITS_FEED,
    columns={
        "movie_id": "string",
        "title": "string",
        "cast_id": "int",
        "character": "string",
        "credit_id": "string",
        "gender": "int",
        "id": "int",
        "name": "string",
    },
    identity=("movie_id", "title", "cast_id", "character", "credit_id", "id", "name"),
    entry_key="credit_id",
    placeholder=MISSING_CREDIT,
)
CREW = TableSpec(
    name="crew",
    feed=CREDITS_FEED,
    columns={
        "movie_id": "string",
        "title": "string",
        "credit_id": "string",
        "department": "string",
        "gender": "int",
        "id": "int",
        "job": "string",
        "name": "string",
    },
    identity=("movie_id", "id", "credit_id"),
    entry_key="credit_id",
    placeholder=MISSING_CREDIT,
)
LISTS = (GENRES, KEYWORDS, COMPANIES, COUNTRIES, LANGUAGES, CAST, CREW)
TABLES = (MOVIES, *LISTS)
