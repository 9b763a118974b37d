"""Small test corpora in two artificial languages. All text is synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cinelake.sources.frames import create_literal_df

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
SYLLABLES = {
    "qa": "ka ki ko ta ti to na ni no ma mi ra ri ro sa su".split(),
    "qb": "sch ung ber gel pfl ärz eich heit zw öl urg uch elb".split(),
}
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "score count size key row draw copies cut words stratum label digest locator anchor start "
    "group ids host template weight kept column_0 _metadata _salt"
).split()
LONG_TEXT = " ".join(f"ka{i}" for i in range(60_000))
# Null, empty, whitespace-only, non-alphabetic, single-word and very long texts, plus duplicate
# rows and a null id.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "qa", None),
    (9003, " \t\r\n\v\f", None, "web"),
    (9004, "12 + 34 = 46 😀", "qa", "web"),
    (9005, "kota", "qa", "web"),
    (9006, LONG_TEXT, None, "web"),
    (9007, "a" * 5000, None, "web"),
    (9008, "tika noma rosa", "qa", "web"),
    (9008, "tika noma rosa", "qa", "web"),
    (None, "naki toma suri", "qa", "web"),
]


def generate_text(rng: random.Random, n_words: int, lang: str = "qa") -> str:
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with random tokens."""
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, ...) rows, adding columns to test name collisions."""
    padded_rows = [(*row, *("qa", "web")[len(row) - 2 :]) for row in rows]
    extra_columns = {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES}
    return (
        create_literal_df(spark, padded_rows, COLUMNS)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_sample_texts(folder: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_table_rows(folder, "documents")}


def query_documents(folder: str, sql: str):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return connection.sql(sql).to_arrow_table()
