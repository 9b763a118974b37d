"""Adversarial catalogue generator that samples small value pools to cover edge-case combinations.

All names and all malformed numbers, dates and JSON are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from cinelake.schema import FEEDS, LISTS, MOVIES
from tests.support import to_csv_text, make_export_row, write_extract

NAN, INFINITY = float("nan"), float("inf")
NAMES = [None, "", "Ann", "ann ", "Änn", "Zoë", "😀", "ｚ", 'Bo, "B"\nBo\\']
TEXTS = {
    "title": [None, "", " ", "Up", " UP ", "Big  Day", "big day", "Été", "ÉTÉ"],
    "overview": [None, "", "A duel at noon.", "Robots, robots\r\nand a duel", "夜の街"],
    "original_language": [None, "qa", "QA", "qb"],
    "status": [None, "Released", "Released", "Released"],
}
STORED_VALUES = {
    **TEXTS,
    "budget": [None, 0.0, NAN, -1.0, 3.0, 5e6, 5e6, 2e7, 8e7],
    "revenue": [None, 0.0, NAN, INFINITY, -5.0, 1e6, 1e6, 1e6 + 1, 5e6, 2e7, 3e7, 9e8],
    "release_date": [None, date(1969, 12, 31), date(2018, 1, 1), date(2031, 5, 5)]
    + [date(year, month, 7) for year in (1999, 2000, 2001, 2005) for month in (3, 11)],
    "popularity": [None, 1.5],
    "runtime": [None, 0, -4, 90, 162],
    "vote_average": [None, NAN, 0.0, 6.1, 6.1, 7.7, 9.3],
    "vote_count": [None, 0, 1, 50, 50, 2**31 - 1],
}
AMOUNTS = [None, "", " ", "n/a", "0", "1000000", " 1e6 ", "-3", "1,200", "$9"]
AMOUNTS += ["NaN", "Infinity", "7d"]
BRONZE_VALUES = {
    **TEXTS,
    "budget": AMOUNTS,
    "revenue": [*AMOUNTS, "5000000", "2.5E+07", ".5", "950000000"],
    "release_date": [
        None,
        "",
        "tba",
        "2009",
        "2009-3",
        "2009-3-7",
        " 2009-03-07 ",
        "2009-02-30",
    ]
    + ["2009-03-07T10:00:00Z", "2009-03 x", "07/03/2009", "0000-00-00", "12009-01-01"],
    "runtime": [
        None,
        "",
        "104.0",
        " 104.9 ",
        "-7.5",
        "+9",
        "104 min",
        "1e2",
        "3000000000",
    ],
    "popularity": [None, 0.1, NAN, 12.75],
    "vote_average": [None, 6.1, INFINITY],
    "vote_count": [None, 0, 12, 2**31, 2**53, 2**53 + 1],
}
ENTRY_VALUES = {
    "id": [*range(1, 9), 10, -3],
    "iso_3166_1": ["QA", "qa", "QB", "QC", "XX", ""],
    "iso_639_1": ["qa", "qa ", "qb", "XX"],
    "credit_id": ["0000000000", *"abcdefg"],
    "cast_id": [None, 1, 2],
    "gender": [None, 0, 1, 2, 3],
    "department": [None, "Camera", "camera"],
    "job": [None, "Director", "Director", "director", "Art Director"]
    + ["Mixer", "Runner", "Émailleur"],
}
PERSON_IDS = [None, -9999, 2**31 - 1, 1, 1, 1, 1, *range(2, 30)]
MALFORMED_LISTS = [None, "", " ", "null", " null ", "[]", "n/a", "7"]
MALFORMED_LISTS += ["[1]", '[{"id": 1, "na', "[null]"]


def write_adversarial_extract(folder: Path, seed: int) -> str:
    """Write a flat extract of about fifty films."""
    return write_extract(folder, **generate_adversarial_tables(seed))


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of an adversarial extract, keyed by table name."""
    rng = random.Random(seed)
    tables = {"stored_movies": _generate_stored_movies(rng), "csv_exports": []}
    for spec in LISTS:
        tables[f"stored_{spec.name}"] = _generate_stored_list(rng, spec)
    for feed_index, feed in enumerate(FEEDS):
        tables[f"bronze_{feed.name}"] = _generate_bronze_rows(rng, feed)
        tables["csv_exports"] += [
            _generate_export(rng, feed, 10 * feed_index + n) for n in range(5)
        ]
    return tables


def _random_film_id(rng: random.Random) -> int | None:
    return rng.choice([None, None, *[7] * 15, *range(1, 56)])


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_stored_movies(rng: random.Random) -> list[dict]:
    return [
        {name: rng.choice(STORED_VALUES.get(name, NAMES)) for name in MOVIES.columns}
        | {"movie_id": film_id}
        for film_id in [None, *map(str, range(4, 50))]
    ]


def _generate_stored_list(rng: random.Random, spec) -> list[dict]:
    pools = {
        **ENTRY_VALUES,
        **TEXTS,
        "id": PERSON_IDS if "credit_id" in spec.columns else ENTRY_VALUES["id"],
    }
    rows = []
    for _ in range(350 if "id" in spec.columns and spec.name != "genres" else 110):
        row = {name: rng.choice(pools.get(name, NAMES)) for name in spec.columns}
        film_id = _random_film_id(rng)
        row["movie_id"] = film_id and str(film_id)
        if rng.random() < 0.1:
            row[spec.entry_key] = spec.placeholder
        rows.append(row)
    return _add_duplicates(rng, rows)


def _generate_list_element(rng: random.Random, spec) -> dict | None:
    element = {
        name: rng.choice(ENTRY_VALUES.get(name, NAMES)) for name in spec.element_columns
    }
    name = rng.choice(list(element))
    corruption_type = rng.randrange(14)
    if corruption_type == 0:
        return None
    if corruption_type == 1:
        element[name.upper()] = element.pop(name)
    elif corruption_type == 2:
        element[name] = rng.choice([None, "5", 5.5, 2**31, True, [1], {"id": 1}])
    elif corruption_type == 3:
        element["order"] = rng.choice([0, 1.0, "first", False])
    return element


def _record(rng: random.Random, feed) -> dict:
    record = {name: rng.choice(BRONZE_VALUES.get(name, NAMES)) for name in feed.fields}
    record[feed.film_id] = _random_film_id(rng)
    for spec in feed.lists:
        elements = [_generate_list_element(rng, spec) for _ in range(rng.randint(1, 4))]
        valid_json = json.dumps(elements[0] if rng.random() < 0.1 else elements)
        record[spec.name] = (
            rng.choice(MALFORMED_LISTS) if rng.random() < 0.25 else valid_json
        )
    return record


def _generate_bronze_rows(rng: random.Random, feed) -> list[dict]:
    rows = []
    for record_no in range(1, 160):
        exported_at = datetime(2025, 3, 1) + timedelta(minutes=450 * rng.randrange(10))
        if rows and rng.random() < 0.3:
            record = rng.choice(rows)
        else:
            record = _record(rng, feed) | {"exported_at": exported_at}
        landed_on = date(2025, 3, rng.randint(2, 4))
        rows.append(record | {"record_no": record_no, "landed_on": landed_on})
    return _add_duplicates(rng, rows)


def _generate_export(rng: random.Random, feed, file_id: int) -> dict:
    records = [list(_record(rng, feed).values()) for _ in range(rng.choice([0, 3, 12]))]
    records += [
        fields for record in records[:1] for fields in ([], record[:-1], [*record, "x"])
    ]
    content = to_csv_text([list(feed.fields), *records], rng.choice(["\n", "\r\n"]))
    return make_export_row(file_id, feed.name, content)
