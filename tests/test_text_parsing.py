"""Tests for type casting, JSON array parsing and CSV parsing. Malformed values are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from cinelake.functions.conversions import convert
from cinelake.plans.landing import read_records
from cinelake.plans.rebuilding import silver_genres
from cinelake.quality.list_cells import json_field_drift, quarantine_json
from cinelake.schema import CREDITS_FEED
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df
from tests.support import (
    assert_same_rows,
    configured,
    to_csv_text,
    make_export_row,
    make_bronze_row,
    write_extract,
)

CAST_CASES = {
    ("string", "int"): {
        "162": 162,
        "162.9": 162,
        "-162.9": -162,
        "\t+7 \n": 7,
        "2147483647": 2147483647,
        **dict.fromkeys([None, "", "2147483648", "1e2", "104 min", ".5", "1 2"]),
    },
    ("string", "double"): {
        " 12 ": 12.0,
        "-2.5E+07": -2.5e7,
        ".5": 0.5,
        "NaN": float("nan"),
        "-Infinity": float("-inf"),
        **dict.fromkeys([None, "", "1,200", "$9", "7d", "7f", "0x1p3", "1e", "."]),
    },
    ("string", "date"): {
        "2009": date(2009, 1, 1),
        "2009-3": date(2009, 3, 1),
        " 2009-3-7 ": date(2009, 3, 7),
        "2009-03-07T10:11:12Z": date(2009, 3, 7),
        "2008-02-29 around\nnoon": date(2008, 2, 29),
        **dict.fromkeys(
            ["2009-02-29", "0000-00-00", "07/03/2009", "+2009-03-07", "20090307"]
        ),
        **dict.fromkeys(["2009-03-07x", "2009-03-071", "2009-03 x", "2009T"]),
    },
    ("string", "bigint"): {" 12 ": 12, "12.0": 12, "12.5": None, str(2**63): None},
    ("bigint", "int"): {7: 7, 2**31: None},
    ("double", "int"): {162.9: 162, 3e9: None, float("nan"): None},
}

PLACEHOLDER_ENTRIES = [(-9999, None)]
PARSEABLE_LISTS = {
    None: PLACEHOLDER_ENTRIES,
    " null ": PLACEHOLDER_ENTRIES,
    "[]": PLACEHOLDER_ENTRIES,
    '{"id": 5, "name": "lone"}': [(5, "lone")],
    "[{'id': 5, 'name': 'single'}]": [(5, "single")],
    '[{"id": 5, "name": " \\u00e9 "}] and so on': [(5, " é ")],
    '[null, {"id": 5}, {"id": 5}]': [*PLACEHOLDER_ENTRIES, (5, None)],
    '[{"id": "5", "name": "a"}, {"id": 5.0, "name": "b"}]': [
        (-9999, "a"),
        (-9999, "b"),
    ],
    '[{"ID": 5, "name": "a"}, {"id": 3000000000, "name": 7}]': [
        (-9999, "a"),
        (-9999, "7"),
    ],
    '[{"source": {"id": 3}, "name": [true]}]': [(-9999, "[true]")],
}
MALFORMED_LISTS = [
    "n/a",
    "7",
    '[{"id": 5}, 7]',
    '[{"id": 5}, {"id": 6, "na',
    '[{"id": "x"}, {',
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("types", CAST_CASES, ids="-".join)
def test_casts_values_regardless_of_ansi_mode(spark, types, ansi):
    cases = CAST_CASES[types]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = create_literal_df(spark, [(raw,) for raw in cases], {"raw": types[0]})
        assert_same_rows(
            raw_df.withColumn("typed", convert(F.col("raw"), *types)), cases.items()
        )


def test_emits_rows_for_every_list_and_quarantines_only_malformed_json(spark, tmp_path):
    cases = PARSEABLE_LISTS | dict.fromkeys(MALFORMED_LISTS, PLACEHOLDER_ENTRIES)
    bronze_rows = [
        make_bronze_row(movie_id, id=movie_id, genres=raw)
        for movie_id, raw in enumerate(cases)
    ]
    extract_dir = write_extract(tmp_path, bronze_movies=bronze_rows)
    expected = [
        (str(movie_id), *row)
        for movie_id, rows in enumerate(cases.values())
        for row in rows
    ]
    assert_same_rows(silver_genres(spark, extract_dir), expected)
    assert_same_rows(
        quarantine_json(spark, extract_dir).select("raw_text"), zip(MALFORMED_LISTS)
    )


def test_field_drift_infers_types_with_mixed_quotes_and_duplicate_keys(spark, tmp_path):
    raw_json = """[{"id": 1, "id": "2", 'it"s': '7', "a\\"b": 1e2, "x": {"k": 1, "k": 2}}] it's over"""
    extract_dir = write_extract(
        tmp_path, bronze_movies=[make_bronze_row(1, genres=raw_json)] * 2
    )
    assert_same_rows(
        json_field_drift(spark, extract_dir).select(
            "field_name", "json_type", "n_elements"
        ),
        [
            ("id", "string", 1),
            ('it"s', "string", 1),
            ('a"b', "number", 1),
            ("x", "object", 1),
        ],
    )


def test_field_names_preserve_quotes_spaces_and_backslashes(spark, tmp_path):
    escaped_quote = "\\" + "u0022"
    field_names = [" a", 'b" c', "d' ", "e\\", f"f{escaped_quote} "]
    raw_json = json.dumps(dict.fromkeys(field_names, "7")).replace(
        "{", f'{{"g{escaped_quote} h": 7, '
    )
    extract_dir = write_extract(
        tmp_path, bronze_movies=[make_bronze_row(1, genres=raw_json)]
    )
    assert_same_rows(
        json_field_drift(spark, extract_dir).select("field_name", "json_type"),
        [('g" h', "int"), *[(name, "string") for name in field_names]],
    )


def parse_csv_records(spark, extract_dir, contents):
    export_rows = [
        make_export_row(file_id, "credits", content)
        for file_id, content in enumerate(contents)
    ]
    exports_df = Catalogue(
        spark, write_extract(extract_dir, csv_exports=export_rows)
    ).exports()
    return (
        read_records(exports_df, CREDITS_FEED)
        .filter("position > 0")
        .drop("exported_at", "checksum")
    )


def test_csv_round_trip_preserves_field_values(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "\t", "#", "\0"]
    tokens += ["é", "😀", "a", "null", chr(0xFFFF), chr(0xFFFE), "0", "1"]
    records_by_file = [
        [
            [
                movie_id,
                *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)),
            ]
            for movie_id in range(200)
        ]
        for _ in range(20)
    ]
    records_by_file.append([[1, "long", '{"a": "b"}, ' * 300_000, "x" * 3_000_000]])
    contents = [
        to_csv_text([list(CREDITS_FEED.fields), *records], "\r\n")
        for records in records_by_file
    ]
    expected = [
        (file_id, position, movie_id, *(value or None for value in values), None)
        for file_id, records in enumerate(records_by_file)
        for position, (movie_id, *values) in enumerate(records, start=1)
    ]
    assert_same_rows(parse_csv_records(spark, tmp_path, contents), expected)


def test_csv_handles_blank_lines_unescaped_quotes_and_field_count_mismatches(
    spark, tmp_path
):
    content = '\na,b,c,d\r\n\r\n\n1,5" tall,,""\n#2,short\n3,a,b,c,\n'
    content += "4,a\uffffb,c,d\n,,,\npending,a,b,c"
    records_df = parse_csv_records(spark, tmp_path, [content, "", "a,b,c,d"])
    assert_same_rows(
        records_df.select("movie_id", "title", "raw_text"),
        [
            (1, '5" tall', None),
            (None, "short", "#2,short"),
            (3, "a", "3,a,b,c,"),
            (4, "a\uffffb", None),
            (None, None, None),
            (None, "a", None),
        ],
    )
