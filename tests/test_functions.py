"""Text parsing behaves the same with ANSI mode on and off. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import transform

from tests.support import assert_rows, create_df
from trophylake.functions import csv_text, lists, parsing, text

LONG_NAME = "a\\'b " * 20_000

CASES = {
    parsing.read_integer: {
        " 07 ": 7,
        "+7": 7,
        "-7": -7,
        "41000000000000777": 41000000000000777,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            [None, "", "N/A", "7x", "7.0", "1E+5", "7\n", "\t7", "٧", str(2**63)]
        ),
    },
    parsing.read_price: {
        " 9.990 ": Decimal("9.99"),
        "9.985": Decimal("9.99"),
        "-9.985": Decimal("-9.99"),
        "10": Decimal("10.00"),
        "9999999999.99": Decimal("9999999999.99"),
        "0." + "3" * 60: Decimal("0.33"),
        **dict.fromkeys(
            [
                None,
                "Free",
                "9,99",
                "$9.99",
                ".5",
                "5.",
                "1e2",
                "9999999999.995",
                "9" * 60,
            ]
        ),
    },
    parsing.read_date: {
        "2024-03-01 12:33:10": date(2024, 3, 1),
        " 2024-9-1Tanything\n": date(2024, 9, 1),
        "2024 ": date(2024, 1, 1),
        "2024-2": date(2024, 2, 1),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                None,
                "N/A",
                "2023-02-29",
                "0000-01-01",
                "12024-01-01",
                "2024-01-01x",
                "2024-01 x",
                "+2024",
            ]
        ),
    },
    parsing.read_time: {
        " 2024-3-1T23:59:59.9+09:00": datetime(2024, 3, 1, 23, 59, 59),
        **dict.fromkeys(
            [
                None,
                "2024-03-01",
                "2024-03-01 24:00:00",
                "2024-03-01 1:00:00",
                "2023-02-29 10:00:00",
            ]
        ),
    },
    parsing.read_game_prefix: {
        "123_45": 123,
        "007_1": 7,
        **dict.fromkeys(
            [None, "abc", "123_", "123_ACH_1", " 1_1", "1_1\n", "9" * 20 + "_1"]
        ),
    },
    text.strip_quotes: {
        '"ab c" ': 'ab c"',
        ' "ab" ': '"ab"',
        '""x""': '"x"',
        '"': "",
        '"a"\n': 'a"\n',
        None: None,
    },
    text.tidy: {None: "N/A", "   ": "", " ann ": "ann", "\tann ": "\tann "},
    text.device_name: {
        "PS Vita": "PS Vita",
        "ps4": "N/A",
        " PS4": "N/A",
        "One": "N/A",
        None: "N/A",
    },
    text.match_key: {"Café-Noir™ 2": "cafénoir2", "!?": "", "猫の冒険": "猫の冒険"},
    lists.integer_members: {
        "[1, 2, 3]": [1, 2, 3],
        "[1, x, 2, 2]": [1, 2, 2],
        "3000000015,\n-4": [3000000015, -4],
        f"[{2**63}, 5.0, 6]": [6],
        "[]": [],
        None: None,
    },
    lists.compact_members: {
        "['Big Co, Inc', \"Ann's\"]": ["BigCo", "Inc", "Anns"],
        "[]": [],
        None: ["N/A"],
    },
    lists.quoted_members: {
        "[\"Tom's\", 'B, Inc']": ["Tom's", "B, Inc"],
        " [ ' It\\'s ' , '', 'a\\\\' ] ": ["It's", "a\\"],
        "['Big Co', None]": ["BigCo", "None"],
        "['Cut o": ["Cuto"],
        f"['{LONG_NAME}']": [LONG_NAME.replace("\\", "").strip()],
        "[]": [],
        None: ["N/A"],
    },
    csv_text.records: {
        '﻿\na,b\r\n\r\n"x\ny",z\n"open\n1,2': ["a,b", '"x\ny",z', '"open\n1,2'],
        "": [],
    },
    csv_text.header_record: {'﻿\r\n"a\nb",c\r\n1,2': '"a\nb",c', "\n": None},
    csv_text.column_names: {'" ID ",,Title': ["id", None, "title"]},
    csv_text.ends_inside_quotes: {
        'a,"b': True,
        'a,"b""': True,
        'a,"b"""': False,
        '"a","b"': False,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_text(spark, configure, function, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = create_df(
        spark, "value string", [[value] for value in CASES[function]]
    ).repartition(1)
    assert_rows(df.select("value", function("value")), CASES[function].items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_split_elements_drops_only_unparseable_elements(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = create_df(spark, "value string", [["(1.5, x,, -2)"], ["()"], [None]])
    assert_rows(
        df.select(lists.split_elements("value", "() ", "double")),
        [[[1.5, -2.0]], [[]], [None]],
    )


def test_composite_keys_skip_null_parts(spark):
    ids = create_df(
        spark,
        "player string, id string, console string",
        [("9", "7_1", "xbox"), (None, None, "steam")],
    )
    key = text.qualified_id("id", "console")
    assert_rows(
        ids.select(key, text.composite_id("player", key)),
        [("7_1-xbox", "9_7_1-xbox"), ("steam", "steam")],
    )


def test_composite_ids_split_on_first_underscore(spark):
    ids = create_df(spark, "id string", [["123_ACH_4"], ["_"], ["123"], [None]])
    assert_rows(
        ids.select(*text.split_composite_id("id")),
        [("123", "ACH_4"), ("", ""), (None, None), (None, None)],
    )


def test_epoch_seconds_ignore_session_time_zone_dst(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_df = create_df(
        spark, "value string", [["2024-03-10 02:30:00"], ["1969-12-31 23:59:59"]]
    ).repartition(1)
    seconds = parsing.to_epoch_seconds(parsing.read_time("value"))
    assert_rows(
        dst_gap_df.select(seconds, parsing.from_epoch_seconds(seconds)),
        [
            (1710037800, datetime(2024, 3, 10, 2, 30)),
            (-1, datetime(1969, 12, 31, 23, 59, 59)),
        ],
    )


def test_csv_text_round_trips_stdlib_csv_output(spark):
    rng = random.Random(3)
    files = {}
    for _ in range(200):
        records = [
            [
                "".join(rng.choices('a ,"\\\n\r猫', k=rng.randrange(5))) or None
                for _ in range(rng.randint(2, 4))
            ]
            for _ in range(rng.randint(1, 4))
        ]
        content = io.StringIO()
        csv.writer(
            content, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(records)
        files[content.getvalue()] = records
    fields = transform(
        csv_text.records("content"),
        lambda record: transform(csv_text.split_raw_fields(record), csv_text.unquote),
    )
    assert_rows(
        create_df(spark, "content string", [[data] for data in files]).select(
            "content", fields
        ),
        files.items(),
    )
