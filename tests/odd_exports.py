"""Edge-case rows for a small test landing zone. All data, including the corrupted text, is synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

CONSOLES = ["playstation", "steam", "steam", "xbox", "new console"]
DELIVERY_DATES = [
    date(2023, 12, 25),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
]
GAME_IDS = [str(number) for number in (*range(1, 13), 3000000015)]
PLAYER_IDS = [
    str(number) for number in (*range(1, 31), 41000000000000777, 41000000000000778)
]

LONG_IDS = ["9" * 19, str(2**63 - 1)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "N/A",
    " 7 ",
    "07",
    "+7",
    "-7",
    "7x",
    "7.0",
    "1E+5",
    "7\n",
    "\t7",
    "٧",
    *LONG_IDS,
]
EDGE_CASE_ACHIEVEMENT_IDS = [
    None,
    "",
    "7",
    "7_",
    "_7",
    "7_ACH_1",
    " 7_1",
    "7_1\n",
    "07_1",
    "7_01",
    "7_1_2",
    "9" * 20 + "_1",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "Free",
    "9,99",
    "$9.99",
    "9.990",
    " 9.99 ",
    "9.985",
    "-9.985",
    "0",
    ".5",
    "5.",
    "1e2",
    "9" * 11,
]
EDGE_CASE_DATES = [
    None,
    "",
    "N/A",
    "2024",
    "2024-2",
    "2024-1-5",
    " 2024-01-05 ",
    "2024-01-05Tx",
    "2023-02-30",
    "0000-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    *EDGE_CASE_DATES,
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "0001-02-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-11-30 23:59:59",
    "2024-03-10 02:30:00",
    "2024-01-05 24:00:00",
    "2024-1-5T10:00:00.250+09:00",
    "2024-01-05 1:00:00",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "N/A",
    "null",
    '"',
    '""',
    '"quoted"',
    ' "shielded" ',
    '"ends"\n',
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "\nleading\n\n",
    "back\\slash\\",
    '\\"',
    "\ttab ",
    "#hash",
    "猫 🎮 Ａ",
]
EDGE_CASE_LISTS = [
    None,
    "",
    "[]",
    " [ ] ",
    "['']",
    "[' padded ' , \"Ann's\" ] ",
    "['B, Inc.', 'B, Inc.']",
    "['It\\'s \"Best\"', 'back\\\\']",
    "['Two\nlines']",
    "['Big Co', None]",
    "['Big Co',]",
    "['Cut o",
    "Big Co",
    "['N/A', '🎮', 'Ａ']",
]
EDGE_CASE_LIBRARIES = [
    None,
    "",
    "[]",
    "1, 2",
    "[1, x, 2, 2]",
    "[1,\n2,\t3\r]",
    "[1 0, +3, -4, 5.0,,]",
    f"[{'9' * 19}, 99]",
]
TITLES = [
    "Silent Harbor",
    "SILENT HARBOR™",
    "Silent Harbour",
    "Silent Parbour",
    "Silent Harbor 2",
    "Silent Harbor 3",
    "2 Silent Harbor",
    "Café Noir",
    "Cafe Noir",
    "Long Nights",
    "Long Night",
    "𠀀の冒険 Mountains",
    "の冒険 Mountains",
    "!!!",
]
STUDIOS = [f"Studio {letter}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
GENRES = ["Action", "action", "Role Playing", "Puzzle"]

HEADER = "achievementid,gameid,title"
CSV_CONTENTS = [
    "",
    "﻿",
    "\n\r\n",
    HEADER,
    f"﻿\r\n{HEADER}\r\n\r\n1_1,1,a\r\n1_1,1,a\r\n",
    f'{HEADER}\n1_1,1\n1_2,1,b,\n,,\n"","",""\n \n1_3,1,"""c"", \\ d\r\ne"\n1_4,1,"cut\n1_5,1,f\n',
    '" TITLE ",extra,title,,Rarity\n first ,x,second,y,"\n"\n"""",,,,🎮',
    f'{HEADER}\n1_1,1,"ends with a doubled quote""',
    'title\n""\nlone\rreturn\n',
    '"title',
    f'{HEADER}\n1_1,1,"' + 'long, ""text""\n' * 4000 + '"\n',
]


def generate_edge_case_exports(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for each raw table, with frequent duplicate IDs and edge-case values in about 1 in 6 fields."""
    rng = random.Random(seed)

    def maybe_inject_edge_case(value: object, edge_cases: Sequence) -> object:
        return rng.choice(edge_cases) if rng.random() < 1 / 6 else value

    def make_landing_rows(n_rows: int, make_row) -> list[tuple]:
        rows = [
            (*make_row(), rng.choice(CONSOLES), rng.choice(DELIVERY_DATES))
            for _ in range(n_rows)
        ]
        return rows + rng.sample(rows, n_rows // 10)

    def make_game_id() -> object:
        return maybe_inject_edge_case(rng.choice(GAME_IDS), EDGE_CASE_IDS)

    def make_player_id() -> object:
        return maybe_inject_edge_case(rng.choice(PLAYER_IDS), EDGE_CASE_IDS)

    def make_achievement_id() -> object:
        return maybe_inject_edge_case(
            f"{rng.choice(GAME_IDS)}_{rng.choice([1, 1, 2, 10])}",
            EDGE_CASE_ACHIEVEMENT_IDS,
        )

    def make_text(*choices: str) -> object:
        return maybe_inject_edge_case(rng.choice(choices), EDGE_CASE_TEXTS)

    def make_name_list(choices: list[str]) -> object:
        return maybe_inject_edge_case(
            str(rng.sample(choices, rng.randint(1, 2))), EDGE_CASE_LISTS
        )

    def make_date() -> date:
        return date(2023, 12, 20) + timedelta(
            rng.choice([0, 0, 0, 50, 200, 280]) + rng.randrange(20)
        )

    def make_timestamp() -> object:
        timestamp = datetime.combine(make_date(), datetime.min.time()) + timedelta(
            seconds=rng.choice([-1, 0, 1799, 3600])
        )
        return maybe_inject_edge_case(str(timestamp), EDGE_CASE_TIMESTAMPS)

    def make_price() -> object:
        return maybe_inject_edge_case(
            rng.choice(["10", "10", "10", "8.00", "8.01", "4.99"]), EDGE_CASE_PRICES
        )

    def make_library() -> object:
        return maybe_inject_edge_case(
            f"[{', '.join(rng.sample(GAME_IDS[:9], rng.randint(3, 8)))}]",
            EDGE_CASE_LIBRARIES,
        )

    def make_game_row() -> tuple:
        start = rng.randrange(0, len(STUDIOS), 2)
        studios = STUDIOS[start : start + 2]
        list_fields = (
            str(studios[:1]),
            make_name_list(studios),
            make_name_list(GENRES),
            make_name_list(["Avenic", "Old Brelish", "Corvane"]),
        )
        return (
            make_game_id(),
            make_text(*TITLES),
            make_text("PS4", "ps4", " PS5", "One"),
            *list_fields,
            maybe_inject_edge_case("2023-12-28", EDGE_CASE_DATES),
        )

    # Ten unlocks in a one-minute window that crosses an hour boundary, plus an eleventh just outside the window.
    burst_timestamps = [
        datetime(2024, 1, 5, 9, 59, 30) + timedelta(seconds=offset)
        for offset in (0, *range(25, 33), 59, 60)
    ]
    return {
        "raw_games": make_landing_rows(130, make_game_row),
        "raw_achievements": make_landing_rows(
            200,
            lambda: (
                make_achievement_id(),
                make_game_id(),
                make_text("Win"),
                make_text("Win twice"),
                make_text("Rare"),
            ),
        ),
        "raw_history": make_landing_rows(
            1500, lambda: (make_player_id(), make_achievement_id(), make_timestamp())
        )
        + [
            ("3", "2_1", str(timestamp), "xbox", rng.choice(DELIVERY_DATES))
            for timestamp in burst_timestamps
        ],
        "raw_players": make_landing_rows(
            250,
            lambda: (
                make_player_id(),
                make_text("ann", " bo "),
                make_text("Avenia", " Avenia ", "Brelia"),
            ),
        ),
        "raw_prices": make_landing_rows(
            1200,
            lambda: (
                make_game_id(),
                make_price(),
                make_price(),
                make_price(),
                maybe_inject_edge_case(str(make_date()), EDGE_CASE_DATES),
            ),
        ),
        "raw_purchased_games": make_landing_rows(
            300, lambda: (make_player_id(), make_library())
        ),
        "raw_files": [
            (file_id, name, content, rng.choice(CONSOLES), rng.choice(DELIVERY_DATES))
            for file_id, (name, content) in enumerate(
                (name, content)
                for name in ("achievements.csv", "games.csv")
                for content in CSV_CONTENTS
            )
        ],
    }
