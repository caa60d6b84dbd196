"""A small test dataset of valid edge-case rows.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import random
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.sources.schemas import SESSIONS, TABLES, TEST_USERS, TRAIN_USERS
from landfall.sources.tables import table_path

# These differ by case, whitespace or Unicode normalisation, or have special meaning in SQL, CSV or
# a regex. The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "a",
        "A",
        "a ",
        "caf\u00e9",
        "cafe\u0301",
        "it's",
        'say "hi", ok',
        "back\\slash",
    ),
    *("${env:HOME}", "NaN", "null", "#1", "x" * 3000, "\uff5e", "\U0001f600"),
]
SHARED_USER_ID = "shared"
IDENTICAL_USER_IDS = ("twin_1", "twin_2")


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as Parquet tables in `data_dir`. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def _generate_events(
    rng: random.Random, user_ids: list[str], count: int, actions: list[str]
) -> list[tuple]:
    events = []
    for _ in range(count):
        action = rng.choice(actions)
        is_unlabelled = action in ("ping", "lookup") or rng.random() < 0.3
        event = (
            (
                "robot"
                if rng.random() < 1 / 3
                else rng.choice([None, "stranger", *user_ids])
            ),
            action,
            (
                None
                if is_unlabelled
                else rng.choice([None, "view", "View", "message_post", ""])
            ),
            None if is_unlabelled else rng.choice([None, *EDGE_CASE_TEXTS]),
            rng.choice(
                [
                    None,
                    None,
                    "iPhone",
                    "iPad Tablet",
                    "Mac Desktop",
                    "iphone",
                    "unknown",
                ]
            ),
            (
                None
                if action == "ping"
                else rng.choice([None, nan, 0.0, rng.randint(-8, 2**22) / 4])
            ),
        )
        events += [event] * rng.choice([1, 1, 1, 3])
    return events


def _generate_deliveries(rng: random.Random, user_ids: list[str]) -> list[tuple]:
    deliveries = [(1, "web"), (2, "web"), (3, "it's"), (3, "Web"), (4, "web")]
    actions = ["show", "ping", None, "brand_new"]
    rows = [
        (*delivery, *event)
        for delivery in deliveries
        for event in _generate_events(rng, user_ids, 60, actions)
    ]
    return [(row_id, *row) for row_id, row in enumerate(reversed(rows))]


def _generate_user(rng: random.Random, user_id: str) -> tuple:
    dates_near_holidays = [
        date(2021, 12, 29),
        date(2020, 6, 17),
        date(2021, 6, 16),
        date(1985, 1, 19),
    ]
    created_date = rng.choice(dates_near_holidays) + timedelta(rng.randrange(6))
    return (
        user_id,
        rng.choice([None, created_date, created_date, created_date]),
        rng.choice([None, created_date + timedelta(rng.randrange(-3, 20))]),
        rng.choice([None, *EDGE_CASE_TEXTS]),
        rng.choice(
            [None, nan, -1.0, 17.5, 18.0, 33.0, 33.5, 42.0, 43.0, 80.0, 100.0, 2014.0]
        ),
        rng.choice([None, "email", "Email"]),
        rng.choice([None, 0, 0, -3, 2, 10]),
        rng.choice([None, "en", "en", "EN", "fr"]),
        rng.choice(
            [
                None,
                "direct",
                "direct",
                "other",
                "Other",
                f"provider {rng.randrange(40)}",
            ]
        ),
        rng.choice([None, "untracked", "linked"]),
        rng.choice(
            [None, "IE Mobile", "Mobile", "Other", f"agent {rng.randrange(50)}"]
        ),
    )


def _build_export_lines(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    lines = [
        (name, line_no, text)
        for name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def _build_session_lines() -> list[tuple]:
    header = ",".join(SESSIONS.names)
    seconds = [
        "",
        "NaN",
        '"7"',
        "-0.5",
        "1.",
        ".5",
        "1e3",
        " 7",
        "+7",
        "nan",
        "41 sec",
        "\u0663",
    ]
    edge_case_lines = [
        *(
            header,
            "",
            header,
            "u,a,t,d,phone",
            "u,a,t,d,phone,1,",
            ",,,,,",
            '"","","","","",""',
        ),
        *('u,"a,b"," c ","say ""hi""",d,1', 'u,"a,t,d,phone,1', 'u,a"b,t,d,phone,1'),
        *(
            'u,"a"b,t,d,phone,1',
            'u, "a",t,d,phone,1',
            '"""",",",""",""",d,e,1',
            "u,a,t,d,p,1\r",
        ),
        "u,a,t," + '"' + 'long ""text"", ' * 5000 + '"' + ",phone,1",
        *(f"u,NaN,t,d,phone,{text}" for text in seconds),
    ]
    return _build_export_lines(
        {
            "sessions_1.csv": edge_case_lines,
            "sessions_2.csv": [
                header,
                "1,2,,-4,5.5,6",
                f"1,,,-4,5,{'9' * 19}",
                "1,,,-4,5,6",
            ],
            "only_header.csv": [header],
            "empty_header.csv": ["", "u,a,t,d,phone,1"],
            "broken_header.csv": ['"user_id,action', "u,a,t,d,phone,1"],
        }
    )


def _build_user_lines() -> list[tuple]:
    def build_line(
        user="user_1", day="2020-02-29", age="30", flow="0", label=",XA"
    ) -> str:
        return f"{user},{day},,MALE,{age},email,{flow},en,direct,,Browser{label}"

    days = [
        "2021-02-29",
        "2021-2-3",
        "03/02/2021",
        "2021-02-03 ",
        "0000-01-01",
        "",
        '"2021-02-03"',
    ]
    train_lines = [
        ",".join(TRAIN_USERS.names),
        *(build_line(user=f"day_{n}", day=day) for n, day in enumerate(days)),
        *(build_line(age=age) for age in ["NaN", "-2.5", "41", "25-34"]),
        *(
            build_line(user="new", flow=flow)
            for flow in ["", "007", "9" * 9, "9" * 10, "-1", "web"]
        ),
        *(build_line(user=""), build_line(label=","), build_line(label=""), ""),
    ]
    test_lines = [
        ",".join(TEST_USERS.names),
        build_line(),
        build_line(label=""),
        build_line(SHARED_USER_ID, label=""),
    ]
    return _build_export_lines(
        {
            "train_users_1.csv": train_lines,
            "test_users_1.csv": test_lines,
            "Train.csv": test_lines,
        }
    )


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the dataset and return its path. There are 400 users, so two are exactly 0.5%."""
    rng = random.Random(7)
    train_ids = ["robot", SHARED_USER_ID, "untimed", *(f"user_{n}" for n in range(297))]
    test_ids = [SHARED_USER_ID, "id", *EDGE_CASE_TEXTS]
    test_ids += [f"new_{n}" for n in range(98 - len(test_ids))]
    labels = ["NDF"] * 8 + [
        "XA",
        "XA",
        "xa",
        "other",
        'Q,"M"',
        " ZZ ",
        "\uff5e",
        "\U0001f600",
    ]
    actions = [
        None,
        "search",
        "search",
        "Search",
        "show",
        "ping",
        "lookup",
        "similar_listings_v2",
    ]

    active_ids = [SHARED_USER_ID, *train_ids[3:120], *test_ids[:70]]
    sessions = _generate_events(
        rng, active_ids, 2500, [*actions, "track_page_view", *EDGE_CASE_TEXTS[:4]]
    )
    sessions += [("untimed", "ping", None, None, None, None)]
    shared_profile = _generate_user(rng, "")[1:]
    shared_events = [event[1:] for event in sessions[:20]]
    sessions += [
        (user_id, *event) for user_id in IDENTICAL_USER_IDS for event in shared_events
    ]
    rng.shuffle(sessions)

    return write_tables(
        data_dir,
        sessions=sessions,
        late_sessions=_generate_events(
            rng, train_ids[110:130], 300, ["show", "ping", None, "brand_new"]
        ),
        train_users=[
            (*_generate_user(rng, user_id), rng.choice(labels)) for user_id in train_ids
        ],
        test_users=[
            *(_generate_user(rng, user_id) for user_id in test_ids),
            *((user_id, *shared_profile) for user_id in IDENTICAL_USER_IDS),
        ],
        session_lines=_build_session_lines(),
        user_lines=_build_user_lines(),
        start_weights=[
            (layer, from_unit, to_unit, rng.uniform(-1, 1))
            for layer in range(1, 5)
            for from_unit in range(-1, 70)
            for to_unit in range(70)
            if rng.random() < 0.7
        ],
        session_deliveries=_generate_deliveries(rng, train_ids[110:130]),
    )
