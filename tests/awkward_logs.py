"""Small synthetic logs covering the edge cases that the schemas allow.

The data is skewed: one user, one page and one log partition each account for a third of the views,
and one record is duplicated dozens of times. Timestamps have microsecond precision, include ties,
fall on window boundaries, and span a daylight saving transition.
"""

import random
from datetime import datetime, timedelta

from tests import plain_avro
from tests.helpers import write_dataset_file
from viewtide import schemas

START_TIME = datetime(2024, 10, 27, 0, 20)
USERS = [
    None,
    "",
    "a|b",
    "|",
    "a",
    "A",
    " a",
    "café",
    "café",
    *[f"user{n}" for n in range(14)],
]
PAGES = [
    None,
    "",
    "null",
    "c",
    "bc",
    "～",
    "\U0001f600",
    "long" * 700,
    *[f"page{n}" for n in range(16)],
]
GENDERS = [
    None,
    "",
    "null",
    "a",
    "ab",
    "female",
    "FEMALE",
    "FEMALE",
    "MALE",
    "MALE",
    "OTHER",
]
VIEW_TIMES = [
    None,
    0,
    -40,
    -5_000,
    10,
    10,
    20,
    30,
    900,
    15_000,
    60_000,
    3_000_000_000,
    2**53 + 1,
]
TEXT_LINES = [
    None,
    "",
    " ?! ",
    "Café au lait",
    " Hello, hello World_1!",
    "İSTANBUL 5K",
    "a b c d e f g h i j k l a",
]


def write_edge_case_logs(data_dir):
    rng = random.Random(7)
    views = _generate_views(rng)
    changes = _generate_profile_changes(rng)
    datasets = {
        schemas.PAGEVIEWS.name: views,
        schemas.USER_CHANGES.name: changes,
        schemas.WIRE_MESSAGES.name: _generate_messages(rng),
        schemas.USER_SNAPSHOT.name: [
            {
                "userid": rng.choice([*USERS, "exported"]),
                "gender": rng.choice(GENDERS),
                "updated_at": rng.choice([None, START_TIME, _random_timestamp(rng)]),
            }
            for _ in range(50)
        ],
        schemas.TEXT_LINES.name: _with_duplicates(
            rng,
            [
                {
                    "log_partition": n % 2,
                    "log_offset": n,
                    "ts": _random_timestamp(rng),
                    "line_text": rng.choice(TEXT_LINES),
                }
                for n in range(60)
            ]
            + [
                {
                    "log_partition": 0,
                    "log_offset": 60,
                    "ts": START_TIME + timedelta(hours=3),
                    "line_text": None,
                }
            ],
        ),
        schemas.EVENTS.name: _generate_events(rng),
        schemas.DOCUMENTS.name: [{"text": text} for text in TEXT_LINES * 2],
        schemas.CUSTOMERS.name: [
            {"c_custkey": n, "c_mktsegment": rng.choice(GENDERS)} for n in range(5)
        ],
        schemas.WRITER_SCHEMAS.name: plain_avro.SCHEMAS,
    }
    for dataset in schemas.DATASETS:
        write_dataset_file(data_dir, dataset, datasets[dataset.name][::2])
        write_dataset_file(data_dir, dataset, datasets[dataset.name][1::2])
    return str(data_dir)


def _random_timestamp(rng):
    burst_start = rng.choice([0, 0, 0, 60, 1_860, 2_390, 3_700, 6_000])
    return START_TIME + timedelta(
        seconds=burst_start
        + rng.choice([rng.randrange(0, 70, 10), round(rng.uniform(0, 70), 6)])
    )


def _skewed_choice(rng, values, hot_key):
    return hot_key if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng, rows):
    rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 3]] * (len(rows) // 10)
    )
    rng.shuffle(rows)
    return rows


def _generate_views(rng):
    arrival_times = sorted(_random_timestamp(rng) for _ in range(700))
    rows = []
    for i, arrival_time in enumerate(arrival_times):
        delay = rng.choice([0] * 12 + [8, 25, 70, 2_000, -4])
        rows.append(
            {
                "log_partition": _skewed_choice(rng, range(1, 5), 0),
                "log_offset": 2**32 - 1_000 + 3 * i,
                "ts": arrival_time - timedelta(seconds=delay),
                "arrived_at": arrival_time,
                "msg_key": rng.choice([None, "collector"]),
                "userid": _skewed_choice(rng, USERS, "hot"),
                "pageid": _skewed_choice(rng, PAGES, "home"),
                "viewtime": rng.choice(VIEW_TIMES),
            }
        )
    resent_rows = [
        row | {"log_offset": row["log_offset"] + 1} for row in rng.sample(rows, 20)
    ]
    end_time = arrival_times[-1] + timedelta(seconds=55)
    final_anonymous_view = {
        "log_partition": 9,
        "log_offset": 0,
        "ts": end_time,
        "arrived_at": end_time,
    }
    return _with_duplicates(rng, [*rows, *resent_rows, final_anonymous_view])


def _generate_profile_changes(rng):
    rows = []
    for i in range(120):
        profile = {
            "gender": rng.choice(GENDERS),
            "regionid": rng.choice([None, "north", "south"]),
            "registertime": rng.choice([None, i]),
            "interests": rng.choice(
                [None, [], [None], ["news"], ["sport", None, "news", "sport", ""]]
            ),
        }
        userid = _skewed_choice(rng, USERS[1:-3], "hot")
        profile = rng.choice([None, {}, *[profile] * 6])
        rows.append(
            {
                "userid": userid,
                "log_offset": 2**33 + i,
                "ts": _random_timestamp(rng),
                "profile": profile,
            }
        )
    rows.append(
        {
            "userid": "long gone",
            "log_offset": 1,
            "ts": START_TIME - timedelta(days=2),
            "profile": None,
        }
    )
    return _with_duplicates(rng, rows)


def _generate_messages(rng):
    rows = []
    for i in range(300):
        userid = rng.choice(USERS[1:])
        view = {
            "userid": userid,
            "pageid": rng.choice(PAGES),
            "viewtime": rng.choice(VIEW_TIMES),
        }
        if i % 4 == 0:
            topic = "users"
            value = plain_avro.encode(
                plain_avro.USER_V1, gender=rng.choice(GENDERS), registertime=1
            )
        elif None in view.values() or i % 2:
            topic = "pageviews"
            value = plain_avro.encode(plain_avro.VIEW_V2, build=-i, device="tv", **view)
        else:
            topic = "pageviews"
            value = plain_avro.encode(plain_avro.VIEW_V1, **view)
        # Simulate corrupt payloads.
        truncated = value[: rng.randrange(len(value))]
        corrupted = value[:5] + rng.randbytes(12)
        rows.append(
            {
                "topic": rng.choice([topic] * 20 + ["users", "Pageviews"]),
                "log_partition": i % 3,
                "log_offset": i,
                "ts": _random_timestamp(rng),
                "msg_key": rng.choice([userid.encode()] * 10 + [None, b"\xff"]),
                "msg_value": rng.choice(
                    [value] * 15
                    + [value + b"tail", None, truncated, corrupted, b"text", bytes(9)]
                ),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_events(rng):
    props = [
        None,
        "",
        "{",
        "[1]",
        '{"k": "3"}',
        '{"k": 1.5}',
        '{"k": null}',
        '{"x": {"k": 4}}',
        "{'k': 5}",
    ]
    props += ['{"x": 1, "k": -2}', *[f'{{"k": {n}}}' for n in range(12)]]
    values = [
        None,
        float("nan"),
        float("inf"),
        1e30,
        -1e30,
        0.125,
        -0.125,
        1.005,
        2.675,
        12.34,
    ]
    return [
        {
            "ts": rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    _random_timestamp(rng) + timedelta(days=1),
                ]
            ),
            "user_id": rng.choice([None, *range(7)]),
            "value": rng.choice(values),
            "props": rng.choice(props),
        }
        for _ in range(200)
    ]
