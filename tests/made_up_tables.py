"""Small test tables. All data is synthetic, and the malformed values are intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np

USERS = [1, -7, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63), *range(100, 123)]
ITEMS = [-3, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63), *range(10, 54)]
HOT_USER = 1
COMPLETIST = 100
NEARLY_COMPLETIST = 101

MALFORMED_NUMBERS = [
    *[
        None,
        "",
        " ",
        "abc",
        "12x",
        "1,204",
        "１２",
        "0x10",
        "8d",
        "8f",
        "1_0",
        "--1",
        "+",
        ".",
        "e5",
        "1e",
        "1 2",
    ],
    *[
        "NaN",
        "inf",
        "-inf",
        "Infinity",
        "1e999",
        "99999999999999999999",
        "9223372036854775808",
    ],
    *[
        "12.0",
        "12.5",
        "12.49",
        "-12.5",
        "1e2",
        "1.25E1",
        "+12",
        " 12 ",
        "\t12",
        "012",
        "12.",
        ".5",
        "-0.4",
        "0",
        "-1",
    ],
    *[
        "9007199254740993",
        "9007199254740992.5",
        "9223372036854775807",
        "9223372036854775807.4",
    ],
    *["9223372036854775807.5", "-9223372036854775808", "-9223372036854775808.5"],
]
EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        "null",
        "10",
        "2",
        "02",
        " 2 ",
        "Ab",
        "ab",
        "café",
        "café",
        "ｚ",
        "\U0001f338",
    ],
    *[
        'say "hi", ok',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "#hash",
        "two\nlines",
        "a,b",
        "tab\t",
        "x" * 5000,
    ],
]


def _ratings(rng: random.Random) -> list[tuple]:
    """Generate skewed ratings.

    One user accounts for over a third of the rows, many of them duplicates. Two users have rated nearly every item.
    """
    rows = [
        (
            user_id,
            item_id,
            rng.choice([3.0, 6.5, 7.0, 8.0, 8.0, 9.0, 9.5, 10.0, 10.0, 11.0]),
        )
        for user_id in USERS[:-2]
        if user_id != NEARLY_COMPLETIST
        for item_id in rng.sample(ITEMS[:-4], rng.choice([1, 4, 18, 25, 30, 33]))
    ]
    rows += [(COMPLETIST, item_id, 5.0) for item_id in ITEMS[:-4]]
    rows += [(NEARLY_COMPLETIST, item_id, 9.0) for item_id in ITEMS[3:-4]]
    rows += [
        (HOT_USER, rng.choice(ITEMS[:30]), float(rng.randint(1, 10)))
        for _ in range(200)
    ]
    rows += [(HOT_USER, 10, 9.0)] * 250 + [(777, 11, 8.0)] * 16
    return rows + rng.sample(rows, 40)


def _generate_holdout(rng: random.Random) -> list[tuple]:
    user_ids = [HOT_USER, COMPLETIST, NEARLY_COMPLETIST, 999, *rng.sample(USERS, 22)]
    rows = [
        (user_id, item_id, 9.0)
        for user_id in user_ids
        for item_id in rng.sample([*ITEMS, 888], rng.choice([1, 5, 5, 14]))
    ]
    return rows + rows[::9]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate `(id, bias, factors)` rows, including a zero vector and three identical vectors to force ties."""
    values = [
        (rng.randint(-8, 8) / 8, [rng.randint(-16, 16) / 16 for _ in range(4)])
        for _ in ids
    ]
    values[1], values[5], values[9] = (0.0, [0.0] * 4), values[2], values[2]
    return [(key, *value) for key, value in zip(ids, values)]


def _metadata(rng: random.Random) -> list[tuple]:
    genres = [
        "Action",
        "action",
        " Drama ",
        "Sci-Fi: Hard",
        "",
        "TV",
        "café",
        "café",
        "\tMusic",
    ]
    studios = [None, "", " North, Inc ", "Unknown", "TV", "East"]
    types = [None, "TV", " TV", "Movie"]
    rows = [
        (
            item_id,
            ",".join(rng.choices(genres, k=rng.randint(0, 4))),
            rng.choice(studios),
            rng.choice(types),
        )
        for item_id in [*ITEMS[:20], *ITEMS[26:], 555, *ITEMS[:5]]
    ]
    return [*rows, rows[0], (ITEMS[20], None, None, None), (ITEMS[21], " , ", " ", "")]


def _lists(rng: random.Random) -> list[tuple]:
    rows = [
        (user_id, model, rank, rng.choice([*ITEMS[:25], 888]))
        for model in ("alpha", "Beta", "ｚ", "\U0001f338")
        for user_id in rng.sample([*USERS, 999, 4242], 24)
        for rank in rng.choice(
            [range(1, 21), range(1, 21), range(1, 4), range(2, 60, 3), range(15, 18)]
        )
    ]
    return [*rows, (HOT_USER, "it's only deep", 30, 10)]


def generate_events(rng: random.Random, count: int = 900) -> list[tuple]:
    """Generate out-of-order rating upserts and deletes, with tied timestamps, nulls and duplicate deliveries."""
    rows = []
    for event_id in rng.sample(range(-50, 10 * count), count):
        rated_at = datetime(2024, 2, 28) + timedelta(
            hours=rng.choice([0, 5, 23.9999, 24, 40, 60, 200])
        )
        user_id = rng.choice([HOT_USER] * 8 + [*USERS[:14], 999])
        item_id = rng.choice([10] * 5 + [*ITEMS, 888])
        row = [
            event_id,
            user_id,
            item_id,
            rng.choice([-1.0, 0.0, 3.3, 7.9, 8.0, 9.0, 10.0]),
            rated_at,
            datetime(2024, 4, 1),
        ]
        if rng.random() < 0.05:
            row[rng.randint(1, 4)] = None
        rows.append(tuple(row))
    rows += rng.sample(rows, count // 10) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate every standard table, with boundary-value IDs, ties, duplicates, hot keys and unmatched join keys."""
    rng = random.Random(5)
    raw_ratings = [tuple(map(str, row)) for row in _ratings(rng)]
    raw_ratings += [(user_key, "12", "8") for user_key in EDGE_CASE_STRINGS] + [
        ("only dropped", "12", "0"),
        (None, None, None),
    ]
    raw_ratings += [
        row
        for text in MALFORMED_NUMBERS
        for row in (("5", text, "7"), ("6", "13", text))
    ]
    raw_titles = [
        (str(item_id), f"Title {item_id}", "Action") for item_id in ITEMS[2:]
    ] + [("10", "A second title", "")]
    raw_titles += [(text, "Dirty id", None) for text in MALFORMED_NUMBERS]
    raw_titles += [
        (str(20 + index), text, text) for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return {
        "raw_ratings": raw_ratings,
        "raw_titles": raw_titles,
        "title_metadata": _metadata(rng),
        "ratings": _ratings(rng),
        "train_ratings": _ratings(rng),
        "val_ratings": _generate_holdout(rng),
        "test_ratings": _generate_holdout(rng),
        "user_factors": _vectors(rng, [*USERS[:20], USERS[-1], 31337]),
        "item_factors": [
            (*row, 7.5 if row[0] == 20 else 7.0)
            for row in _vectors(rng, [*ITEMS[:40], 666])
        ],
        "rec_lists": _lists(rng),
        "rating_events": generate_events(rng),
    }


def generate_low_rank_ratings(seed: int = 7) -> tuple[list[tuple], list[tuple]]:
    """Generate training and holdout ratings for 300 users and 100 items from a rank-3 model with biases and noise."""
    rng = np.random.default_rng(seed)
    ratings = 6 + rng.normal(0, 0.5, (300, 1)) + rng.normal(0, 0.5, 100)
    ratings = (
        ratings
        + rng.normal(0, 0.7, (300, 3)) @ rng.normal(0, 0.7, (3, 100))
        + rng.normal(0, 0.1, (300, 100))
    )
    split_values = rng.random(ratings.shape)

    def select_rows(mask: np.ndarray) -> list[tuple]:
        return [
            (2**60 + int(user), int(item), float(ratings[user, item]))
            for user, item in np.argwhere(mask)
        ]

    return select_rows(split_values < 0.27), select_rows(split_values > 0.97)
