"""Small edge-case tables for tests. All rows, including the malformed text, are synthetic."""

import random

from tests.support import MONDAY_TS, epoch_to_datetime, make_event

DAY = 86_400
USERS = ["ann", "Ann", "ann ", " ", "bo", "a#b", "a", "x" * 3000, "né", "né"]
CATEGORIES = ["tea", "Tea", "c", "b#c", "#1", "茶, 🍵"]
PRODUCTS = [
    None,
    "",
    "pot",
    "cup",
    "Cup",
    "lid",
    'say "hi"',
    "tab\tin",
    "back\\slash",
    "two\nlines",
    "～",
    "🍵",
]
EVENT_TYPES = [
    None,
    "",
    "page_open",
    "page_open",
    "page_open",
    "stock_query",
    "cart_add",
    "Cart_Add",
    "(none)",
]
EVENT_GAPS = [0, 0, 1, 7, 30, 59, 60, 61, 120, 299, 300, 300, 301, 600, 1800, 3601, DAY]
DELAYS = [0, 0.5, 10, 60, 60, 60, 200, 1500, 3600, 3600.5, 3601, -1, -0.5, DAY, 3 * DAY]
INVALID_TIMES = [
    None,
    "",
    " ",
    "soon",
    "2025-03-10",
    "2025-03-10T10:00:00",
    "2025-03-10 10:00:00Z",
    "2025-03-10 10:00:00.5",
    "2025-03-10 10:00:00 ",
    "2025-03-10 10:00:00\n",
    " 2025-03-10 10:00:00",
    "2025-3-10 10:00:00",
    "2025-13-10 10:00:00",
    "2025-02-29 10:00:00",
    "2025-03-10 24:00:00",
    "2025-03-10 23:59:60",
    "0000-01-01 00:00:00",
    "２０２５-03-10 10:00:00",
]
EDGE_CASE_TIMES = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:58:00",
    "1970-01-01 00:01:00",
    "2024-02-29 23:59:59",
    "2025-03-09 02:30:00",
    "2025-03-30 01:58:00",
    "2025-03-30 02:30:00",
    "2025-03-30 03:01:00",
    "2025-10-26 02:58:00",
    "2025-10-26 03:01:00",
    "9999-12-31 23:59:59",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    events = _events(rng)
    return {
        "shop_events": events,
        "event_lines": _make_event_lines(rng, events),
        "stored_sessions": _make_session_records(rng),
        "session_borders": _make_session_borders(rng),
        "gap_settings": [
            ("tea", 60),
            ("tea", 600),
            ("c", 0),
            ("b#c", -5),
            ("Tea", None),
            (None, 9),
            ("#1", 2**31 - 1),
        ],
        "events": [
            (1, epoch_to_datetime(epoch_seconds), user)
            for user in (1, -2, None)
            for epoch_seconds in (
                -21_600.5,
                -0.25,
                21_599.9,
                21_599.9,
                43_200.1,
                64_800.9,
                90_000,
            )
        ]
        + [(2, None, 1)],
    }


def _events(rng: random.Random) -> list[tuple]:
    def generate_user_events(user, event_ts, count, gaps, products, categories):
        category = rng.choice(categories)
        for _ in range(count):
            event_ts += rng.choice(gaps)
            category = rng.choice(categories) if rng.random() < 0.15 else category
            yield make_event(
                event_ts,
                user,
                category,
                rng.choice(products),
                rng.choice(EVENT_TYPES),
                event_ts + rng.choice(DELAYS),
            )

    rows = []
    for user in USERS:
        rows += generate_user_events(
            user,
            MONDAY_TS - 900 + rng.choice([0, 6, 18]) * DAY,
            120,
            EVENT_GAPS,
            PRODUCTS,
            CATEGORIES,
        )
    # Simulate a shared account whose sessions last for hours, cross midnight and cover the whole catalogue.
    catalogue = PRODUCTS + [f"item {i}" for i in range(40)]
    for day in (1, 9, 21):
        rows += generate_user_events(
            "guest",
            MONDAY_TS + day * DAY - 4000,
            400,
            [0, 1, 5, 20, 45, 300],
            catalogue,
            ["tea"],
        )
    rows += [make_event(MONDAY_TS + DAY, "guest", kind="cart_add")] * 2100
    rows += rng.sample(rows[:1200], 60)
    rows += [
        (
            "tea",
            "pot",
            "bo",
            event_time,
            "page_open",
            epoch_to_datetime(MONDAY_TS + DAY),
        )
        for event_time in INVALID_TIMES + EDGE_CASE_TIMES
    ]
    rows += [
        make_event(MONDAY_TS, user, category)
        for user in (None, "", "ann")
        for category in (None, "")
    ]
    rows += [
        make_event(MONDAY_TS, "bo", "productless", None),
        (None, None, None, None, None, epoch_to_datetime(MONDAY_TS)),
    ]
    rng.shuffle(rows)
    return rows


def _make_event_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    def format_field(value, separator):
        needs_quotes = separator in value or rng.random() < 0.2
        return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value

    lines = []
    for file_name in ("day 1/a.tsv", "day 1/b.csv", "c+d%20.csv", "plain", "upper.CSV"):
        separator = "," if file_name.endswith(".csv") else "\t"
        for *fields, _ in rng.sample(events, 150):
            values = [(value or "").replace("\n", " ") for value in fields] + [
                "extra",
                "",
            ]
            line_values = values[: rng.choice([1, 3, 4, 5, 5, 5, 5, 6, 7])]
            lines.append(
                (
                    file_name,
                    separator.join(
                        format_field(value, separator) for value in line_values
                    ),
                )
            )
        header = separator.join(
            ["category", "product", "user_id", "event_time", "event_type"]
        )
        lines += [
            (file_name, line)
            for line in (
                "",
                "  ",
                "\t\t\t\t",
                ",,,,",
                "\x01",
                " ",
                "# notice",
                '""',
                header,
            )
        ]
    lines.append(("only blanks.tsv", " "))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _random_interval(rng: random.Random, spread: int, durations: list) -> tuple:
    start = MONDAY_TS + rng.randrange(-spread, spread) * 100
    duration = rng.choice(durations)
    return None if rng.random() < 0.05 else start, (
        None if duration is None else start + duration
    )


def _make_session_records(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([None, "", *(f"r{i}" for i in range(60))]),
            rng.choice([None, "", "ann", "ann", "a#b", "a"]),
            rng.choice([None, "", "tea", "tea", "c", "b#c"]),
            rng.choice(PRODUCTS),
            *_random_interval(
                rng, 100, [None, -100, 0, 59, 60, 99, 100, 299, 300, 5000]
            ),
        )
        for _ in range(400)
    ]
    return rows + rows[:20] + [("open", "bo", "never closed", "pot", MONDAY_TS, None)]


def _make_session_borders(rng: random.Random) -> list[tuple]:
    durations = [None, -1, 0, 299, 2399, 2400, 20_000, 153_599, 153_600, 30 * DAY]
    rows = [
        (
            rng.choice([None, "", "b1", "b2"]),
            rng.choice([None, "", "guest", *USERS[:6]]),
            rng.choice([None, "tea", "tea", "c", "b#c"]),
            *_random_interval(rng, 2000, durations),
        )
        for _ in range(300)
    ]
    extreme_rows = [
        ("all", "bo", "tea", -(2**63), 2**63 - 1),
        ("moment", "guest", "tea", MONDAY_TS + DAY, MONDAY_TS + DAY),
    ]
    return rows + rows[:20] + extreme_rows
