"""Synthetic test data: a small handwritten dataset and a generated dirty dataset."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import make_line
from tillworth.operators.features import FEATURES

# The cutoff is 2024-03-31 12:00. Household 1 has lines exactly on the cutoff and on both lookback
# boundaries, 2 has exactly five baskets, 3 has a single purchase, 4 has a zero-value repeat
# purchase, and 5 first purchases after the cutoff.
SMALL_SHOP = [
    make_line(1, 101, "2024-01-01 23:00:00", "MILK", "10.00"),
    make_line(1, 101, "2024-01-01 23:05:00", "BREAD", "5.00"),
    make_line(1, 102, "2024-03-03 12:00:00", "MILK", "20.00"),
    make_line(1, 103, "2024-03-17 12:00:00", "MILK", "4.00"),
    make_line(1, 103, "2024-03-17 12:00:00", "EGGS", "4.00"),
    make_line(1, 104, "2024-03-30 18:00:00", "BREAD", "8.00"),
    make_line(1, 105, "2024-03-31 12:00:00", "MILK", "30.00"),
    make_line(1, 106, "2024-06-29 12:00:00", "WINE", "90.00"),
    make_line(2, 201, "2024-01-10 09:00:00", "MILK", "6.00"),
    make_line(2, 202, "2024-01-10 17:00:00", "BREAD", "3.00"),
    make_line(2, 203, "2024-03-20 10:00:00", "EGGS", "7.00"),
    make_line(2, 204, "2024-03-20 10:00:00", "MILK", "9.00"),
    make_line(2, 205, "2024-03-29 20:00:00", None, "2.00"),
    make_line(3, 301, "2024-03-01 08:00:00", "WINE", "40.00"),
    make_line(4, 401, "2024-03-05 23:00:00", "BREAD", "12.00"),
    make_line(4, 402, "2024-03-07 01:00:00", "BREAD", "0.00"),
    make_line(5, 501, "2024-04-15 10:00:00", "MILK", "25.00"),
]

DATA_END = datetime(2024, 12, 30, 21, 45, 0, 250_000)
_CUTOFF = DATA_END - timedelta(days=90)
_TICK = timedelta(microseconds=1)
_EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 3, 1) - _TICK,
    datetime(2024, 3, 1),
    datetime(2023, 12, 31, 23, 59, 59),
    *[_CUTOFF - timedelta(days=lookback) for lookback in (0, 14, 28, 90)],
    *[_CUTOFF - timedelta(days=lookback) - _TICK for lookback in (0, 14, 28, 90)],
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_CATEGORIES = [
    *(
        "MILK",
        "milk",
        "MILK ",
        "",
        " ",
        'PIES 9"',
        "NUTS, SALTED",
        "TWO\nLINES",
        "BACK\\SLASH",
    ),
    *("CAF\u00c9", "CAFE\u0301", "X" * 4000, "\uff21", "\U00020000"),
]
_PRICES = ["0.00", "0.10", "0.20", "-0.30", "1.99", "-1.99", "2.50", "4.00", "35.75"]
_LARGEST_PRICE = "9999999999999999.99"

# Raw export records, most deliberately malformed, paired with their expected parse status.
EXPORT_RECORDS = [
    ("household_key,basket_id,timestamp,commodity_desc,sales_value", "skipped"),
    (None, "skipped"),
    ("", "skipped"),
    ("1,2,2024-02-29 23:59:59,MILK,1.5", "accepted"),
    ("1,2,2024-02-29 23:59:59,MILK,1.5", "accepted"),
    ('"007","2","2024-03-10T02:30:00"," NUTS, ""SALTED"" ","-0.05"', "accepted"),
    ("999999999999999999,2,2024-01-01,,NaN", "accepted"),
    (",,,,", "accepted"),
    ('"","","","",""', "accepted"),
    ('1,2,2024-01-01,"""",9999999999999999.99', "accepted"),
    ('1,2,2024-01-01,"' + 'a,""' * 5000 + '",3', "accepted"),
    ("1,2,1582-10-10,BACK\\SLASH,3", "accepted"),
    ("   ", "bad_layout"),
    ("1,2,2024-01-01,MILK", "bad_layout"),
    ("1,2,2024-01-01,MILK,1.00,", "bad_layout"),
    ('1,2,2024-01-01,"MILK,1.00', "bad_layout"),
    ('1,2,2024-01-01,PIES 9",1.00', "bad_layout"),
    ('1,2,2024-01-01,"MILK" ,1.00', "bad_layout"),
    ("HH1,2,never,MILK,free", "bad_key"),
    ("1,1234567890123456789,2024-01-01,MILK,1.00", "bad_key"),
    (" 1,2,2024-01-01,MILK,1.00", "bad_key"),
    ("-1,2,2024-01-01,MILK,1.00", "bad_key"),
    ("\u0661,2,2024-01-01,MILK,1.00", "bad_key"),
    ("HOUSEHOLD_KEY,basket_id,timestamp,commodity_desc,sales_value", "bad_key"),
    ("1,2,2023-02-29,MILK,free", "bad_time"),
    ("1,2,2024-01-01 24:00:00,MILK,1.00", "bad_time"),
    ("1,2,2024-01-01 23:59:60,MILK,1.00", "bad_time"),
    ("1,2,2024-1-1,MILK,1.00", "bad_time"),
    ("1,2,2024-01-01 10:00,MILK,1.00", "bad_time"),
    ("1,2,2024-01-01T10:00:00Z,MILK,1.00", "bad_time"),
    ("1,2,0000-01-01,MILK,1.00", "bad_time"),
    ("1,2,2024-01-01,MILK,$1.00", "bad_value"),
    ("1,2,2024-01-01,MILK,1.005", "bad_value"),
    ("1,2,2024-01-01,MILK,.5", "bad_value"),
    ("1,2,2024-01-01,MILK,1.", "bad_value"),
    ("1,2,2024-01-01,MILK,nan", "bad_value"),
    ("1,2,2024-01-01,MILK,1.00\n", "bad_value"),
    ("1,2,2024-01-01,MILK,12345678901234567", "bad_value"),
]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate warehouse tables with nulls, duplicates, ties and boundary timestamps.

    The data is skewed: one household accounts for about a third of the basket lines.
    """
    rng = random.Random(seed)
    lines = _generate_dirty_lines(rng)
    exports = [
        (file_name, line_number, text)
        for file_name in ("north.csv", "North.csv", "north.csv")
        for line_number, (text, _) in enumerate(EXPORT_RECORDS, start=1)
    ]
    channels = ["leaflet", "LEAFLET", " leaflet ", "walk_in", "", "  ", None]
    costs = [None, Decimal("0.00"), Decimal("0.60"), Decimal("3.00"), Decimal("-1.00")]
    amounts = [None, float("nan"), float("inf"), 1e16, 0.125, -0.125, 19.99, 7.0]
    return {
        "basket_lines": lines,
        "restated_lines": _generate_restatements(rng, lines),
        "export_rows": exports,
        "households": [
            (key, rng.choice(channels), rng.choice(costs)) for key in range(0, 70)
        ],
        "model_trees": [
            (tree_id, name, random_tree(rng, depth))
            for tree_id, (name, depth) in enumerate(
                zip(["spend", "purchase"] * 4, [0, 1, 4, 6] * 2)
            )
        ],
        "orders": [
            (
                key,
                _randomly_nullify(rng, rng.randrange(8)),
                _randomly_nullify(rng, _random_timestamp(rng)),
            )
            for key in range(60)
        ],
        "lineitem": [(rng.randrange(5, 70), rng.choice(amounts)) for _ in range(200)],
        "events": [
            (
                rng.randrange(20),
                _randomly_nullify(rng, _random_timestamp(rng)),
                _randomly_nullify(rng, rng.randrange(8)),
                rng.choice(
                    ["purchase", "purchase", "Purchase", "purchase ", "view", None]
                ),
                rng.choice(amounts),
            )
            for _ in range(200)
        ],
    }


def random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    """Generate an unbalanced decision tree whose split thresholds equal actual feature values."""
    nodes = []

    def build_subtree(levels: int) -> int:
        node_index = len(nodes)
        nodes.append(
            {"cover": rng.randint(1, 50), "leaf_value": rng.randint(-4096, 4096) / 4096}
        )
        if levels and (levels == max_depth or rng.random() < 0.8):
            feature = rng.choice(FEATURES[:-1])
            left = build_subtree(levels - 1)
            right = build_subtree(levels - 1)
            threshold = rng.choice([1.0, 2.0, 4.0, 12.0]) * (
                -8 if feature == "recency" else 1
            )
            nodes[node_index] = {
                "feature": feature,
                "threshold": threshold,
                "left_child": left,
                "right_child": right,
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def _generate_dirty_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(330):
        household = (
            7 if rng.random() < 1 / 3 else _randomly_nullify(rng, rng.randrange(-2, 50))
        )
        basket = _randomly_nullify(rng, rng.randrange(40))
        basket_start = _random_timestamp(rng)
        for _ in range(rng.randint(1, 4)):
            ts = basket_start + timedelta(hours=rng.choice([0, 0, 0, 1, 30]))
            loaded_at = (
                ts + timedelta(hours=rng.choice([1, 24])) + rng.randint(0, 1) * _TICK
            )
            non_null_fields = ts, rng.choice(_CATEGORIES), rng.choice(_PRICES)
            fields = [_randomly_nullify(rng, value) for value in non_null_fields]
            rows += [make_line(household, basket, *fields, loaded_at)] * rng.choice(
                [1, 1, 1, 2]
            )
    rows += [
        # The earliest and latest lines have a null household; empty months follow the earliest.
        make_line(None, 1, "2023-02-11 10:00"),
        make_line(None, 1, DATA_END),
        make_line(60, 1, None),
        make_line(61, None, "2023-05-31 23:59:59"),
        make_line(62, 1, "2023-06-01", value=None),
        make_line(62, 2, "2023-08-30", value=None),
        make_line(62, 3, datetime(2023, 11, 28) + _TICK, value=None),
        make_line(63, 1, "2024-01-05"),
        *[
            make_line(63, 2, "2024-01-06", value=price)
            for price in ("0.10", "0.20", "-0.30")
        ],
        # The sum of these values in cents overflows a signed 64-bit integer.
        *[
            make_line(64, day, datetime(2024, 5, day), value=_LARGEST_PRICE)
            for day in range(1, 13)
        ],
    ]
    rng.shuffle(rows)
    return rows


def _generate_restatements(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    basket_keys = [row[:2] for row in rng.sample(lines, 40)]
    basket_keys += [(61, 5), (900, 1), (None, 3), (4, None)]
    rows = []
    for household, basket in basket_keys:
        # Some versions are older than the lines they replace.
        for day in rng.sample(range(0, 400, 50), rng.randint(1, 3)):
            for _ in range(rng.randint(1, 3)):
                ts = _randomly_nullify(rng, _random_timestamp(rng))
                price = _randomly_nullify(rng, rng.choice(_PRICES))
                loaded_at = datetime(2024, 6, 1) + timedelta(days=day)
                rows += [
                    make_line(household, basket, ts, "MILK", price, loaded_at)
                ] * rng.randint(1, 2)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    return datetime(2023, 9, 1) + timedelta(hours=rng.randrange(480 * 24))


def _randomly_nullify(rng: random.Random, value):
    return None if rng.random() < 0.06 else value
