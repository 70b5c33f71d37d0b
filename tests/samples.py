"""Small input tables for tests. All IDs, names and malformed strings are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float32())
SCHEMAS = {
    "cleaned_ratings": {"user_id": TEXT, "asin": TEXT, "rating": TEXT},
    "user_mapping": {"user_id": TEXT, "user_index": LONG},
    "item_mapping": {"asin": TEXT, "item_index": LONG},
    "rating_feed": {
        "event_id": LONG,
        "user_id": TEXT,
        "asin": TEXT,
        "rating": TEXT,
        "rated_at": TIME,
        "received_at": TIME,
    },
    "ratings": {"user_id": LONG, "product_id": LONG, "rating": pa.int32()},
    "rating_lines": {"file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "products": {"product_id": LONG, "product_name": TEXT},
    "user_factors": {"user_id": LONG, "features": VECTOR},
    "product_factors": {"product_id": LONG, "features": VECTOR},
    "market_user_factors": {"user_index": LONG, "features": VECTOR},
    "market_item_factors": {"item_index": LONG, "features": VECTOR},
}

EDGE_CASE_TEXTS = [
    *("", " ", "a", "A", " a", "a ", "007", "7", "null", "\\N", "#a", "a\tb", "a\x00b"),
    *("a,b", 'a"b', '"', '""', '"a"', "a\\", '\\"', "a\nb", "a\r\nb", "a\r", "\n"),
    *("é", "é", "a ", "﻿a", '﻿a,"b"', "～", "\U0001f600"),
]
VALID_RATINGS = [
    "1",
    "2.0",
    "3.0",
    "4",
    "4.0",
    "5.0",
    "4.5",
    " 3 ",
    "05",
    "0",
    "-1",
    "10",
]
INVALID_RATINGS = [
    None,
    "",
    "  ",
    "N/A",
    "NaN",
    "Infinity",
    "1e1",
    "4,5",
    "５",
    "4.",
    ".5",
    "+4",
    "4\n",
    "\t4",
    "4d",
]
UPLOADED_LINES = [
    *(
        "1,2,3",
        "1,2,3",
        '"1","2","4.5"',
        "1,2,3\r",
        "1,2,3\r\r",
        "-1,-2,-3.5",
        "0000000000001,2,3",
    ),
    *(
        "",
        "  ",
        "\r",
        "\t",
        ",,",
        "1,,3",
        '"",2,3',
        "1,2",
        "1,2,3,4",
        "1,2,3,",
        "1;2;3",
        '"1,2,3',
        '",2,3',
    ),
    *(
        " 1,2,3",
        "1,2,NaN",
        '1,2,"3,5"',
        "1.0,2,3",
        "userId,productId,rating",
        "1,2,3\n",
    ),
    *(
        "2147483647,2147483648,3",
        "999999999999999999,2,3",
        "9223372036854775807,9223372036854775808,3",
    ),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[tuple]:
    """Read a table from a data directory as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_edge_case_folder(folder: Path) -> str:
    """Write a dataset with nulls, duplicates, ties, hot keys, disconnected components and edge-case strings."""
    rng = random.Random(7)
    tables = {**_generate_marketplace_tables(rng), **_generate_shop_tables(rng)}
    for side in ("user", "item"):
        tables[f"market_{side}_factors"] = _generate_indexed_vectors(
            rng, tables[f"{side}_mapping"]
        )
    return write_folder(folder, **tables)


def _generate_indexed_vectors(rng: random.Random, mapping: list[tuple]) -> list[tuple]:
    """Generate vectors for most mapped indexes and one unmapped index. Some are zero, negative or duplicated."""
    indexes = [2**40, *(index for _, index in mapping[3:])]
    vectors = [[rng.randint(-12, 20) / 16 for _ in range(10)] for _ in indexes]
    return list(
        zip(
            indexes,
            [
                [2.0] * 10,
                *vectors[5:],
                [0.0] * 10,
                [-1.0] * 10,
                [1.25] * 10,
                [1.25] * 10,
            ],
            strict=True,
        )
    )


def _generate_marketplace_tables(rng: random.Random) -> dict[str, list[tuple]]:
    users = EDGE_CASE_TEXTS + [f"user{number}" for number in range(25)]
    items = EDGE_CASE_TEXTS + [f"item{number}" for number in range(15)]

    def sample_rating() -> str | None:
        return rng.choice(VALID_RATINGS if rng.random() < 0.85 else INVALID_RATINGS)

    history = [
        (rng.choice([*users, None]), rng.choice([*items, None]), sample_rating())
        for _ in range(450)
    ]
    history += [("rates all", item, sample_rating()) for item in items] + [
        (user, "best seller", sample_rating()) for user in users
    ]
    history += [("rates all", f"rare{number}", "3") for number in range(15)]
    history += [("user1", "item1", "4.0")] * 250 + [(None, None, None)] * 3
    history += [
        ("islander", "atoll", "2"),
        ("islander", "reef", "4"),
        ("atoll", "lagoon", "x"),
        ("no item", None, "1"),
    ]

    feed = []
    for event_id in range(300):
        received_at = datetime(2024, 3, 4, 23, 50) + timedelta(minutes=15 * event_id)
        skewed_time = received_at + timedelta(days=rng.randint(-3, 2))
        rated_at = rng.choice(
            [received_at, received_at, None, datetime(2024, 3, 5), skewed_time]
        )
        user = rng.choice([*users[:12], "newcomer", f"new{event_id % 7}", None])
        feed.append(
            (
                event_id,
                user,
                rng.choice([*items[:14], "novelty", None]),
                sample_rating(),
                rated_at,
                received_at,
            )
        )
    feed += [
        (300, "lone newcomer", "lone novelty", "5", None, datetime(2024, 3, 9)),
        *rng.choices(feed, k=60),
    ]
    rng.shuffle(feed)
    return {
        "cleaned_ratings": history,
        "rating_feed": feed,
        "user_mapping": [
            (user, 3 * index)
            for index, user in enumerate([*users[2:-4], "rates all", "gone"])
        ],
        "item_mapping": [
            (item, 2**33 - index)
            for index, item in enumerate([*items[:-3], "best seller", "gone"])
        ],
    }


def _generate_shop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    users = [-5, 0, *range(1, 45), 2**40, 2**63 - 1]
    products = [-7, *range(100, 135), 2**35, 2**62 + 1]

    def sample_vector() -> list[float]:
        return [rng.randint(-12, 20) / 16 for _ in range(10)]

    stars = [1, 2, 3, 4, 4, 5, 5, 0, 10, None]
    ratings = [
        (rng.choice([*users, None]), rng.choice([*products, None]), rng.choice(stars))
        for _ in range(400)
    ]
    ratings += [
        (user, product, rng.choice(stars)) for user in (7, 44) for product in products
    ]
    ratings += (
        [(8, product, 4) for product in products[2:]]
        + [(1, 101, 5)] * 200
        + [(900, None, 3), (901, 100, None)]
    )

    user_factors = {
        user: sample_vector() for user in [*users, 999] if user not in (42, 43, 44)
    }
    user_factors |= {2: [0.0] * 10, 3: user_factors[4], 5: [-1.0] * 10}
    product_factors = {
        product: sample_vector()
        for product in [*products, 999]
        if product not in (133, 134)
    }
    product_factors |= {
        102: [0.0] * 10,
        103: [1.25] * 10,
        104: [1.25] * 10,
        105: [0.625] * 10,
    }

    catalog = [
        *zip(products, EDGE_CASE_TEXTS),
        (103, None),
        (104, 'Mug, "large"\n\\ '),
        (104, "~"),
        (None, "No id"),
    ]
    lines = [
        ("mixed.csv", line_no, text)
        for line_no, text in enumerate(["5,6,1", *UPLOADED_LINES], start=1)
    ]
    lines += [
        (f"{index}.csv", 2, text) for index, text in enumerate(UPLOADED_LINES)
    ] + [("header.csv", 1, "a,b,c")]
    return {
        "ratings": ratings,
        "user_factors": list(user_factors.items()),
        "product_factors": list(product_factors.items()),
        "products": catalog + catalog[:5],
        "rating_lines": lines,
    }
