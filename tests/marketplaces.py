"""Synthetic marketplace exports. Malformed timestamps, amounts and addresses are intentional."""

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.schemas import EXPORT_COLUMNS

Rows = Sequence[Sequence]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_part(folder: Path, table: str, rows: Rows, part: int) -> None:
    """Add one Parquet part file to an export, filling missing trailing columns with nulls."""
    columns = EXPORT_COLUMNS[table]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path / f"part-{part}.parquet")


def write_exports(folder: Path, tables: Mapping[str, Rows], parts: int = 1) -> str:
    """Write all exports as Parquet. Exports missing from `tables` are written empty."""
    for table in EXPORT_COLUMNS:
        for part in range(parts):
            write_part(folder, table, tables.get(table, [])[part::parts], part)
    return str(folder)


def write_csv_exports(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write each given export to a single CSV file using Python's csv module."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        with open(folder / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, EXPORT_COLUMNS[table], lineterminator="\n")
            writer.writeheader()
            writer.writerows(dict(zip(EXPORT_COLUMNS[table], row)) for row in rows)
    return str(folder)


def build_small_shop_rows() -> dict[str, Rows]:
    """Build a 15-order dataset covering all segments, revenue sources and the churn boundary."""
    items = [
        ("o01", 1, "40.00", "5.00"),
        ("o01", 2, "40.00", "5.00"),
        ("o02", 1, "45.00", "5.00"),
        ("o03", 1, "140.00", "10.00"),
        ("o05", 1, "oops", "7.50"),
        ("o06", None, "20.00", None),
        ("o99", 1, "1.00", "1.00"),
    ]
    payments = [
        ("o01", "60.00"),
        ("o01", "40.00"),
        ("o03", "0.00"),
        ("o04", "80.00"),
        ("o05", "-3.00"),
        ("o08", "100.00"),
        ("o09", "100.25"),
        ("o10", "20.00"),
        ("o11", "500.00"),
        ("o13", "9.00"),
        ("o14", "30.00"),
    ]
    return {
        "shop_orders": [
            ("o01", "c1", "delivered", "2017-01-31 10:00:00"),
            ("o02", "c2", "delivered", "2017-02-01 09:00:00"),
            ("o03", "c1", "shipped", "2018-09-01 12:00:00"),
            ("o04", "c3", "delivered", "2018-03-04 12:00:01"),
            ("o05", "c4", "invoiced", "2018-03-04 12:00:00"),
            ("o06", "c5", "processing", "2018-08-15 08:00:00"),
            ("o07", "c6", "approved", "2017-01-10 00:00:00"),
            ("o08", "c7", "delivered", "2017-01-05 00:00:00"),
            ("o09", "c7", "delivered", "2017-01-20 00:00:00"),
            ("o10", "c8", "delivered", "2018-08-20 00:00:00"),
            ("o11", "c9", "canceled", "2018-10-01 00:00:00"),
            ("o12", "c9", "created", "2018-05-01 00:00:00"),
            ("o13", "c3", "delivered", "not-a-date"),
            ("o14", "cX", "delivered", "2018-06-01 00:00:00"),
            ("o15", "c3", None, "2018-07-01 00:00:00"),
        ],
        "shop_customers": [
            ("c1", "u1", "1037", "alpha", "AA"),
            ("c2", "u1", "20010", "beta", "BB"),
            ("c3", "u2", "1037", "alpha", "AA"),
            ("c4", "u3", "20010", "beta", "BB"),
            ("c5", "u4", "99999", None, None),
            ("c6", "u5", "1037", "alpha", "AA"),
            ("c7", "u6", "20010", "beta", "BB"),
            ("c8", "u7", "1037", "alpha", "AA"),
            ("c9", "u8", "1037", "alpha", "AA"),
        ],
        "order_items": [
            (order, line, None, None, None, *amounts) for order, line, *amounts in items
        ],
        "order_payments": [
            (order, 1, "voucher", 1, value) for order, value in payments
        ],
        "geolocation": [
            ("1037", -23.0, -46.0),
            ("01037", -24.0, -47.0),
            ("20010", -22.0, -43.0),
            ("20010", -22.5, -43.5),
            ("20010", 40.0, 10.0),
        ],
    }


SNAPSHOT = datetime(2024, 6, 20, 12)
ZIPS = ["1210", "01210", "01210", "012100", "1210.0", "20010", "30020", "", None]
STATES = ["XQ", "XQ", "XQ", "XB", "xq", "XM", "unknown", None]
CITIES = [
    "são",
    "sa\N{COMBINING TILDE}o",
    " são ",
    "N/A",
    "",
    'ring, "twice"\\\nthen wait',
    None,
]
STATUSES = [
    *["delivered"] * 8,
    "shipped",
    "approved",
    "canceled",
    "unavailable",
    "Delivered",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "N/A",
    "2023-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "05/07/2023 11:39",
    "2023",
]
EDGE_CASE_AMOUNTS = [
    None,
    "12,50",
    "NaN",
    "¤ 5",
    " 7.5\t",
    "1e2",
    "-30.005",
    "0",
    ".5",
    "1e16",
    "+3.",
]


def generate_dirty_rows(seed: int = 1) -> dict[str, Rows]:
    """Generate exports with assorted data quality issues and one hot value per join key."""
    rng = random.Random(seed)
    customers = _generate_dirty_customers(rng)
    customer_ids = [
        *sorted({record[0] for record in customers} - {"kiosk"}),
        "stranger",
        None,
    ]
    orders = _generate_dirty_orders(rng, customer_ids)
    order_ids = [*sorted({order[0] for order in orders}), "unlisted"]
    tables = {
        "shop_orders": orders,
        "order_updates": _generate_dirty_updates(rng, order_ids, customer_ids),
        "shop_customers": customers,
        **_generate_dirty_items_and_payments(rng, order_ids),
        "geolocation": _generate_dirty_geolocation(rng),
        "products": [(f"p{n}", rng.choice([*"aaaabcdefgh", None])) for n in range(30)],
        "sellers": [(f"s{n}", None, None, rng.choice(STATES)) for n in range(8)],
        "category_translation": [
            ("a", "toys"),
            ("b", "toys"),
            ("c", None),
            ("d", "books"),
        ],
    }
    for name in (
        "shop_orders",
        "order_updates",
        "shop_customers",
        "order_items",
        "order_payments",
    ):
        tables[name] += rng.sample(tables[name], 20)
        rng.shuffle(tables[name])
    return tables


def _generate_dirty_customers(rng: random.Random) -> list[tuple]:
    # The last two IDs sort differently by code point and by UTF-16 code unit.
    unique_ids = [*(f"u{n}" for n in range(110)), None, "～", "\U0001f600"]
    id_pairs = [
        ("trade", "wholesaler"),
        *((f"c{n}", rng.choice(unique_ids)) for n in range(140)),
        *((f"d{n}", unique_id) for n, unique_id in enumerate(unique_ids[-3:])),
        *((f"r{n}", "regular") for n in range(40)),
        *(("kiosk", f"k{n}") for n in range(40)),
        *(
            (f"m{n}", f"merged{(n + offset) * 7 % 20}")
            for n in range(19)
            for offset in (0, 1)
        ),
    ]
    return [
        (*id_pair, *map(rng.choice, (ZIPS, CITIES, STATES))) for id_pair in id_pairs
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp biased towards ties and month ends, excluding August."""
    day = datetime(2023, 1, 1) + timedelta(days=rng.randrange(530))
    if rng.random() < 0.1:
        day = day.replace(day=1) - timedelta(days=1)
    ts = day + timedelta(seconds=rng.choice([0, 43200, 86399, rng.randrange(86400)]))
    return _random_timestamp(rng) if ts.month == 8 else ts


def _random_timestamp_string(rng: random.Random, ts: datetime) -> str | None:
    variants = [*[str(ts)] * 12, ts.isoformat(), f" {ts}\t", str(ts.date())]
    return rng.choice([*variants, rng.choice(EDGE_CASE_TIMESTAMPS)])


def _generate_order(
    rng: random.Random, order_id: str, customer_id: str | None, purchased_at: datetime
) -> tuple:
    event_times = [
        purchased_at + timedelta(hours=rng.randrange(-24, 400)) for _ in range(4)
    ]
    timestamps = [
        _random_timestamp_string(rng, ts) for ts in (purchased_at, *event_times)
    ]
    return (order_id, customer_id, rng.choice(STATUSES), *timestamps)


def _generate_dirty_orders(rng: random.Random, customer_ids: Sequence) -> list[tuple]:
    buyer_ids = [*["trade"] * 220, *[None] * 60, *rng.choices(customer_ids, k=380)]
    churn_cutoff = SNAPSHOT - timedelta(days=181)
    return [
        *(
            _generate_order(rng, f"o{n}", buyer_id, _random_timestamp(rng))
            for n, buyer_id in enumerate(buyer_ids)
        ),
        *[("resent", "c1", "shipped", "2023-05-05 05:05:05")] * 80,
        ("bulk", "kiosk", "delivered", "2023-11-24 09:00:00"),
        ("latest", None, "approved", str(SNAPSHOT)),
        ("after", "c2", "canceled", "2024-09-01 00:00:00"),
        ("on-edge", "d1", "delivered", str(churn_cutoff)),
        ("off-edge", "d2", "delivered", str(churn_cutoff + timedelta(seconds=1))),
        # This purchase time falls in a daylight saving time gap in America/Nuuk.
        (
            "in-gap",
            "c3",
            "delivered",
            "2024-03-30 23:30:00",
            None,
            None,
            "2024-03-31 23:45:00",
        ),
    ]


def _generate_dirty_updates(
    rng: random.Random, order_ids: Sequence, customer_ids: Sequence
) -> list[tuple]:
    updated_ids = [
        *rng.sample(order_ids, 70),
        "resent",
        "bulk",
        *(f"new{n}" for n in range(10)),
    ]
    return [
        (
            update_id,
            SNAPSHOT + timedelta(days=rng.randrange(3), microseconds=rng.randrange(2)),
            *_generate_order(
                rng,
                order_id,
                rng.choice(customer_ids),
                _random_timestamp(rng) + timedelta(days=30),
            ),
        )
        for update_id, order_id in enumerate(
            [*rng.choices(updated_ids, k=150), *["o1"] * 60]
        )
    ]


def _generate_dirty_items_and_payments(
    rng: random.Random, order_ids: Sequence
) -> dict[str, list[tuple]]:
    def random_amount() -> str | None:
        return rng.choice(
            ["10.00", "20", f"{rng.uniform(1, 300):.2f}", rng.choice(EDGE_CASE_AMOUNTS)]
        )

    def skewed_key(prefix: str, count: int) -> str | None:
        return rng.choice(
            [None, *[f"{prefix}0"] * 3, *[f"{prefix}{rng.randrange(count)}"] * 6]
        )

    def sample_order_ids() -> list[str]:
        return [*rng.choices(order_ids, k=800), *["bulk"] * 300]

    return {
        "order_items": [
            (
                order_id,
                rng.choice([1, 2, None]),
                skewed_key("p", 33),
                skewed_key("s", 10),
            )
            + (
                _random_timestamp_string(rng, _random_timestamp(rng)),
                random_amount(),
                random_amount(),
            )
            for order_id in sample_order_ids()
        ],
        "order_payments": [
            (order_id, 1, rng.choice(["voucher", "VOUCHER", "bank_slip", None]))
            + (rng.choice([None, 0, 1, 6]), random_amount())
            for order_id in sample_order_ids()
        ],
    }


def _generate_dirty_geolocation(rng: random.Random) -> list[tuple]:
    def random_coord(centre: float) -> float | None:
        bad_value = rng.choice([None, float("nan"), 0.0, -centre, 200.0])
        return rng.choice([*[rng.gauss(centre, 0.2)] * 4, centre, bad_value])

    points = [
        (rng.choice(ZIPS), random_coord(-14.0), random_coord(-120.0))
        for _ in range(600)
    ]
    return [point for point in points if point[0] != "30020"] + [
        ("30020", None, float("nan"))
    ]
