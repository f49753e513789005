"""A small synthetic test dataset in which nearly every row is an edge case.

Values are sampled from small pools to force key collisions, ranking ties and nulls where allowed.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS
from tallyhouse.sources.dataset import TABLES, table_path
from tests.brute_force import checksum
from tests.support import arrow_table

IDS = [f"C{number}" for number in range(40)] + [
    "c1",
    "Ç1",
    "C1 ",
    "",
    "😀",
    "\uff5e",
    "5550000001",
]
PHONES = (
    [f"55500000{number:02d}" for number in range(45)]
    + ["9999999999"] * 9
    + ["12", "", None]
)
NAMES = [
    "Ana Lee",
    "ANA LEE",
    "Anna Lea",
    "Bo",
    'Lee, "Al"\nJr',
    "Åsa",
    "NA",
    "",
    None,
    "n" * 201,
]
REGIONS = [
    "West",
    "west",
    "West ",
    " West",
    "Côte",
    "Co\u0302te",
    "East",
    "",
    " ",
    None,
]
ORDER_IDS = [f"R{number}" for number in range(260)] + ["r1", "", "R" * 65]
SKUS = [f"P{number}" for number in range(14)] + ["", None, "P" * 65]
TOTALS = [Decimal(text) for text in ("10", "10", "20", "20.05", "0", "-5", "900")] + [
    None
]
EDGE_CASE_TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(2050, 6, 1),
    datetime(2024, 3, 10, 2, 30),
]
TIME_TEXTS = [
    "2025-W49-2",
    "20251202",
    "2025-12",
    "2025-12-02 08:00:00 Asia/Tokyo",
    "soon",
    "",
    None,
]
COUNT_TEXTS = ["1", "2", "3"] * 4 + [" +4\t", "-1", "", None, "2.0", "2147483648"]
AMOUNT_TEXTS = ["10", "20.00"] * 5 + [
    "1e1",
    "10.005",
    "-.5",
    "",
    None,
    "NaN",
    "9999999999.995",
]
YEAR = datetime(2025, 1, 1)


def write_data_set(folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset as Parquet and return its folder. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return folder


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(start=YEAR, days=365):
        return start + timedelta(days=rng.randrange(0, days, 3))

    def make_raw_phone():
        phone = choice(PHONES)
        return phone and choice(
            [phone] * 4 + [f"+99 {phone}", f"0{phone}\xa0", "000", " "]
        )

    def make_raw_customer():
        customer_id = choice([*IDS, *map(str.lower, IDS[:20]), " C2\t", None, "C" * 65])
        return customer_id, choice(NAMES), make_raw_phone(), choice(REGIONS)

    def make_raw_line(received_at=YEAR):
        if rng.random() < 0.02:
            return None, " ", "", None, None, None
        recent = (received_at - timedelta(hours=choice([1, 72, 73, 900]))).isoformat()
        time = choice([recent, recent, recent + "+05:30", choice(TIME_TEXTS)])
        order_id = choice(
            [*ORDER_IDS[200:], " R201 ", "r202", "Ŕ203", "r204", "R1", None]
        )
        return (
            order_id,
            make_raw_phone(),
            time,
            choice(SKUS),
            choice(COUNT_TEXTS),
            choice(AMOUNT_TEXTS),
        )

    def make_stored_order(order_id):
        time = choice(
            [random_date(datetime(2024, 1, 1)), random_date(datetime(2024, 11, 2), 60)]
            * 3
            + EDGE_CASE_TIMES
        )
        customer_id = choice(IDS + ["C3"] * 20 + [None] * 12)
        return (
            order_id,
            choice(PHONES),
            customer_id,
            time,
            choice(TOTALS),
            datetime(2024, 1, 1),
        )

    def make_stored_item(key):
        order_id = choice([*ORDER_IDS[100:], None] + ["R7"] * 20)
        sku = choice(SKUS[:4] * 6 + SKUS)
        count = choice([1] * 9 + [2, 0, -1, None])
        return (
            key,
            order_id,
            sku,
            count,
            choice(TOTALS[:2] * 5 + TOTALS),
            random_date(days=9),
        )

    def make_dead_letter(key):
        payload = json.dumps(
            dict(zip(LINE_FIELDS, (choice(ORDER_IDS), *make_raw_line()[1:])))
        )
        malformed = [
            payload[:-1],
            payload + " x",
            f"[{payload}]",
            payload.replace('"', "'"),
            "{}",
            "null",
            "",
            None,
        ]
        source = choice(["order_items"] * 5 + ["orders", None])
        error = choice(["a: b:c", "a", ":", None])
        return (
            key,
            source,
            choice([payload] * 12 + malformed),
            error,
            random_date(days=60),
        )

    files = _generate_files(rng, make_raw_customer, make_raw_line)
    rekeys = [
        (choice([*IDS, None]), choice([*IDS, "K1", "K2", "K" * 65, None]))
        for _ in range(40)
    ]
    rekeys += [(f"C{n}", f"N{n}") for n in range(8)] + [
        (f"N{n}", f"N{n + 1}") for n in range(9)
    ]
    received_dates = sorted(random_date() for _ in range(12))
    return {
        "customer_feed": [
            (7 * n - 50, n // 20, random_date(), *make_raw_customer())
            for n in range(200)
        ],
        "order_feed": [
            (
                3 * n - 9,
                n // 50,
                received_dates[n // 50],
                *make_raw_line(received_dates[n // 50]),
            )
            for n in range(600)
        ],
        "landing_files": [
            (5 * n - 20, "../same name", random_date(), *file)
            for n, file in enumerate(files)
        ],
        "stored_customers": [
            (key, choice(NAMES), choice(PHONES), choice(REGIONS))
            for key in rng.sample(IDS, 32)
        ],
        "stored_orders": [make_stored_order(key) for key in rng.sample(ORDER_IDS, 200)],
        "stored_order_items": [make_stored_item(key) for key in range(-5, 500)],
        "ingestion_log": [
            (
                n,
                choice(["a", None]),
                checksum(choice(files[:5])[1]),
                choice([3, None]),
                status,
                random_date(days=6),
            )
            for n, status in enumerate(["loaded", "Loaded", "failed", None] * 3)
        ],
        "dead_letter": [make_dead_letter(key) for key in range(120)],
        "customer_deletes": [(choice([*IDS, None]), random_date()) for _ in range(20)],
        "customer_rekeys": [(*rekey, random_date(days=6)) for rekey in rekeys * 2],
    }


def _generate_files(
    rng, make_raw_customer, make_raw_line
) -> list[tuple[str, str | None]]:
    def make_csv():
        column_order = rng.sample(range(4), rng.choice([4, 4, 3]))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(CUSTOMER_FIELDS[index] for index in column_order)
        for _ in range(15):
            customer = make_raw_customer()
            values = [customer[index] for index in column_order]
            writer.writerow(
                rng.choice([values] * 8 + [values[:2], [*values, "surplus"], []])
            )
        return rng.choice(["", "\ufeff"]) + buffer.getvalue()

    def make_xml():
        lines = (
            zip(LINE_FIELDS, make_raw_line(datetime(2025, 12, 20))) for _ in range(25)
        )
        elements = (
            "".join(
                f"<{name}>{escape(text)}</{name}>"
                for name, text in line
                if text is not None
            )
            for line in lines
        )
        return (
            "<orders>"
            + "".join(f"<order>{line}</order>\n" for line in elements)
            + "</orders>"
        )

    files = [("customers", make_csv()) for _ in range(6)] + [
        ("orders", make_xml()) for _ in range(9)
    ]
    files += [
        files[0],
        files[-1],
        ("orders", make_xml()[:-20]),
        ("orders", None),
        ("orders", ""),
    ]
    files += [
        ("customers", ""),
        ("orders", " \n"),
        ("orders", "<orders/>"),
        ("returns", "a,b"),
    ]
    line = "<order_id>R2<b>x</b>01</order_id><total_amount>7</total_amount></order>"
    files += [
        ("orders", f'<x:export xmlns:x="urn:a"><order>{line}<x:order/></x:export>'),
        ("orders", f'<orders><order xmlns="urn:a">{line}</orders>'),
        ("orders", f'<orders xsi:type="t"><order>{line}</orders>'),
    ]
    rng.shuffle(files)
    return files
