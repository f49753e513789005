"""Row-by-row Python reference implementation of the library's rules, used to verify Spark jobs."""

import csv
import hashlib
import io
import re
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS
from tallyhouse.sources.customer_csv import NULL_VALUES

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
OFFSET = r"(?:Z|[+-]\d\d(?::?[0-5]\d)?)"
ISO_TIME = re.compile(
    r"(\d{4}-\d\d-\d\d|\d{8}|\d{4}-W\d\d-\d)"
    rf"([T ](\d\d|\d\d:?\d\d|(\d\d:\d\d:\d\d|\d{{6}})([.,]\d+)?){OFFSET}?)?",
    re.ASCII,
)
LENIENT_TIME = re.compile(
    r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](\d\d?)(?::(\d\d?)(?::(\d\d?)"
    rf"(?:\.(\d+))?(?:({OFFSET})| ([A-Za-z][\w/]*))?)?)?)?)?)?",
    re.ASCII,
)


def stripped(text):
    return (text or "").strip(WHITE_SPACE) or None


def full_phone(text):
    if text is None:
        return None
    return re.sub(r"^\+?0*", "", re.sub("[ -]", "", stripped(text) or ""))


def phone_or_null(text):
    return full_phone(stripped(text))


def phone_key(text):
    return (full_phone(text) or "")[-10:] or None


def iso_time(text):
    try:
        return (
            _to_utc(datetime.fromisoformat(text))
            if ISO_TIME.fullmatch(text or "")
            else None
        )
    except (ValueError, OverflowError):
        return None


def lenient_time(text):
    if not (match := LENIENT_TIME.fullmatch(text or "")):
        return None
    *parts, fraction, offset, zone = match.groups()
    numbers = [int(part or default) for part, default in zip(parts, (0, 1, 1, 0, 0, 0))]
    try:
        local_time = datetime(*numbers, int((fraction or "").ljust(6, "0")[:6]))
        if zone:
            return _to_utc(local_time.replace(tzinfo=ZoneInfo(zone)))
        return _to_utc(datetime.fromisoformat(local_time.isoformat() + (offset or "")))
    except (ValueError, OverflowError, KeyError):
        return None


def _to_utc(timestamp):
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def integer(text, bits=32):
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def money(text):
    if not NUMBER.fullmatch(text or "") or Decimal(text).copy_abs() >= Decimal(
        "9999999999.995"
    ):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_line(raw):
    """Parse a raw order line into its six typed values and an error code (None if valid)."""
    order_id, phone, time, sku, count, amount = texts = [stripped(text) for text in raw]
    count = integer(count or "0")
    amount = money(amount or "0")
    time = iso_time(time)
    checks = {
        "empty_line": not any(texts),
        "bad_count": count is None,
        "bad_amount": amount is None,
    }
    error = next((name for name, failed in checks.items() if failed), None)
    time = time and time.replace(microsecond=0)
    return (order_id, phone_key(phone), time, sku, count, amount), error


def parse_csv_records(content):
    """Return each CSV record as a dict keyed by header, paired with a too-many-fields flag."""
    text = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(text) if record] or [[]]
    return [
        (dict(zip(header, record)), len(record) > len(header)) for record in records
    ]


def customer_records(content):
    """Return the four customer fields of each record, or None for a record with too many fields."""

    def extract_fields(record):
        return tuple(
            None if record.get(name) in NULL_VALUES else record.get(name)
            for name in CUSTOMER_FIELDS
        )

    return [
        None if too_many else extract_fields(record)
        for record, too_many in parse_csv_records(content)
    ]


def order_records(content):
    """Return the six fields of each order line, or None if the XML is malformed."""
    if not stripped(content):
        return []
    try:
        root = expatbuilder.parseString(content, namespaces=False).documentElement
    except ExpatError:
        return None

    def extract_text(element):
        text_types = (element.TEXT_NODE, element.CDATA_SECTION_NODE)
        return stripped(
            "".join(
                node.data for node in element.childNodes if node.nodeType in text_types
            )
        )

    lines = (
        {child.nodeName: extract_text(child) for child in line.childNodes}
        for line in root.childNodes
        if line.nodeName == "order"
    )
    return [tuple(map(line.get, LINE_FIELDS)) for line in lines]


def parse_feed_records(feed, content):
    readers = {"customers": customer_records, "orders": order_records}
    return readers[feed](content) if feed in readers else None


def checksum(content):
    return None if content is None else hashlib.sha256(content.encode()).hexdigest()


def exceeds_length(limit, *texts):
    return any(len(text or "") > limit for text in texts)


@cache
def folded(text):
    """Lowercase the text and strip accents and trailing spaces."""
    chars = unicodedata.normalize("NFD", text.rstrip(" ").lower())
    return "".join(char for char in chars if not unicodedata.combining(char))


@dataclass
class Warehouse:
    """In-memory reference model of the warehouse.

    `customers` maps ids to (name, phone, region); `orders` maps ids to their remaining columns.
    """

    customers: dict = field(default_factory=dict)
    orders: dict = field(default_factory=dict)
    item_counts: Counter = field(default_factory=Counter)
    loaded: set = field(default_factory=set)
    applied_rows: Counter = field(default_factory=Counter)
    new_items: list = field(default_factory=list)
    letters: list = field(default_factory=list)
    loose_ids: bool = False
    require_time: bool = False

    def meaning(self, key, table):
        if not (self.loose_ids and key):
            return key
        return min(
            (existing for existing in table if folded(existing) == folded(key)),
            default=key,
        )

    def owner(self, phone):
        customer_ids = (
            key for key, values in self.customers.items() if values[1] == phone
        )
        return None if phone is None else min(customer_ids, default=None)

    def add_customer(self, seq, raw):
        key = stripped(raw[0])
        name = stripped(raw[1]) or ""
        region = raw[3] or "Unknown"
        owner_id = self.owner(phone := phone_key(raw[2]))
        resolved_id = self.meaning(key, self.customers)
        if not key:
            self.letters.append(("customers", seq, "blank_id"))
        elif (
            exceeds_length(64, key)
            or exceeds_length(200, name)
            or exceeds_length(100, region)
        ):
            self.letters.append(("customers", seq, "too_long"))
        elif owner_id not in (None, resolved_id) and resolved_id in self.customers:
            self.letters.append(("customers", seq, "phone_taken"))
        else:
            target_id = resolved_id if owner_id is None else owner_id
            self.customers[target_id] = (name, phone, region)
            self.applied_rows[target_id] += 1

    def add_order_file(self, numbered_lines, run_at):
        lines_by_order = defaultdict(list)
        for seq, raw in numbered_lines:
            line, error = parse_line(raw)
            if error:
                self.letters.append(("orders", seq, error))
            else:
                lines_by_order[line[0]].append((seq, *line[1:]))
        for key in sorted(lines_by_order.keys() - {None}):
            self._add_order(key, lines_by_order[key], run_at)
        for key, lines in lines_by_order.items():
            has_order = key is None or self.meaning(key, self.orders) in self.orders
            for seq, _, _, *item in lines:
                if exceeds_length(64, key, item[0]):
                    self.letters.append(("order_items", seq, "too_long"))
                elif not has_order:
                    self.letters.append(("order_items", seq, "no_order"))
                else:
                    self.item_counts[key] += 1
                    self.new_items.append((seq, key, *item, run_at))

    def _add_order(self, key, lines, run_at):
        seqs, phones, times, _, _, amounts = zip(*lines)
        phone, time = (next(filter(None, values), None) for values in (phones, times))
        if exceeds_length(64, key):
            self.letters.append(("orders_upsert", min(seqs), "too_long"))
        elif self.require_time and time is None:
            self.letters.append(("orders_upsert", min(seqs), "no_time"))
        else:
            existing = self.orders.get(key := self.meaning(key, self.orders))
            customer, created_at = (
                (existing[1], existing[4]) if existing else (self.owner(phone), run_at)
            )
            self.orders[key] = (phone, customer, time, max(amounts), created_at)

    def backfill(self):
        for key, (phone, customer, *rest) in self.orders.items():
            if customer is None:
                self.orders[key] = (phone, self.owner(phone), *rest)

    def load(self, files, run_at):
        """Load archived files and return one log entry per file."""
        entries = []
        new_batches = {"customers": [], "orders": []}
        for file_id, name, _, feed, content in sorted(files):
            digest = checksum(content)
            records = parse_feed_records(feed, content)
            if (
                content is None
                or digest in self.loaded
                or digest in (entry[2] for entry in entries)
            ):
                entries.append(
                    (
                        file_id,
                        name,
                        digest,
                        0,
                        "skipped" if digest else "missing",
                        run_at,
                    )
                )
            elif records is None:
                entries.append((file_id, name, digest, 0, "failed", run_at))
            else:
                entries.append((file_id, name, digest, len(records), "loaded", run_at))
                self.loaded.add(digest)
                new_batches[feed].append(records)
        for records in new_batches["customers"]:
            for row_no, record in enumerate(records):
                if record:
                    self.add_customer(row_no, record)
        for records in new_batches["orders"]:
            self.add_order_file(enumerate(records), run_at)
        return entries

    def reports(self, as_of):
        facts = [
            (
                customer,
                self.customers[customer][0],
                self.customers[customer][2],
                key,
                time,
                total,
            )
            for key, (_, customer, time, total, _) in self.orders.items()
            if customer in self.customers
        ]
        months = [
            (order[2] and order[2].isoformat()[:7], key)
            for key, order in self.orders.items()
        ]
        return stacked_reports(facts, months, as_of, from_warehouse=True)


def stacked_reports(facts, months, as_of, from_warehouse=False):
    """Return the union of the four reports.

    `facts` holds (id, name, region, order, time, amount) tuples; `months` holds (month, order).
    """
    orders, monthly, regions, spenders = (defaultdict(list) for _ in range(4))
    for customer, name, region, order, time, amount in facts:
        orders[customer, name if from_warehouse else None].append(order)
        regions[region].append(amount)
        if time and time >= as_of - timedelta(days=30):
            spenders[None if from_warehouse else customer, name].append(amount)
    for month, order in months:
        monthly[month].append(order)

    def sum_amounts(amounts):
        non_null = [amount for amount in amounts if amount is not None]
        return sum(non_null) if non_null else None

    def count_distinct(keys):
        return len(set(keys) - {None})

    def spender_sort_key(key):
        total_spent = sum_amounts(spenders[key])
        return (
            total_spent is None,
            -(total_spent or 0),
            [(part is not None, part) for part in key],
        )

    top_spenders = sorted(spenders, key=spender_sort_key)[: 5 if from_warehouse else 10]
    repeat_customers = {
        key: count_distinct(keys)
        for key, keys in orders.items()
        if count_distinct(keys) > 1
    }
    return [
        *(
            ("repeat_customers", *key, None, None, count, None)
            for key, count in repeat_customers.items()
        ),
        *(
            (
                "monthly_trends",
                None,
                None,
                key,
                None,
                count_distinct(monthly[key]),
                None,
            )
            for key in monthly
        ),
        *(
            ("regional_revenue", None, None, None, key, None, sum_amounts(regions[key]))
            for key in regions
        ),
        *(
            ("top_spenders", *key, None, None, None, sum_amounts(spenders[key]))
            for key in top_spenders
        ),
    ]
