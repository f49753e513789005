"""Expected rows for queries with no reference SQL, computed by brute force from a dataset."""

import json
import math
import re
from collections import defaultdict
from datetime import date
from itertools import combinations, groupby

from tallyhouse.queries import RUN_AT
from tallyhouse.schemas import CUSTOMER_FIELDS, LINE_FIELDS
from tests import brute_force as rules

# Columns with implementation-defined values; these are tested separately.
NONDETERMINISTIC_COLUMNS = {
    "append_order_items": "id",
    "collect_dead_letters": "raw_data",
}


def _build_notebook_reports(customers, lines):
    customers_by_phone = defaultdict(list)
    for customer_id, name, phone, region in customers:
        customers_by_phone[rules.phone_or_null(phone)].append(
            (customer_id, name, region)
        )
    customers_by_phone.pop(None, None)
    facts, months = [], []
    for line in lines:
        order_id, phone, raw_time, _, _, amount = map(rules.stripped, line)
        time, matches = rules.lenient_time(raw_time), customers_by_phone.get(
            phone, [(None, None, None)]
        )
        facts += [
            (*customer, order_id, time, rules.money(amount)) for customer in matches
        ]
        months.append((time and rules.lenient_time(time.isoformat()[:7]), order_id))
    return rules.stacked_reports(facts, months, RUN_AT)


def find_near_duplicates(customers):
    """Find near-duplicate customers by comparing every pair of (id, name, phone, region) rows."""
    candidates = sorted(row for row in customers if row[1] and row[2])
    for (id_a, name_a, phone_a, _), (id_b, name_b, phone_b, _) in combinations(
        candidates, 2
    ):
        phone_distance = sum(a != b for a, b in zip(phone_a, phone_b))
        if len(phone_a) == len(phone_b) and phone_distance <= 1:
            if (name_distance := _edit_distance(name_a.lower(), name_b.lower())) <= 2:
                yield id_a, id_b, phone_distance, name_distance


def _edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right):
            current.append(
                min(
                    previous[column] + (a != b),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def _replay_dead_letter(raw_data, warehouse):
    try:
        record = json.loads(raw_data or "")
    except json.JSONDecodeError:
        record = None
    if not isinstance(record, dict):
        return "unreadable", None
    line, error = rules.parse_line(map(record.get, LINE_FIELDS))
    if error or rules.exceeds_length(64, line[0], line[3]):
        return "invalid", None
    if line[0] not in warehouse.orders:
        return "no_order", None
    return (
        ("has_items", None) if warehouse.item_counts[line[0]] else ("recovered", line)
    )
