"""Synthetic source tables that deliberately include ties, boundary values and malformed text.

Values are drawn from small pools to force tied groups, halfway rounding cases and duplicates.
"""

import csv
import json
import random
from datetime import datetime, timedelta

from orderloom.schema import CLEAN_SCHEMA, CRITICAL_FIELDS, ITEM_SCHEMA
from tests.support import as_text, build_csv_export

# The last two sort differently by code point than in UTF-16.
NAMES = [
    "North",
    "north",
    " North",
    "\tNorth",
    "",
    "*",
    "Caf\xe9",
    chr(0xFFFD),
    chr(0x1F600),
]
CITIES = [
    "Ashby",
    'The "Old" Quay',
    '"',
    '""',
    "Hill, Upper",
    "back\\slash\\",
    'slash\\"quote',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n\n",
    "#1 Dock",
    "null",
    "x" * 2000,
]
AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    -0.01,
    1.005,
    -2.675,
    19.99,
    99.99,
    100.0,
    100.01,
    499.99,
    500.0,
    1e9,
]
DATES = [
    datetime(1970, 1, 1),
    datetime(2022, 12, 31, 23, 59),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12, 0),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 1, 7, 5),
    datetime(2025, 12, 24, 18, 0),
]
POOLS = {
    "category_name": NAMES + [f"Shelf {i}" for i in range(5)],
    "customer_city": CITIES[:3],
    "customer_country": NAMES[:2],
    "customer_segment": NAMES[3:6],
    "order_city": CITIES,
    "order_country": NAMES + [f"Land {i}" for i in range(6)],
    "order_item_quantity": [-1, 0, 1, 3],
    "order_item_total": AMOUNTS,
    "order_status": ["PAID", "HELD"],
    "shipping_mode": NAMES[-5:],
    "delivery_status": NAMES[:5],
    "late_delivery_risk": [0, 0, 0, 1, 1, 1, 2],
    "real_shipping_days": [0, 1, 2, 3, 45],
    "scheduled_shipping_days": [0, 1, 2, 2, 4],
    "benefit_per_order": AMOUNTS[:-1],
    "sales_per_customer": AMOUNTS,
    "payment_type": NAMES[-2:],
    "order_date": DATES,
}

EDGE_CASE_NUMBERS = [
    "",
    "  ",
    " 3 ",
    "\t3",
    "3\n",
    "+3",
    "3.",
    ".5",
    "-0",
    "-3.7",
    "1e2",
    "1E-2",
    "1e",
]
EDGE_CASE_NUMBERS += [
    "1e999",
    "NaN",
    "Infinity",
    "1,204.50",
    "0x10",
    "3d",
    "2147483648",
    "-2147483648",
]
EDGE_CASE_DATES = [
    "",
    "2/29/2023 1:00",
    "2/29/2024 1:00",
    "03/05/2024 09:30",
    "3/5/2024 24:00",
]
EDGE_CASE_DATES += [
    " 3/5/2024 9:30",
    "3/5/2024 9:30\n",
    "3/5/24 9:30",
    "3/5/2024 9:3",
    "3/5/2024",
]
EDGE_CASE_DATES += [
    "13/1/2024 0:00",
    "3/5/2024 9:60",
    "3/5/2024 9:30:00",
    "0/0/0000 0:00",
]
EDGE_CASE_TEXTS = {"string": ["", "   ", " North  "], "timestamp_ntz": EDGE_CASE_DATES}


def generate_edge_case_rows(seed=7):
    """Return edge-case rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    items = [_make_item(rng, item_id) for item_id in rng.sample(range(-50, 1500), 600)]
    raw_records = _make_records(rng)
    open_items = [
        {
            **_make_item(rng, item_id),
            "category_name": rng.choice(["North", "New", None]),
        }
        for item_id in range(40)
    ]
    return {
        "order_items": items,
        "raw_order_items": raw_records,
        "order_csv_files": [
            _make_csv_file(rng, file_id, raw_records) for file_id in range(40)
        ],
        "handoff_json_lines": [
            _make_handoff_line(rng, line_id) for line_id in range(150)
        ],
        "order_item_changes": _make_changes(rng, items),
        "open_order_items": open_items,
        "dashboard_views": _make_views(),
    }


def _make_item(rng, item_id):
    fields = {
        name: (
            None
            if name not in CRITICAL_FIELDS and rng.random() < 0.06
            else rng.choice(pool)
        )
        for name, pool in POOLS.items()
    }
    ids = {
        "order_id": rng.choice([None, *range(40)]),
        "customer_id": rng.choice([None, 1, 1, 2]),
    }
    return {"order_item_id": item_id, **ids, **fields}


def _make_records(rng):
    base_items = [_make_item(rng, i) for i in range(120)]
    records = []
    for _ in range(500):
        base_item = base_items[0] if rng.random() < 0.33 else rng.choice(base_items)
        raw_fields = {name: as_text(base_item[name]) for name in ITEM_SCHEMA}
        for name in rng.sample(list(ITEM_SCHEMA), rng.choice([0, 0, 1, 3])):
            raw_fields[name] = rng.choice(
                [None, *EDGE_CASE_TEXTS.get(ITEM_SCHEMA[name], EDGE_CASE_NUMBERS)]
            )
        item_id = rng.choice([base_item["order_item_id"]] * 8 + [None, 999])
        exported_at = base_item["order_date"] + timedelta(
            days=rng.choice([-1, 0, 30, 31, 400])
        )
        records.append(
            {
                **base_item,
                **raw_fields,
                "order_item_id": item_id,
                "exported_at": exported_at,
            }
        )
    return records


def _make_csv_file(rng, file_id, records):
    fields = rng.sample(list(ITEM_SCHEMA), rng.choice([18, 18, 18, 16]))
    fields += rng.choice(
        [[], [], ["Note", "Note"], ["payment_type"], ['A "B",\nC'], [" Type", ""]]
    )
    newline = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    sampled_records = rng.sample(records, rng.choice([0, 1, 2, 12]))
    text = build_csv_export(
        sampled_records, fields, lineterminator=newline, quoting=quoting
    )
    extra_lines = [
        "",
        newline,
        f"short,1{newline}",
        "9," * 30 + newline,
        '""' + newline,
        " ",
        "99999999999",
    ]
    text += "".join(rng.sample(extra_lines[:5], 2)) + rng.choice(extra_lines)
    variants = [
        text,
        text,
        text.upper(),
        chr(0xFEFF) + text,
        chr(0xFEFF) + newline + text,
    ]
    empty_variants = ["", chr(0xFEFF), newline * 2]
    return {
        "file_id": file_id,
        "file_name": f"depot-{file_id}.csv",
        "delivered_at": DATES[2],
        "csv_text": (
            empty_variants[file_id]
            if file_id < len(empty_variants)
            else rng.choice(variants)
        ),
    }


def _make_handoff_line(rng, line_id):
    fields = {
        **_make_item(rng, line_id),
        "shipping_delay": rng.choice([None, -1, 0, 1]),
    }
    fields["order_date"] = fields["order_date"].isoformat() + rng.choice(
        [".000Z", "+05:30", ""]
    )
    fields = {
        name: value
        for name, value in fields.items()
        if name in CLEAN_SCHEMA and value is not None
    }
    fields |= rng.choice(
        [{}] * 6
        + [{"order_date": "2024-05-04"}, {"order_date": "2023-02-29T10:11:00.000Z"}]
        + [
            {"benefit_per_order": "NaN"},
            {"sales_per_customer": None},
            {"order_item_total": 100},
        ]
        + [
            {"real_shipping_days": 2.5},
            {"order_item_quantity": 2**31},
            {"shipping_delay": "1"},
        ]
        + [{"Depot": {"line": [1, None]}}, {"is_gift": True}, {"unused": None}]
    )
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        text[:-1],
        text[:40],
        text + text,
        text + " x",
        f"[{text}]",
        "null",
        "",
        " \t\r",
    ]
    file_names = ["a.json"] * 4 + ["b.json", f"c{line_id}.json", "a.json.tmp", "A.JSON"]
    valid_lines = [text] * 8 + [f" {text}\r", "{}"]
    return {
        "line_id": line_id,
        "file_name": rng.choice(file_names),
        "json_text": rng.choice(malformed_lines if rng.random() < 0.2 else valid_lines),
    }


def _make_changes(rng, items):
    item_ids = [row["order_item_id"] for row in items[:50]] + list(range(2000, 2020))
    changes = []
    for change_id in range(240):
        item_id = item_ids[0] if rng.random() < 0.33 else rng.choice(item_ids)
        is_deleted = rng.random() < 0.25
        payload = {"order_item_id": item_id} if is_deleted else _make_item(rng, item_id)
        if not is_deleted and rng.random() < 0.2:
            payload |= rng.choice(
                [{"order_date": None}, {"order_date": datetime(2026, 1, 1)}]
            )
        changed_at = datetime(2026, 2, rng.randint(1, 3))
        received_at = datetime(2026, 3, 1) + timedelta(hours=change_id)
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": received_at,
        }
        changes.append({**metadata, "is_deleted": is_deleted, **payload})
    return changes + rng.sample(changes, 20)


def _make_views():
    view_filters = [
        ([], [], []),
        (None, None, None),
        (["North", "North", ""], None, [2024, 2024]),
        (["*"], [], []),
        ([None], [], []),
        ([], [None, "north"], [None, 2025]),
        (NAMES, NAMES, [1970, 2022, 2024]),
        (["Nowhere"], [], []),
        ([], [], [2019]),
    ]
    return [
        {
            "view_id": view_id,
            "countries": countries,
            "categories": categories,
            "order_years": years,
        }
        for view_id, (countries, categories, years) in enumerate(view_filters, start=-1)
    ]
