"""Small test tables covering edge cases. All rows, including the malformed lines, are synthetic."""

import csv
import io
import json
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from latecast.functions.shipping import SHIPPING_MODES
from latecast.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    ORDER_FIELDS,
    ORDER_ITEMS,
    TABLE_SCHEMAS,
    STRING,
)

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 8, 23, 48)
CSV_HEADER = ",".join(header for _, _, header in ORDER_FIELDS)

MODES = [*SHIPPING_MODES * 4, None, "", "First Class ", "same day", "Ａ", "\U0001f69a"]
MARKETS = ["Europe", "Europe", "Europe", "LATAM", "europe", None]
TEXTS = [
    "a",
    "A",
    "",
    " padded ",
    'say "hi"',
    "x,y",
    "back\\slash",
    "\\N",
    "é",
    "é",
    "\U0001f69a",
    None,
]
PLACES = [
    *[("Hot", "Spot", "Land")] * 5,
    ("A, B", "C", "D"),
    ("A", "B, C", "D"),
    ("Empty", "", "State"),
    (" Space ", '"Quoted"', "Line\nBreak\r\n"),
    ("Far", "Side", "Globe"),
    ("Never", "Asked", "For"),
    ("Always", "Fails", "Here"),
    ("No", None, "State"),
]
ORDER_DATES = [
    "1/31/2016 23:59",
    "2/29/2016 0:00",
    "04/01/2016 07:05",
    "12/31/2016 23:59",
    "1/1/2017 0:00",
    "3/12/2017 2:30",
    "2/30/2016 9:15",
    "1/1/2016 24:00",
    "1/1/16 1:00",
    "1/1/2016 1:00 ",
    "0/0/0000 0:00",
    None,
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables with timezone-naive timestamps. Omitted tables are empty, except forest_trees."""
    tables.setdefault("forest_trees", forest_trees())
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_file(path: Path, lines: list[str], modified_at: int | None = None) -> Path:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    if modified_at is not None:
        os.utime(path, (modified_at, modified_at))
    return path


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    orders = order_items(rng)
    return {
        "order_items": orders,
        "order_csv_lines": order_csv_lines(rng, orders),
        "geocode_responses": geocode_responses(rng),
        "order_event_lines": order_event_lines(rng),
        "scoring_requests": scoring_requests(rng),
        "prediction_log": prediction_log(rng),
        "stats_log": stats_log(rng),
    }


def make_order_item(item_id: int, **overrides) -> dict:
    return dict.fromkeys(ORDER_ITEMS.names) | {"order_item_id": item_id} | overrides


def csv_line(record: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(record.values())
    return buffer.getvalue()


def make_event_line(time: datetime | str = START_TIME, **overrides) -> str:
    event = {
        "timestamp": time if isinstance(time, str) else time.isoformat(),
        "Days for shipment (scheduled)": 2,
        "Category Id": 17,
        "Order Item Quantity": 1,
        "Shipping Mode": "First Class",
        "distance": 950.5,
        "Market": "Europe",
        "Sales": 120.25,
    }
    return json.dumps(event | overrides)


def make_geocode_response_body(*coordinates) -> str:
    return json.dumps(
        {"features": [{"geometry": {"coordinates": point}} for point in coordinates]}
    )


def forest_trees() -> list[dict]:
    """Build three trees covering unordered, non-contiguous node IDs, an unreachable leaf, and a root-only tree."""

    def make_split(node_id, feature, threshold, left, right):
        return (node_id, feature, threshold, left, right, 1, 1)

    def make_leaf(node_id, on_time_count, late_count):
        return (node_id, -1, 0.0, -1, -1, on_time_count, late_count)

    trees = [
        [
            make_leaf(70, 1, 6),
            make_split(0, 3, 0.0, 9, 70),
            make_split(9, 4, 950.5, 4, 5),
            make_leaf(4, 13, 0),
            make_leaf(5, 4, 7),
        ],
        [
            make_split(0, 0, 2.0, 1, 2),
            make_split(1, 0, 3.0, 3, 4),
            make_split(2, 1, 40.5, 5, 6),
            make_split(3, 2, 1.5, 7, 8),
            *(
                make_leaf(4, 1, 1),
                make_leaf(5, 14, 3),
                make_leaf(6, 9, 10),
                make_leaf(7, 0, 5),
                make_leaf(8, 8, 15),
            ),
        ],
        [make_leaf(0, 16, 13)],
    ]
    return [{"tree_id": 10 - i, "nodes": nodes} for i, nodes in enumerate(trees)]


def order_items(rng: random.Random) -> list[dict]:
    values_by_type = {
        INT: [0, 1, 2, 3, 4, 4, 4, -1, 77, 2**31 - 1, -(2**31), None],
        BIGINT: [1, 2, 3, 2**40, None],
        DOUBLE: [
            0.0,
            -0.0,
            0.1,
            0.1,
            0.25,
            1.0,
            2.5,
            3.75,
            -400.5,
            9000.0,
            NAN,
            INF,
            -INF,
            None,
        ],
        STRING: TEXTS,
    }
    rows = []
    for i in range(240):
        row = {
            field.name: rng.choice(values_by_type[field.dataType])
            for field in ORDER_ITEMS
        }
        row["order_city"], row["order_state"], row["order_country"] = rng.choice(PLACES)
        row["latitude"], row["longitude"] = rng.choice(
            [(48.85, 2.35)] * 4
            + [(10.0, 20.0), (-120.0, 400.0), (NAN, 1.0), (1.0, INF), (None, 0.0)]
        )
        rows.append(
            row
            | {
                "order_item_id": (i - 5) * 3,
                "late_delivery_risk": rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
                "shipping_mode": rng.choice(MODES),
                "market": rng.choice(MARKETS),
                "order_date": rng.choice(ORDER_DATES),
                "product_category_id": row["category_id"],
                "product_name": (
                    None if row["category_id"] is None else str(row["category_id"])
                ),
                "profit_per_order": row["benefit_per_order"],
                "item_total": (
                    None if row["quantity"] is None else float(row["quantity"])
                ),
                "order_customer_id": row["customer_id"] if i < 239 else 99,
                "discount_rate": 0.1,
                "product_price": rng.choice([None, NAN]),
                "product_description": None,
                "order_zipcode": None,
            }
        )
    return rows + [rows[3]] * 120 + rows[:9]


def order_csv_lines(rng: random.Random, orders: list[dict]) -> list[dict]:
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not abs(value) < INF else value

    records = [
        {name: nullify_non_finite(value) for name, value in row.items()}
        | {"order_item_id": rng.randrange(-9, 30)}
        for row in orders[:70]
        if "\n" not in row["order_country"]
    ]
    edge_cases = [
        {"order_item_id": value}
        for value in (None, "+7", "007", "1.0", " 8", 2**63 - 1, 2**63, "٣")
    ] + [{"quantity": value} for value in ("n/a", "2.0", "1e3", 2**31, "-0", "+")]
    edge_cases += [
        {"sales": value}
        for value in ("1,5", "1.", ".5", "1e3", "-1E-3", ".", "NaN", "1d", "1.5 ")
    ]
    edge_cases += [
        {"days_real": "x", "sales": "y"},
        {"order_item_id": None, "sales": "y"},
    ]
    lines = [csv_line(record) for record in records] + [
        csv_line(make_order_item(50) | overrides) for overrides in edge_cases
    ]
    id_only_line = csv_line(make_order_item(51))
    lines += [
        CSV_HEADER,
        CSV_HEADER,
        "",
        " ",
        id_only_line + ",",
        id_only_line[:-1],
        id_only_line + '"open',
        id_only_line + '5" disk',
        id_only_line + '""',
    ]
    lines += ['"52"' + id_only_line[2:], '""' + id_only_line[2:], *lines[:5]]
    rng.shuffle(lines)
    source_files = [
        ("a.csv", START_TIME),
        ("b.csv", START_TIME),
        ("c.csv", START_TIME - timedelta(days=7)),
    ]
    return [
        dict(
            zip(
                TABLE_SCHEMAS["order_csv_lines"].names,
                (line_id, *rng.choice(source_files), line),
            )
        )
        for line_id, line in enumerate(lines)
    ]


def geocode_responses(rng: random.Random) -> list[dict]:
    valid_bodies = [
        make_geocode_response_body([2.35, 48.85]),
        make_geocode_response_body([-160, -10, "high"], "junk"),
        make_geocode_response_body([1e2, 200.5]),
    ]
    invalid_bodies = [
        *(
            None,
            "",
            "<html>busy</html>",
            "[]",
            "{}",
            '{"features":[]}',
            '{"features":{}}',
            '{"features":"[]"}',
        ),
        *(
            make_geocode_response_body([1.0]),
            make_geocode_response_body(["1", "2"]),
            make_geocode_response_body([True, 2]),
            make_geocode_response_body(None, [1, 2]),
        ),
        *(
            valid_bodies[0][:-1],
            valid_bodies[0] + " trailing",
            f"[{valid_bodies[0]}]",
            valid_bodies[0].replace('"', "'"),
        ),
    ]
    responses = [("Always, Fails, Here", 200, body) for body in invalid_bodies]
    responses += [
        ("Always, Fails, Here", status, valid_bodies[0]) for status in (None, 203, 500)
    ]
    responses += [
        ("Far, Side, Globe", 200, valid_bodies[1]),
        ("Hot, Spot, Land", 200, valid_bodies[0]),
    ]
    location_keys = [", ".join(location) for location in PLACES[4:9]] + [
        "No, State",
        "hot, spot, land",
        None,
    ]
    responses += [
        (rng.choice(location_keys), 200, rng.choice(valid_bodies * 5 + invalid_bodies))
        for _ in range(60)
    ]
    rng.shuffle(responses)
    return [
        {
            "response_id": response_id,
            "location_str": location_key,
            "requested_at": START_TIME + timedelta(hours=rng.randrange(3)),
            "http_status": status,
            "response_body": body,
        }
        for response_id, (location_key, status, body) in enumerate(responses)
    ]


def order_event_lines(rng: random.Random) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    ten_minutes = timedelta(minutes=10)
    delays = [
        timedelta(0),
        timedelta(seconds=5),
        timedelta(seconds=5) + microsecond,
        -microsecond,
        timedelta(hours=20),
    ]
    delays += [
        ten_minutes,
        ten_minutes + microsecond,
        -ten_minutes,
        -ten_minutes - microsecond,
    ]
    lines = []
    for _ in range(200):
        received_at = START_TIME + timedelta(seconds=2.5 * rng.randrange(1500))
        overrides = {
            "Shipping Mode": rng.choice(MODES),
            "Market": rng.choice(MARKETS),
            "Days for shipment (scheduled)": rng.choice(
                [0, 2, 3, 4] * 3 + [-7, None, "2"]
            ),
            "Category Id": rng.choice([1, 40, 41] * 5 + [2**31, 3.0, True]),
            "Order Item Quantity": rng.choice([1, 2] * 9 + [[1], {"n": 1}]),
            "distance": rng.choice(
                [950.5, 950.6, 10, -600.0, 1e7] * 3 + ["12.5", "NaN", False]
            ),
            "Sales": rng.choice([100, 250.75, None, "n/a"]),
            "extra": {"distance": 1, "nested": [None]},
        }
        lines.append(
            (
                received_at,
                make_event_line(received_at - rng.choice(delays), **overrides),
            )
        )
    valid_line = make_event_line()
    edge_cases = [
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        "{}",
        f"[{valid_line}]",
        valid_line[:-1],
        valid_line + "}",
        valid_line + valid_line,
    ]
    edge_cases += [
        f"{valid_line},{valid_line}",
        valid_line.replace('"', "'"),
        valid_line.replace("distance", "Distance"),
        f" {valid_line}\t",
    ]
    timestamps = [
        "2025-03-09",
        "2025-03-09 01:00:00",
        "2025-03-09T01:00:00Z",
        "2025-02-30T01:00:00",
    ]
    timestamps += [
        "2025-03-09T24:00:00",
        "2025-03-09T01:00:00.1234567",
        "2025-03-09T00:00:00.5",
        "2025-3-9T1:00:00",
    ]
    lines += [
        (START_TIME, text)
        for text in edge_cases + [make_event_line(ts) for ts in timestamps]
    ]
    received_at = START_TIME
    for _ in range(100):
        received_at += rng.choice(
            [
                timedelta(0),
                timedelta(seconds=30),
                ten_minutes - microsecond,
                ten_minutes,
            ]
        )
        lines.append((received_at, valid_line))
    rng.shuffle(lines)
    return [
        {"line_id": line_id, "received_at": ts, "line_text": text}
        for line_id, (ts, text) in enumerate(lines)
    ]


def scoring_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "days_scheduled": rng.choice([0, 2, 3, 60] * 4 + [-1, 61, None]),
            "category_id": rng.choice([1, 41, 100] * 5 + [0, 101, None]),
            "quantity": rng.choice([1, 1000] * 8 + [0, 1001, -(2**31), None]),
            "distance_km": rng.choice(
                [0.0, -0.0, 950.5, 1e300] * 4 + [-0.01, NAN, INF, -INF, None]
            ),
            "shipping_mode": rng.choice(MODES),
        }
        for request_id in range(150)
    ]


def prediction_log(rng: random.Random) -> list[dict]:
    rows = [
        {
            "event_time": START_TIME
            + timedelta(
                seconds=5 * rng.randrange(-20, 700), microseconds=rng.choice([0, 1])
            ),
            "quantity": rng.choice([1, 2, None]),
            "distance_km": rng.choice([0.1, 12.5, 4000.0, NAN, INF, None]),
            "shipping_mode": rng.choice(MODES),
            "late_risk_prediction": rng.choice([0, 1, 1, 2]),
        }
        for _ in range(300)
    ]
    return rows + rows[:20] + [row | {"event_time": None} for row in rows[:30]]


def stats_log(rng: random.Random) -> list[dict]:
    rows, batch_time = [], START_TIME
    for _ in range(160):
        batch_time += timedelta(
            seconds=rng.choice([5, 5, 5, 5, 15, 15.000001, 60, 60, 60.000001, 0.25])
        )
        for mode in ["First Class", None, *rng.sample(MODES, 2)]:
            document = {
                "shipping_mode": mode,
                "avg_risk": rng.choice([1.0, 0.75, 0.6] * 4 + [0.5, 0.0]),
                "avg_distance": rng.choice([10.5, 2000.0, NAN, -INF, None]),
                "order_count": rng.choice([0, 1, 3, 40]),
                "batch_time": batch_time,
            }
            rows += [document] * rng.choice([1, 1, 1, 2])
    rows += [rows[400] | {"order_count": count} for count in range(130)]
    rows += [
        row | {"avg_risk": risk} for row, risk in zip(rows[:12], [NAN, INF, -INF] * 4)
    ]
    rng.shuffle(rows)
    return [{"doc_id": f"{i:024x}"} | row for i, row in enumerate(rows)]
