"""Builders for small test input datasets. All people, addresses and card numbers are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from patronlens.clock import DEFAULT_AS_OF, month_start
from patronlens.quality.suites import EXPECTED_VALUES
from patronlens.sources import readers
from patronlens.sources.feeds import FEEDS, TEXT, TIMESTAMP, Feed, Field

NOW = DEFAULT_AS_OF

_TABLES = {
    **{feed.name: (feed.table, feed.schema) for feed in FEEDS},
    "files": (readers.LANDING_TABLE, readers.LANDING_SCHEMA),
    "segments": (readers.SEGMENT_TABLE, readers.SEGMENT_SCHEMA),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def write_input_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Append a Parquet file of rows to each named table.

    Omitted columns are null. Omitted tables are created empty if they do not exist yet.
    """
    assert set(rows) <= set(_TABLES)
    for name, (table, ddl) in _TABLES.items():
        table_dir = data_dir / f"{table}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            columns = (column.split() for column in ddl.split(", "))
            schema = pa.schema(
                [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
            )
            # Write to a temporary path and rename, so a running stream never reads a partial file.
            temp_path = table_dir / "_draft"
            pq.write_table(pa.Table.from_pylist(rows.get(name, []), schema), temp_path)
            temp_path.rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(data_dir)


def customer(customer_id: str, **values: object) -> dict:
    defaults = {"email": f"{customer_id}@shop.example", "signup_date": date(2024, 1, 1)}
    return {
        "customer_id": customer_id,
        "_loaded_at": ago(days=400),
        **defaults,
        **values,
    }


def make_order(
    order_id: str, customer_id: str | None, total: int = 100, **values: object
) -> dict:
    defaults = {
        "order_date": ago(days=1),
        "total_amount": Decimal(total),
        "_loaded_at": ago(hours=1),
    }
    return {"order_id": order_id, "customer_id": customer_id, **defaults, **values}


def make_order_item(order_id: str, product_id: str, **values: object) -> dict:
    ids = {"order_item_id": f"{order_id}-{product_id}", "order_id": order_id}
    return {**ids, "product_id": product_id, "quantity": 1, **values}


def make_payment(
    transaction_id: str, customer_id: str | None, at: datetime, **values: object
) -> dict:
    defaults = {
        "transaction_date": at,
        "payment_status": "authorized",
        "_loaded_at": NOW,
    }
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        **defaults,
        **values,
    }


def make_event(
    event_id: str, customer_id: str | None, at: datetime, **values: object
) -> dict:
    defaults = {"session_id": "s1", "event_timestamp": at, "event_type": "page_view"}
    return {"event_id": event_id, "customer_id": customer_id, **defaults, **values}


def delivered(path: str, body: str, arrived_at: datetime = NOW) -> dict:
    return {
        "file_path": path,
        "feed": path.split("/")[0],
        "arrived_at": arrived_at,
        "body": body,
    }


def make_segment(
    segment_id: int, min_value_score: int, max_value_score: int, max_churn_risk: int
) -> dict:
    return {
        "segment_id": segment_id,
        "segment_name": f"Segment {segment_id}",
        "cluster_id": segment_id,
        "value_score_min": min_value_score,
        "value_score_max": max_value_score,
        "churn_risk_max": max_churn_risk,
        "description": "",
        "recommended_action": f"Action {segment_id}",
        "activation_channels": "email| sms|",
    }


_ROW_COUNTS = dict(zip(FEEDS, (160, 300, 600, 700, 1200, 200, 40), strict=True))
_DISTINCT_IDS = {
    "customer_id": 40,
    "order_id": 150,
    "order_item_id": 450,
    "product_id": 20,
    "transaction_id": 500,
    "device_id": 30,
    "event_id": 900,
    "session_id": 12,
    "anonymous_id": 3000,
    "campaign_response_id": 150,
    "campaign_id": 5,
}
_EDGE_CASE_STRINGS = [
    "",
    "élan",
    "mary-jane o'brien",
    "ŁÓDŹ  new_town",
    "a.b/c(d) e",
    "x\ty",
    "折り傘",
    "007",
]
_AMOUNTS = [
    "0",
    "0.01",
    "5",
    "19.99",
    "50",
    "100",
    "200",
    "300",
    "300.01",
    "2500",
    "-20",
    "-600",
]
_WINDOW_BOUNDARIES = [
    *(ago(days=days, hours=hours) for days in (0, 7, 30, 90) for hours in (0, 6)),
    *(ago(days=days) for days in (-2, 1, 14, 31, 37, 60, 181)),
    # A nonexistent local time in the North American daylight saving time (DST) gap.
    datetime(2025, 3, 9, 2, 30),
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    1e-6,
    -1e-6,
    0.9,
    59,
    59.999,
    60,
    1800,
    1800.000001,
    3600,
    3600.000001,
    -7200,
]
_LOAD_TIMES = [
    month_start(NOW, months_back) + timedelta(seconds=offset)
    for months_back in (0, 1, 2, 4, 13)
    for offset in (0, 1e-6)
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with many ties, nulls, unusual strings and window-boundary timestamps."""
    rng = Random(seed)
    tables = {
        feed.name: [_random_row(feed, rng) for _ in range(size)]
        for feed, size in _ROW_COUNTS.items()
    }
    for feed in FEEDS:
        rows = tables[feed.name]
        for source_row in rng.sample(rows, len(rows) // 5):
            field = rng.choice(list(feed.fields.values()))
            rows.append({**source_row, field.name: _random_value(field, rng)})
    tables["files"] = [
        delivered(f"{feed.name}/{i}", _random_file_body(feed, rng), ago(minutes=40 * i))
        for feed in FEEDS
        for i in range(4)
    ]
    segment_bounds = {
        0: (50, 100, 30),
        1: (25, 50, 50),
        3: (0, 25, 50),
        4: (40, 30, 100),
        9: (-5, 35, 20),
    }
    tables["segments"] = [
        make_segment(segment_id, *bounds)
        for segment_id, bounds in segment_bounds.items()
    ]
    return tables


def _random_row(feed: Feed, rng: Random) -> dict:
    return {name: _random_value(field, rng) for name, field in feed.fields.items()}


def _random_value(field: Field, rng: Random) -> object:
    if rng.random() < 0.08:
        return None
    if field.type == TEXT:
        if field.name in _DISTINCT_IDS:
            id_number = rng.randrange(_DISTINCT_IDS[field.name])
            text = f"id{id_number}" if id_number else ""
        else:
            text = rng.choice(
                [*EXPECTED_VALUES.get(field.name, _EDGE_CASE_STRINGS), "", "other"]
            )
        return rng.choice([text, text, text, text.upper(), f" {text}  "])
    if field.name == "_loaded_at":
        return rng.choice(_LOAD_TIMES)
    if field.type == TIMESTAMP:
        return rng.choice(_WINDOW_BOUNDARIES) + timedelta(
            seconds=rng.choice(_OFFSET_SECONDS)
        )
    if field.type == "date":
        return ago(
            days=rng.choice([-3, 30, 31, 180, 181, 365, 366, 8900, 9000, 20000])
        ).date()
    choices = {"boolean": [True, True, False], "int": [-2, 0, 1, 2, 3, 4]}
    return rng.choice(choices.get(field.type) or list(map(Decimal, _AMOUNTS)))


def _random_file_body(feed: Feed, rng: Random) -> str:
    """Generate file content in the feed's format. Fractional seconds make some records invalid."""
    records = [
        {field.name: _random_value(field, rng) for field in feed.delivered}
        for _ in range(rng.randrange(25))
    ]
    if feed.file_format == "json":
        return json.dumps(records, default=str)
    lines = (
        ",".join("N/A" if v is None else str(v) for v in record.values())
        for record in records
    )
    return rng.choice(["\n", "\r\n"]).join(["header", *lines, ""])
