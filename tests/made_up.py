"""Small test datasets that cover edge cases. All traffic, names and addresses are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowlens.schema import (
    ARCHIVE_SCHEMA,
    FLOAT_COLUMNS,
    FLOW_COLUMNS,
    FLOW_FIELDS,
    LISTING_SCHEMA,
    REPORT_SCHEMA,
    REVIEW_SCHEMA,
)

HEADER = ",".join(field.header for field in FLOW_FIELDS)
START_TIME = datetime(2030, 1, 30, 22, tzinfo=UTC)

PATHS = (
    *["Benign/chat_TCP.csv"] * 9,
    *["Malware/bot_TCP.csv"] * 5,
    "Malware/chat_TCP.csv",
    "Malware/bot_UDP.csv",
    "Benign/Zebra+ 100%25_TCP.csv",
    "Benign/música_TCP.csv",
    "Benign/_TCP.csv",
    "Misc/x_TCP.csv",
    "OldMalware/x_TCP.csv",
    "Benign/plain.csv",
    "Benign/.hidden_TCP.csv",
    "Benign/deep/y_TCP.csv",
    "Benign/upper_TCP.CSV",
    "top_TCP.csv",
)
EDGE_CASE_ADDRESSES = (
    None,
    "",
    "host.example",
    " 10.0.0.1",
    "01.2.3.4",
    "2001:DB8::1",
    "fe80::1%lan0",
)
EDGE_CASE_FLOATS = (None, math.nan, math.inf, -math.inf, -0.0, 0.0, -1.5, 1e30)

_ARROW_TYPES = {"bigint": "int64", "timestamp": pa.timestamp("us", "UTC")}


def make_flow(rng: random.Random, malware: bool = False) -> dict:
    """Generate a flow. Values overlap across classes, often repeat, and may be edge cases."""
    sent = rng.randint(1, 9) + 4 * malware
    received = rng.randint(0, 6)
    flow = {
        "address_a": f"10.0.0.{rng.randint(1, 9)}",
        "port_a": rng.randint(49152, 49200),
        "address_b": f"198.51.100.{rng.randint(1, 20) + 10 * malware}",
        "port_b": rng.choice((80, 443, 443, 6667 if malware else 8080)),
        "packets": sent + received,
        "bytes": 60 * sent + 2**33 * received,
        "packets_ab": sent,
        "bytes_ab": 60 * sent,
        "packets_ba": received,
        "bytes_ba": 7,
    } | {name: round(rng.expovariate(0.1), 2) for name in FLOAT_COLUMNS}
    if rng.random() < 0.1:
        flow[rng.choice(("address_a", "address_b"))] = rng.choice(EDGE_CASE_ADDRESSES)
    if rng.random() < 0.1:
        flow[rng.choice(FLOAT_COLUMNS)] = rng.choice(EDGE_CASE_FLOATS)
    return flow


def make_archive(n_flows: int = 450) -> list[dict]:
    """Generate skewed flows: a third share one file; a third are duplicates with mixed labels."""
    rng = random.Random(1)
    duplicate_flow = make_flow(rng)
    row_numbers = rng.sample(range(-5, 5000), n_flows)
    rows = []
    for i, row_no in enumerate(row_numbers):
        path = rng.choice(PATHS)
        flow = duplicate_flow if i % 3 == 0 else make_flow(rng, path.startswith("M"))
        rows.append(
            {"flow_id": 2**60 - 3 * i, "source_file": path, "row_no": row_no} | flow
        )
    return rows


def reports(n_reports: int = 150) -> list[dict]:
    """Generate reports with duplicates and tied or null timestamps, a third in one conversation."""
    rng, rows = random.Random(2), []
    for report_id in range(n_reports):
        seen_at = START_TIME + timedelta(minutes=30 * rng.randrange(120))
        rows.append(
            {
                "report_id": report_id,
                "conversation_id": (
                    0 if report_id % 3 == 0 else rng.randrange(-20, 40) << 21
                ),
                "sensor": rng.choice(("tap-1", "Tap-1", "tap 2")),
                "protocol": rng.choice(("TCP", "TCP", "TCP", "UDP", "tcp", None)),
                "seen_at": None if rng.random() < 0.1 else seen_at,
                "received_at": seen_at + timedelta(hours=rng.choice((0, 0, 30))),
            }
            | make_flow(rng, rng.random() < 0.4)
        )
    return rows + rng.choices(rows, k=n_reports // 5)


def make_reviews(n_reviews: int = 90) -> list[dict]:
    rng = random.Random(3)
    return [
        {
            "review_id": review_id,
            "conversation_id": rng.randrange(-25, 45) << 21,
            "verdict": rng.choice((0.0, 0.0, 0.0, -0.0, 1.0, 0.5, math.nan, None)),
            "reviewed_at": START_TIME + timedelta(days=rng.randrange(4)),
        }
        for review_id in range(n_reviews)
    ]


def format_csv_line(flow: dict, **overrides: str) -> str:
    fields = {name: "" if flow[name] is None else flow[name] for name in FLOW_COLUMNS}
    return ",".join(map(str, (fields | overrides).values()))


def make_csv_files(flows: list[dict]) -> dict[str, list[str]]:
    """Return the CSV data lines for each source file, ordered by row number."""
    lines_by_file = {}
    for row in sorted(flows, key=lambda row: row["row_no"]):
        lines_by_file.setdefault(row["source_file"], []).append(format_csv_line(row))
    return lines_by_file


def write_csv(
    root: Path, path: str, lines: Iterable[str], header: str = HEADER
) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(
        "".join(f"{line}\n" for line in (header, *lines)).encode()
    )


def write_parquet(path: Path, rows: list[dict], schema: str) -> None:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_data_folder(folder: Path, flows: list[dict]) -> str:
    listing = [
        {"source_file": path, "modified_at": START_TIME}
        for path in ("Benign/idle.csv", PATHS[0])
    ]
    write_parquet(folder / "flows.parquet", flows, ARCHIVE_SCHEMA)
    write_parquet(folder / "capture_files.parquet", listing, LISTING_SCHEMA)
    write_parquet(folder / "sensor_flows.parquet", reports(), REPORT_SCHEMA)
    write_parquet(folder / "flow_reviews.parquet", make_reviews(), REVIEW_SCHEMA)
    return str(folder)
