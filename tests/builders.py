"""Builders for small test inputs. All IP addresses, log lines and documents in the tests are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.schemas import LONG, MESSAGE, STORED_ALERT, STORED_REQUEST, STRING, schema
from logweir.sources.datasets import SCHEMAS, table_path

START = datetime(2024, 3, 5)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after START, which is at midnight."""
    return START + timedelta(seconds=seconds)


def log_line(seconds: float = 0, **changes) -> str:
    """Build a log line from valid defaults, overriding the fields in `changes`."""
    fields = {
        "client": "192.0.2.1",
        "time": f"{at(seconds):%d/%b/%Y:%H:%M:%S} +0000",
        "method": "GET",
        "target": "/items/7?color=red",
        "protocol": "HTTP/1.1",
        "status": "200",
        "size": "512",
        "referer": "https://example.com/?q=1",
        "agent": "probe/8.5",
    }
    template = '{client} - - [{time}] "{method} {target} {protocol}" {status} {size} "{referer}" "{agent}"'
    return template.format(**fields | changes)


def request(seconds: float | None = 0, ip: str | None = "192.0.2.1", **changes) -> dict:
    """Build a stored request record without an ID."""
    return {
        "ip_address": ip,
        "request_time": None if seconds is None else at(seconds),
        "http_method": "GET",
        "endpoint": "/",
        "protocol": "HTTP/1.1",
        "status_code": 200,
        "response_size_bytes": 100,
        "referer": "-",
        "user_agent": "probe/8.5",
    } | changes


def make_alert(seconds: float = 0, ip: str = "192.0.2.1", count: int = 101) -> dict:
    """Build a stored alert record without an ID."""
    return {
        "attack_time": at(seconds),
        "ip_address": ip,
        "request_count": count,
        "alert_type": "DDoS_Attack",
    }


def make_message(
    payload: str | bytes | None, offset: int = 0, arrival: float = 0, partition: int = 0
) -> dict:
    """Build a topic message."""
    data = payload.encode() if isinstance(payload, str) else payload
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "broker_time": at(arrival),
        "payload": data,
    }


def with_sequential_ids(rows: list[dict], id_column: str) -> list[dict]:
    """Return `rows` with sequential IDs in `id_column`, starting at 1."""
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, 1)]


def make_arrow_table(rows: list[dict], columns) -> pa.Table:
    """Build an Arrow table from `rows` and a Spark schema. Naive timestamps are interpreted as UTC."""
    return pa.Table.from_pylist(rows, to_arrow_schema(columns))


def make_df(spark, rows: list[dict], columns):
    """Build a DataFrame from `rows`."""
    return spark.createDataFrame(make_arrow_table(rows, columns), columns)


def make_requests_df(spark, rows: list[dict]):
    return make_df(spark, with_sequential_ids(rows, "record_id"), STORED_REQUEST)


def make_alerts_df(spark, rows: list[dict]):
    return make_df(spark, with_sequential_ids(rows, "alert_id"), STORED_ALERT)


def make_messages_df(spark, rows: list[dict]):
    return make_df(spark, rows, MESSAGE)


def make_lines_df(spark, lines: list[str]):
    return make_df(
        spark,
        with_sequential_ids([{"line": line} for line in lines], "line_id"),
        schema(line_id=LONG, line=STRING),
    )


def remove_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(commit.name) for commit in checkpoint_dir.glob("commits/[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def add_parquet_file(directory: Path, rows: list[dict], columns=MESSAGE) -> None:
    """Atomically add a Parquet file to a watched directory."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_file = directory / "_draft"
    pq.write_table(make_arrow_table(rows, columns), temp_file)
    temp_file.rename(directory / f"{len(list(directory.iterdir()))}.parquet")


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table to `data_dir`, split across `files` files, and return the path. Omitted tables are empty."""
    for name, table_schema in SCHEMAS.items():
        for part in range(files):
            add_parquet_file(
                Path(table_path(data_dir, name)),
                tables.get(name, [])[part::files],
                table_schema,
            )
    return str(data_dir)
