"""Row factories for the input tables, with defaults for the columns a test does not set."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from filewharf.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 9, tzinfo=timezone.utc)
API_URL = "https://api.git.example"
VOLUME_PATH = "/Volumes/main/docs/landing"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
}


def write_rows(path, table, rows):
    ddl_tokens = SCHEMAS[table].split()
    schema = pa.schema(
        {
            name: _ARROW_TYPES[sql_type.rstrip(",")]
            for name, sql_type in zip(ddl_tokens[::2], ddl_tokens[1::2])
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(tables_dir, **rows):
    for table in SCHEMAS:
        write_rows(f"{tables_dir}/{table}.parquet", table, rows.get(table, []))
    return str(tables_dir)


def read_rows(tables_dir, table):
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def at(**offset):
    return BASE_TIME + timedelta(**offset)


def folder_url(path):
    return f"{API_URL}/repos/team/data/contents{path}"


def file_url(name):
    return f"https://raw.git.example/team/data/{name}"


def make_request_row(request_id, batch_id, path, **others):
    defaults = {
        "volume_path": VOLUME_PATH,
        "kind": "pdf",
        "owner": "team",
        "repo": "data",
        "requested_at": BASE_TIME,
    }
    return {
        "request_id": request_id,
        "batch_id": batch_id,
        "path": path,
        **defaults,
        **others,
    }


def file_entry(name, **others):
    return {"name": name, "type": "file", "download_url": file_url(name), **others}


def make_dir_entry(path):
    return {"name": path, "type": "dir", "url": folder_url(path), "download_url": None}


def make_listing_row(batch_id, path, body, **others):
    body = json.dumps(body) if isinstance(body, (list, dict)) else body
    defaults = {"http_status": 200, "received_at": BASE_TIME}
    return {
        "batch_id": batch_id,
        "listing_url": folder_url(path),
        "body": body,
        **defaults,
        **others,
    }


def make_response_row(batch_id, name, content=b"bytes", **others):
    defaults = {
        "attempt": 1,
        "repo_slug": "team/data",
        "http_status": 200,
        "elapsed_ms": 10,
    }
    timestamps = {
        "started_at": BASE_TIME,
        "logged_at": others.get("started_at", BASE_TIME),
    }
    return {
        "batch_id": batch_id,
        "url": file_url(name),
        "content": content,
        **defaults,
        **timestamps,
        **others,
    }


def make_volume_file_row(name, content, modified_at=BASE_TIME, **others):
    return {
        "path": f"{VOLUME_PATH}/{name}",
        "modified_at": modified_at,
        "length": len(content),
        "content": content,
        **others,
    }


def make_workspace_row(workspace_id, volume, workload="documents"):
    name_parts = dict(
        zip(["catalog_name", "schema_name", "volume_name"], volume.split("/"))
    )
    return {"workspace_id": workspace_id, **name_parts, "workload": workload}
