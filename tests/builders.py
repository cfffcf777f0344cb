"""Test data builders with defaults, so each test specifies only the relevant values."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac.schema import CAUSES, FLIGHTS_SCHEMA, RAW_COLUMNS

DAY = date(2025, 1, 10)
NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)
HEADER = ",".join(RAW_COLUMNS).upper()

_DEFAULT_FLIGHT_KEY = {
    "fl_date": DAY,
    "op_unique_carrier": "AA",
    "op_carrier_fl_num": 1,
    "origin": "AAA",
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_causes(*minutes: float | None) -> dict:
    return dict(zip(CAUSES, minutes, strict=True))


def make_flight(**overrides) -> dict:
    return {
        **_DEFAULT_FLIGHT_KEY,
        "month": 1,
        "dest": "BBB",
        "cancelled": 0,
        "diverted": 0,
        **overrides,
    }


def make_correction(
    correction_id: int, minute: float, change_type: str | None, **overrides
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "filed_at": at(minute),
        "change_type": change_type,
    }
    return make_flight(**metadata, **overrides)


def message(
    message_id: int, event_type: str | None, minute: float = 0, **overrides
) -> dict:
    timestamps = {"event_time": at(minute), "sent_at": at(minute)}
    return {
        **_DEFAULT_FLIGHT_KEY,
        "message_id": message_id,
        "event_type": event_type,
        **timestamps,
        **overrides,
    }


def make_raw_line(**overrides: str) -> str:
    defaults = {
        "month": "1",
        "op_unique_carrier": "AA",
        "cancelled": "0.00",
        "diverted": "0.00",
    }
    return ",".join({**defaults, **overrides}.get(name, "") for name in RAW_COLUMNS)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = FLIGHTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def list_part_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def read_part_lines(folder: Path | str) -> list[str]:
    return [
        line
        for part in list_part_files(folder)
        for line in part.read_text().splitlines()
    ]
