"""Builders for small test tables. Data passes through Arrow, so it is independent of system and session time zones."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabtally.schema import TABLE_SCHEMAS, TRIP_FIELDS, parse_column_types

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DEFAULT_LINE = "1,2019-06-01 00:05:00,2019-06-01 00:50:00,2,17.50,2,N,132,230,1,52,0,0.5,10,6.25,0.25,71.5,2.5"


def at(time: str) -> datetime:
    """Parse an ISO string as a UTC timestamp. The date defaults to 2019-06-01 if only a time is given."""
    return datetime.fromisoformat(
        time if "-" in time else f"2019-06-01 {time}"
    ).replace(tzinfo=UTC)


DEFAULT_TRIP = {
    name: {"int": int, "float": float, "string": str, "timestamp": at}[dtype](text)
    for (name, dtype), text in zip(TRIP_FIELDS.items(), DEFAULT_LINE.split(","))
}


def trip(
    pickup: str | datetime = "00:05", minutes: float = 30, **fields: object
) -> dict:
    """Build an airport trip for vendor 1 with two passengers, applying any overrides in `fields`."""
    pickup_ts = at(pickup) if isinstance(pickup, str) else pickup
    return {
        **DEFAULT_TRIP,
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(minutes=minutes),
        **fields,
    }


def line(**fields: object) -> str:
    """Build a CSV line from `DEFAULT_LINE`, applying any overrides in `fields`."""
    return ",".join(
        str(fields.get(name, text))
        for name, text in zip(TRIP_FIELDS, DEFAULT_LINE.split(","))
    )


def as_line(row: Mapping[str, object]) -> str:
    """Serialize a trip as a CSV line."""
    timestamps = {
        name: value.replace(tzinfo=None)
        for name, value in row.items()
        if isinstance(value, datetime)
    }
    return line(**{**row, **timestamps})


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with an input table's schema. The leading ID column defaults to the 1-based row number."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in parse_column_types(TABLE_SCHEMAS[table_name]).items()
        }
    )
    return pa.Table.from_pylist(
        [{schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)], schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], table_name: str = "trips"
) -> DataFrame:
    """Build a DataFrame from `rows` with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "rides.csv"
) -> DataFrame:
    """Build a `trip_lines` DataFrame from the raw lines of a single file."""
    return make_df(
        spark,
        [{"file_name": file_name, "line_text": text} for text in lines],
        "trip_lines",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write each input table to `data_dir` as several Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = table.num_rows // 3 + 1
        for part in range(3):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
