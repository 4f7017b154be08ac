"""Helpers for building test input rows. All plants, servers and tags are synthetic."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from potsync import schemas
from potsync.operators.catalog import TagCatalog
from potsync.sources.tables import INPUT_SCHEMAS, table_location

SERVER = "//HISTORIAN1/"
OTHER_SERVER = "//HISTORIAN2/"

_ingestion_counter = itertools.count(1)


def at(time: str | datetime) -> datetime:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def tag(
    kind: str, pot: int = 1101, plant: str = "AAA", layout: str = "numbered"
) -> str:
    if kind == "i":
        unit = "RECTIF" if layout == "numbered" else "RECTI"
        return f"{plant}1.EL.{unit}.{pot}.IMFC.PV"
    location = (
        f"CU.{pot}" if layout == "numbered" else f"C.{'AB'[pot // 2000]}{pot % 1000:03}"
    )
    sensor = "VCUVE" if kind == "v" else f"ANODE-{kind[-2:]}"
    return f"{plant}1.EL.{location}_{sensor}.PV"


def get_tag_kinds(anodes: int = 20) -> list[str]:
    return [*schemas.ANODE_KINDS[:anodes], "i", "v"]


def plant(code: str = "AAA", **changes) -> dict:
    default_bounds = {
        "default_from_ts": at("2024-01-01"),
        "default_to_ts": at("2024-08-15"),
    }
    default_rules = {"tag_layout": "numbered", "anodes": 20, "min_ym": 202401}
    return {"plant": code, **default_rules, **default_bounds, **changes}


def make_reading(
    tag_name: str, ts: str | datetime, numval: float | None = 4.0, **changes
) -> dict:
    """Build a reading with no arrival delay and the next ingestion sequence number."""
    ingestion_metadata = {"seq": next(_ingestion_counter), "landed_at": at(ts)}
    return {
        "tag": tag_name,
        "ts": at(ts),
        "numval": numval,
        "strval": None,
        **ingestion_metadata,
        **changes,
    }


def second(
    ts: str | datetime, pot: int | None = 1101, plant: str = "AAA", **values
) -> dict:
    ts = at(ts)
    return {
        "ts": ts,
        "plant": plant,
        "pot": pot,
        "ym": ts.year * 100 + ts.month,
        **values,
    }


def make_archive_row(
    tag_name: str, ts: str | datetime, numval: float | None = 4.0
) -> dict:
    ts = at(ts)
    date_parts = {"year": ts.year, "month": ts.month, "day": ts.day}
    return {"tag": tag_name, "ts": ts, "numval": numval, **date_parts}


def to_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, records), schema)


def readings(spark: SparkSession, *records: Mapping) -> DataFrame:
    return frame(spark, schemas.READINGS, records)


def make_pot_seconds_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return frame(spark, schemas.WIDE, records)


def requests(spark: SparkSession, *time_ranges: tuple[str, str]) -> DataFrame:
    """Build one extract request per time range for pot 1101 of plant AAA, with IDs from 0."""
    records = (
        {
            "request_id": n,
            "plant": "AAA",
            "pot": 1101,
            "start_time": at(start),
            "end_time": at(end),
        }
        for n, (start, end) in enumerate(time_ranges)
    )
    return frame(spark, schemas.REQUESTS, records)


def listing(pots: Iterable[tuple[str, int]]) -> list[dict]:
    return [
        {"list_plant": code, "path": SERVER + tag(kind, pot, code)}
        for code, pot in pots
        for kind in get_tag_kinds()
    ]


def catalog(
    spark: SparkSession, pots: list[tuple[str, int]], *extra_tags: str
) -> TagCatalog:
    lines = listing(pots) + [
        {"list_plant": name[:3], "path": SERVER + name} for name in extra_tags
    ]
    plants_df = frame(spark, schemas.PLANTS, [plant(code) for code in dict(pots)])
    return TagCatalog(frame(spark, schemas.TAG_LISTING, lines), plants_df)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])),
            table_location(str(data_dir), name),
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as tuples, or as scalars for a single column, sorted with nulls first."""
    records = [tuple(row) for row in df.select(*columns).collect()]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records
