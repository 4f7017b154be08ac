"""Schema definitions for the tables that the jobs read and write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
DATE = DateType()
TIME = TimestampNTZType()

# Sensor kinds on a pot, in column order: anode currents, line current, pot voltage.
ANODE_KINDS = [f"iano{number:02}" for number in range(1, 25)]
KINDS = [*ANODE_KINDS, "i", "v"]

POT_KEYS = ["plant", "pot"]
POT_MONTH_KEYS = [*POT_KEYS, "ym"]
POT_SECOND_KEYS = [*POT_MONTH_KEYS, "ts"]
PLANT_DAY_KEYS = ["day", "plant"]
DATE_PARTS = ["year", "month", "day"]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).filter("false")


_SAMPLE_FIELDS = {"tag": TEXT, "ts": TIME, "numval": DOUBLE, "strval": TEXT}
_DATE_FIELDS = dict.fromkeys(DATE_PARTS, INT)
_WIDE_FIELDS = {
    "ts": TIME,
    **dict.fromkeys(KINDS, DOUBLE),
    "plant": TEXT,
    "pot": INT,
    "ym": INT,
}

READINGS = build_schema(seq=LONG, **_SAMPLE_FIELDS, landed_at=TIME)
DATED_READINGS = build_schema(seq=LONG, **_SAMPLE_FIELDS, **_DATE_FIELDS)
SAMPLES = build_schema(**_SAMPLE_FIELDS)
ARCHIVE = build_schema(**_SAMPLE_FIELDS, **_DATE_FIELDS)
WIDE = build_schema(**_WIDE_FIELDS)
STAGED_WIDE = build_schema(append_id=LONG, **_WIDE_FIELDS)
REQUESTED_WIDE = build_schema(request_id=LONG, **_WIDE_FIELDS)
EXPORT_LINES = build_schema(file_name=TEXT, line=TEXT)
PLANTS = build_schema(
    plant=TEXT,
    tag_layout=TEXT,
    anodes=INT,
    min_ym=INT,
    default_from_ts=TIME,
    default_to_ts=TIME,
)
TAG_LISTING = build_schema(list_plant=TEXT, path=TEXT)
BATCH_TAGS = build_schema(
    tag=TEXT, server=TEXT, creationdate=DATE, sample_interval=TEXT
)
REQUESTS = build_schema(
    request_id=LONG, plant=TEXT, pot=INT, start_time=TIME, end_time=TIME
)
INSPECTIONS = build_schema(
    inspection_id=LONG,
    plant=TEXT,
    pot=INT,
    anode=INT,
    start_ts=TIME,
    end_ts=TIME,
    finding=TEXT,
)
