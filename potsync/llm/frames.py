"""DataFrame and Arrow utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from potsync.session import materialize, scoped_settings

TextBlocks = Iterator[list[bytes]]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files, and read it back."""
    with scoped_settings(df.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize(df, purpose)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already configures a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used in a higher-order function."""
    return transform(array(value), func)[0]


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[Iterator], Iterator[Sequence]],
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` runs once per task. It receives ``input_col`` as Arrow arrays and yields the new
    columns for the same rows in the same order. No other column leaves the JVM.
    """
    limit_arrow_batches(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            arrays = [
                pa.array(c, field.type)
                for c, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    udf_col = arrow_udf(evaluate, output_schema).asNondeterministic()(input_col)
    temp_name = output_schema.names[0]
    return df.withColumn(temp_name, udf_col).withColumns(
        {n: col(temp_name)[n] for n in output_schema.names}
    )


def with_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[TextBlocks], Iterator[Sequence]],
    block_bytes: int = 1 << 20,
    block_rows: int = 4096,
) -> DataFrame:
    """Like ``with_arrow_columns``, but pass ``compute`` blocks of complete texts.

    A block is flushed once it reaches ``block_bytes`` or ``block_rows``.
    """

    def iter_blocks(batches: Iterator[pa.Array]) -> TextBlocks:
        block, size = [], 0
        for batch in batches:
            for text in batch.to_pylist():
                block.append(text)
                size += len(text)
                if size >= block_bytes or len(block) >= block_rows:
                    yield block
                    block, size = [], 0
        if block:
            yield block

    return with_arrow_columns(
        docs, text_bytes(), schema, lambda batches: compute(iter_blocks(batches))
    )
