"""Reading documents, storing intermediate tables and running text functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from countersign.session import new_work_folder

#: Text bytes handled at once by the numpy steps; several arrays of eight
#: bytes per text byte are alive at a time.
SLICE_BYTES = 1 << 20
#: Bytes that Spark gathers before it sends rows to Python; each task holds them several times, in Spark and in Python.
BATCH_BYTES = 1 << 22
#: Rows of a narrow table that may be broadcast.
FEW = 1 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let jobs that start inside send rows to Python in batches of ``BATCH_BYTES``, unless the session sets a size itself."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    free = spark.conf.get(setting, None) is None
    if free:
        spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        if free:
            spark.conf.unset(setting)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost, and joins see the table's real size.
    """
    path = new_work_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few(keys: DataFrame) -> DataFrame:
    """Send a narrow table of keys to all tasks if it has at most ``FEW`` rows; a longer one is joined by a shuffle."""
    return F.broadcast(keys) if keys.count() <= FEW else keys


def in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with their ``position`` in the order of some columns, from 0, and the ``part`` of the order they lie in.

    Rows are sorted in ranges; each starts where the rows before it end.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    spread = rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
    spread = stored(spread.withColumns({"part": F.spark_partition_id(), "row": row}), "ordered-rows")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    counts = spread.groupBy("part").count()
    starts = counts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return spread.join(F.broadcast(starts), "part").withColumn("position", F.col("start") + F.col("row")).drop("start", "row")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_or_empty() -> F.Column:
    return F.coalesce(F.col("text"), F.lit(""))


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` text bytes each, one row at least."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets between them; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0]: offsets[-1]], offsets - offsets[0]


def with_text_results(docs: DataFrame, schema: str, compute: Callable[[pa.Array], list]) -> DataFrame:
    """``docs`` with columns of ``schema`` that ``compute`` derives from the ``text`` column, in one narrow pass.

    ``compute`` gets the texts of some rows as an Arrow array and returns one
    array for each new column.  The text itself is dropped from the result.
    """
    # Arrow functions can't take column names with dots, so columns go by number.
    others = [c for c in docs.columns if c != "text"]
    plain = docs.select("text", *(F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(others)))
    new = StructType.fromDDL(schema)
    out = StructType([*plain.schema[1:], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], *map(pa.array, compute(rows.column(0)))], names=out.names)

    return plain.mapInArrow(run, out).toDF(*others, *new.names)


def with_text_values(docs: DataFrame, name: str, returns: str, compute: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with one more column that ``compute`` derives from the ``text`` column; only texts go to Python, and no text comes back."""
    def run(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.concat_arrays([compute(part.column(0)) for part in slices(rows)]) if len(texts) else compute(texts)

    # Optimised as nondeterministic, so that later filters on the column don't compute it a second time.
    return docs.withColumn(name, F.arrow_udf(run, returns).asNondeterministic()("text"))
