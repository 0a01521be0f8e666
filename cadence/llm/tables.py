"""Reading input tables and writing steps that later steps read again."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a folder of its own; a cluster must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="cadence-shared-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder if urlparse(folder).scheme else f"file://{folder}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def write_step(frame: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    What follows survives lost executors without computing the frame again, and plans with its real size. With
    ``free_shuffles`` Spark drops the frame's shuffle files as soon as it is written, not at some later collection.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "step")
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def share_file(spark: SparkSession, purpose: str, data: bytes) -> str:
    """Write ``data`` to a file in the shared folder, from which each machine fetches its own copy once.

    Returns the name by which ``SparkFiles.get`` finds the copy in a task.
    """
    path = new_folder(spark, purpose)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def map_rows(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """``mapInArrow`` for frames with any column names, such as ones with dots, which Spark would read as fields."""
    names, plain = frame.columns, [f"c{k}" for k in range(len(frame.columns))]
    returned = T.StructType([T.StructField(f"c{k}", field.dataType) for k, field in enumerate(schema.fields)])

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batch.rename_columns(names) for batch in batches):
            yield batch.rename_columns(returned.names)
    return frame.toDF(*plain).mapInArrow(renamed, returned).toDF(*schema.names)


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, or the first of wanted_1, wanted_2, ... that isn't a column of the frame, in any case."""
    taken = {c.lower() for c in frame.columns}
    names = [wanted, *(f"{wanted}_{k}" for k in range(1, len(taken) + 1))]
    return next(name for name in names if name.lower() not in taken)
