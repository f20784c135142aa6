"""Scratch folders on shared storage, so that intermediate data survives executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trialhouse.sources import files

_materialized_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, or else one inside the SQL warehouse.

    On a cluster, a warehouse on a machine's own disk is refused. No setting is changed.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "file:")
    if warehouse_dir.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", sc.master
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/trialhouse-scratch"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the scratch root. It is deleted on application exit."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new folder under the scratch root and delete it when the context exits."""
    folder = _create_temp_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. The files are
    deleted when ``release`` is called or the application exits.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark, "step")
    df.write.parquet(f"{folder.path}/rows", compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files written by ``materialize``. Other DataFrames are ignored.

    Call this only when nothing will read the DataFrames again.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def _create_temp_folder(spark: SparkSession, purpose: str) -> files.TemporaryFolder:
    path = f"{get_scratch_root(spark)}/trialhouse-{purpose}-{uuid.uuid4().hex}"
    return files.TemporaryFolder(spark, path)
