"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import TillmarkError
from tillmark.sources.files import FileSystem


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise TillmarkError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/tillmark-{label}-{uuid.uuid4().hex}"


class Scratch:
    """A per-job temporary folder on shared storage, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage and providing size statistics."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        FileSystem(self._spark, self._folder).delete(self._folder)
