"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor and gives the optimizer true sizes.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.sources import files

logger = logging.getLogger(__name__)

_PROCESS_FOLDER = f"tastegrid-scratch-{uuid.uuid4().hex}"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"file://{tempfile.mkdtemp(prefix='tastegrid-')}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job's output directory: `output` if given, otherwise a unique path under the shared directory."""
    output_dir = (
        output
        or f"{shared_folder(spark)}/tastegrid-output/{job_name}-{uuid.uuid4().hex}"
    )
    logger.info("%s writes to %s", job_name, output_dir)
    return output_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the application or enclosing `scratch_scope` exits."""
    scratch_dir = _scope_folder.get()
    if scratch_dir is None:
        scratch_dir = f"{shared_folder(spark)}/{_PROCESS_FOLDER}"
        fs, path = files.resolve_hadoop_path(spark, scratch_dir)
        if not fs.exists(path):
            fs.mkdirs(path)
            fs.deleteOnExit(path)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in long-running jobs."""
    scratch_dir = scratch_path(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def materialize(
    rows: DataFrame, path: str | None = None, **writer_options: str
) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back, so that it is computed only once."""
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.options(**writer_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    path: str | None = None,
    writer_options: Mapping[str, str] | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, path, **(writer_options or {})), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


class RollingCheckpointer:
    """Checkpoints the iterations of a loop, retaining only the latest `keep` checkpoints."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._paths: list[str] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame, which may safely depend on the checkpoint that it evicts."""
        return self.store_measured(rows, n_rows=F.count("*"))[0]

    def store_measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like `store`, but also return the aggregate metrics observed during the write."""
        self._paths.append(scratch_path(rows.sparkSession))
        result = materialize_with_metrics(rows, self._paths[-1], **aggregates)
        if len(self._paths) > self._keep:
            fs, path = files.resolve_hadoop_path(rows.sparkSession, self._paths.pop(0))
            fs.delete(path, True)
        return result


def summary_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side records, ignoring keys that are not in the schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
