"""Size estimates and partition counts for choosing join strategies and distributing work across the cluster."""

import math

from pyspark import SparkConf
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

BYTES_PER_COMPUTE_TASK = 16 << 20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_gigabytes(settings: SparkConf) -> int:
    """Return the executor memory per task in whole gigabytes (at least 1), or 1 if executor cores are not set."""
    cores = settings.get("spark.executor.cores")
    if cores is None:
        return 1
    n_tasks = int(cores) // int(settings.get("spark.task.cpus", "1"))
    memory = settings.get("spark.executor.memory", "1g").strip().lower()
    digits = memory.rstrip("kmgtb")
    unit = (memory[len(digits) :] or "m")[0]
    return max(1, int(digits) * 1024 ** "bkmgt".index(unit) // n_tasks >> 30)


def partition_count_for_work(
    spark: SparkSession, work: float, work_per_piece: int
) -> int:
    """Return the smallest multiple of the core count that keeps the work per partition within `work_per_piece`."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(work / work_per_piece / cores))


def hash_partition_id(n_pieces: int, *keys: Column | str) -> Column:
    """Return a zero-based partition id computed from the hash of the keys."""
    return F.pmod(F.xxhash64(*keys), n_pieces).cast("int")


def by_piece(rows: DataFrame, piece: str, n_pieces: int) -> GroupedData:
    """Group rows by partition id, assigning ids evenly to tasks; hashing so few values would leave cores idle."""
    return repartition_by_id(rows, piece, n_pieces).groupBy(piece)


def repartition_by_id(rows: DataFrame, piece: str, n_pieces: int) -> DataFrame:
    """Repartition by the partition id column `piece`, using at most the shuffle partition count."""
    return rows.repartitionById(
        min(n_pieces, shuffle_partitions(rows.sparkSession)), piece
    )


def compute_bound_partition_count(rows: DataFrame) -> int:
    """Return a partition count for compute-bound work, where coalescing by size would leave too few tasks."""
    spark = rows.sparkSession
    return min(
        partition_count_for_work(spark, input_bytes(rows), BYTES_PER_COMPUTE_TASK),
        shuffle_partitions(spark),
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`. Runs no job."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(_get_optimized_plan(rows)) <= threshold


def input_bytes(rows: DataFrame) -> int:
    """Return the estimated total size of the DataFrame's source tables. Runs no job."""
    leaves = _get_optimized_plan(rows).collectLeaves()
    return sum(_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _get_optimized_plan(rows: DataFrame):
    """Return the JVM plan whose statistics `explain("cost")` prints; PySpark has no other way to read them."""
    return rows._jdf.queryExecution().optimizedPlan()


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
