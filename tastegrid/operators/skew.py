"""Hot key detection and salting for skewed data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import SEED
from tastegrid.operators.sizing import input_bytes, shuffle_partitions

# A key with more rows than this is considered hot.
HOT_ROWS = 100_000
# Inputs below this size fit in a single task even if every row has the same key.
SALT_ABOVE_BYTES = 8 << 20
_SAMPLED_ROWS_PER_HOT_KEY = 100


def estimate_hot_keys(
    rows: DataFrame, key: str, threshold: int | None = None
) -> DataFrame:
    """Return the keys, including null, whose estimated `n_rows` exceeds `threshold` (default `HOT_ROWS`).

    Counts are estimated from a sample. They affect only how work is distributed, never the results.
    """
    threshold = threshold or HOT_ROWS
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_counts = rows.select(key).sample(fraction, SEED).groupBy(key).count()
    return sample_counts.selectExpr(key, f"count / {fraction}D as n_rows").filter(
        f"n_rows > {threshold}"
    )


@dataclass(frozen=True)
class Salt:
    """Salts the hot values of column `key`; `fan_outs` holds the number of salt buckets for each value."""

    key: str
    fan_outs: DataFrame | None = None

    @classmethod
    def of(cls, facts: DataFrame, key: str) -> "Salt":
        """Build the salt for a fact table. Scans the key column unless the table is small."""
        if input_bytes(facts) <= SALT_ABOVE_BYTES:
            return cls(key)
        n_partitions = shuffle_partitions(facts.sparkSession)
        # Any key outside the top 4 * n_partitions fills less than a quarter of an average partition.
        hot_keys = (
            estimate_hot_keys(facts, key)
            .orderBy(F.desc("n_rows"))
            .limit(4 * n_partitions)
        )
        fan_out_sql = (
            f"int(least(ceil(4 * n_rows / {HOT_ROWS}), {4 * n_partitions})) as _fan_out"
        )
        fan_outs = hot_keys.selectExpr(f"{key} as _hot_value", fan_out_sql).toArrow()
        return cls(
            key,
            facts.sparkSession.createDataFrame(fan_outs) if fan_outs.num_rows else None,
        )

    @property
    def columns(self) -> list[str]:
        """The columns to add to the shuffle key; empty if there are no hot keys."""
        return [] if self.fan_outs is None else ["_salt"]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Salt the fact table by input partition id, so that duplicate rows are also spread across tasks."""
        return self._salted(facts, "spark_partition_id() % coalesce(_fan_out, 1)")

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Salt the dimension side of a join, replicating the rows of hot keys once per salt value."""
        return self._salted(
            dimension, "explode(sequence(0, coalesce(_fan_out, 1) - 1))"
        )

    def _salted(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        if self.fan_outs is None:
            return rows
        joined = rows.join(
            F.broadcast(self.fan_outs), F.expr(f"{self.key} <=> _hot_value"), "left"
        )
        return joined.select(*rows.columns, F.expr(f"{salt_sql} as _salt"))
