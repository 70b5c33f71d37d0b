"""Pseudorandom values derived only from row content, so results are deterministic across task retries.

The random generators take and return SQL strings, so they can be nested and used inside SQL lambdas.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
PAIR_BUCKETS = 1 << 16


def pair_bucket(seed: int = SEED) -> Column:
    """Hash each user-item pair to a bucket below `PAIR_BUCKETS`, using four MD5 hex digits for portability."""
    return F.expr(f"int(conv(left({_pair_md5(seed)}, 4), 16, 10))")


def pair_bucket_is_below(threshold: int, seed: int = SEED) -> Column:
    """Check whether `pair_bucket` is below the threshold, at half the cost of computing the bucket."""
    return F.expr(
        f"left({_pair_md5(seed)}, 4) < '{threshold:04x}'"
        if threshold < PAIR_BUCKETS
        else "true"
    )


def row_hash(columns: Sequence[str], seed: int = SEED) -> str:
    """Return SQL for a 64-bit hash of the columns that is sensitive to which of them are null."""
    hash_inputs = (f"`{name}`, isnull(`{name}`)" for name in columns)
    return f"xxhash64({seed}, {', '.join(hash_inputs)})"


def uniform(*hash_inputs: str) -> str:
    """Return SQL for a uniform value in the open interval (0, 1), determined by `hash_inputs`."""
    return f"((shiftrightunsigned(xxhash64({', '.join(hash_inputs)}), 12) + 0.5D) / {1 << 52})"


def md5_uniform(text: str) -> str:
    """Return SQL for a uniform value in [0, 1) that is non-decreasing in the MD5 hash of `text`."""
    return f"(double(conv(left(md5({text}), 8), 16, 10)) / {1 << 32})"


def _pair_md5(seed: int) -> str:
    return f"md5(concat(user_id, ':', item_id, ':{seed}'))"
