"""Double-precision arithmetic on array columns.

Expressions are unrolled element by element so that Spark can generate code for them; `zip_with` would be interpreted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-stage codegen emits a sum as a single method. With many more terms, the JVM no longer JIT-compiles it.
_MAX_FUSED_TERMS = 16


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns of length `rank`."""
    return _sum_terms(
        [f"double({left}[{i}]) * double({right}[{i}])" for i in range(rank)]
    )


def squared_distance(left: str, right: str, rank: int) -> Column:
    """Return the squared Euclidean distance between two array columns of length `rank`."""
    return _sum_terms(
        [f"power(double({left}[{i}]) - double({right}[{i}]), 2)" for i in range(rank)]
    )


def norm(vector: str, rank: int) -> Column:
    """Return the L2 norm of an array column."""
    return F.sqrt(dot(vector, vector, rank))


def divide_by_scalar(vector: str, divisor: str, rank: int) -> Column:
    """Divide each element of an array column by a numeric column."""
    return F.expr(
        f"array({', '.join(f'{vector}[{i}] / {divisor}' for i in range(rank))})"
    )


def random_vector(key: str, rank: int, seed: int, signed: bool = False) -> Column:
    """Return a deterministic random vector per key, with norm at most 1: non-negative, or zero-centered if `signed`."""
    elements = (
        f"double(xxhash64({key}, {seed}, {i})) / {2**63 * math.sqrt(rank)!r}D"
        for i in range(rank)
    )
    return F.expr(
        f"array({', '.join(element if signed else f'abs({element})' for element in elements)})"
    )


def _sum_terms(terms: Sequence[str]) -> Column:
    if len(terms) > _MAX_FUSED_TERMS:
        # Adding zero via a higher-order function disables whole-stage codegen, so Spark generates smaller methods.
        terms = [*terms, "aggregate(array(0D), 0D, (zero, unused) -> zero)"]
    return F.expr(_build_balanced_sum(terms))


def _build_balanced_sum(terms: Sequence[str]) -> str:
    """Build the sum as a balanced expression tree to keep it shallow at any rank."""
    middle = len(terms) // 2
    return (
        f"({_build_balanced_sum(terms[:middle])} + {_build_balanced_sum(terms[middle:])})"
        if middle
        else terms[0]
    )
