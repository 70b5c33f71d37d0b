"""Table comparison helpers and plain-Python reference implementations for verifying Spark results."""

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import union_sides
from tests.samples import SCHEMAS, read_table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple, np.ndarray))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return sorted(map(_sort_key, value), key=lambda part: part[0] == "float") or [
            "empty"
        ]
    return (
        ["float", f"{value + 0.0:.5f}"]
        if isinstance(value, float)
        else ["exact", repr(value)]
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def rows_of(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as nested tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return sorted(map(_normalize_value, rows), key=lambda row: repr(_sort_key(row)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats within `tolerance`."""
    actual, expected = rows_of(actual), rows_of(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of the reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def number(text: str | None) -> float | None:
    """Parse a rating string, returning None if it is not a plain decimal number."""
    return (
        float(text)
        if text and re.fullmatch(r"-?[0-9]+([.][0-9]+)?", text.strip(" "))
        else None
    )


def usable_history(data_dir: str) -> list[tuple]:
    """Return the historical (user, item, rating) rows that have both ids and a numeric rating."""
    rows = (
        (user, item, number(text))
        for user, item, text in read_table(data_dir, "cleaned_ratings")
    )
    return [row for row in rows if None not in row]


def complete_shop_ratings(data_dir: str) -> list[tuple]:
    """Return the shop's (user, product, rating) rows that contain no nulls."""
    return [row for row in read_table(data_dir, "ratings") if None not in row]


def vectors(data_dir: str, table_name: str) -> dict:
    """Read a factor table into a dict of vectors keyed by id."""
    return {
        key: np.array(features) for key, features in read_table(data_dir, table_name)
    }


def text_hash(text: str) -> str:
    """Return the MD5 hex digest of a string."""
    return hashlib.md5(text.encode()).hexdigest()


def pair_hash(user, item) -> str:
    """Return the hex digest that assigns a user-item pair to a split or fold."""
    return text_hash(f"{user}:{item}:42")


def split_pairs(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Split rows 80/20 into training and test sets by user-item pair hash."""
    train_mask = [pair_hash(*row[:2]) < "cccd" for row in rows]
    return [row for row, flag in zip(rows, train_mask) if flag], [
        row for row, flag in zip(rows, train_mask) if not flag
    ]


def warm_rows(test: list[tuple], train: list[tuple]) -> list[tuple]:
    """Return the test rows whose user and item both appear in the training set."""
    users = {row[0] for row in train}
    items = {row[1] for row in train}
    return [row for row in test if row[0] in users and row[1] in items]


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def swap_user_item(rows: list[tuple]) -> list[tuple]:
    """Convert (user, item, rating) rows to (item, user, rating)."""
    return [(item, user, rating) for user, item, rating in rows]


def solve_ridge(
    rows: list[tuple], fixed_factors: dict, regularization: float = 0.1
) -> dict:
    """Fit a ridge regression vector for each id in the first column, skipping rows whose second id has no vector."""
    factors = {}
    for key, samples in group_by_key(
        (key, (fixed_factors[fixed_id], rating))
        for key, fixed_id, rating in rows
        if fixed_id in fixed_factors
    ).items():
        design, target = (np.array(column) for column in zip(*samples))
        penalty = math.sqrt(regularization * len(samples)) * np.eye(design.shape[1])
        factors[key] = np.linalg.lstsq(
            np.vstack([design, penalty]), np.append(target, np.zeros(len(penalty)))
        )[0]
    return factors


def factors_by_kind(factors_df: DataFrame) -> list[dict]:
    """Collect user and item vectors into two dicts. The first two columns must be `kind` and the id."""
    rows = factors_df.collect()
    by_kind = group_by_key(
        (row.kind == "user", (row[1], np.array(row.features))) for row in rows
    )
    assert len({row[:2] for row in rows}) == len(rows)
    return [dict(by_kind[True]), dict(by_kind[False])]


def collect_factors(model: FactorModel) -> list[dict]:
    """Collect a model's user and item vectors into two dicts keyed by id."""
    return factors_by_kind(union_sides(model.factors))


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-9) -> None:
    """Assert that both dicts have the same ids and that their vectors match within `tolerance`."""
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=0,
        atol=tolerance,
    )


def brute_force_top_k(
    users: dict, items: dict, k: int = 3, seen: Iterable[tuple] = (), decimals: int = 12
) -> list[tuple]:
    """Return each user's top-k (user, position, item, score) rows by scoring every user-item pair not in `seen`."""
    seen = {tuple(row[:2]) for row in seen}
    rows = []
    for user, user_vec in users.items():
        scores = {
            item: math.fsum(user_vec * item_vec)
            for item, item_vec in items.items()
            if (user, item) not in seen
        }
        top_items = sorted(
            scores, key=lambda item: (-round(scores[item], decimals), item)
        )[:k]
        rows += [
            (user, pos, item, scores[item])
            for pos, item in enumerate(top_items, start=1)
        ]
    return rows


def model_error(rows: list[tuple], users: dict, items: dict) -> float:
    """Return the RMSE over the rows whose user and item both have a vector."""
    scorable_rows = [row for row in rows if row[0] in users and row[1] in items]
    return root_mean_square(
        rating - users[user] @ items[item] for user, item, rating in scorable_rows
    )


def spread(rows: list[tuple]) -> float:
    """Return the population standard deviation of the ratings."""
    return float(np.std([row[2] for row in rows]))


def root_mean_square(values: Iterable[float]) -> float:
    """Return the root mean square of the values."""
    return math.sqrt(np.mean(np.square(list(values))))
