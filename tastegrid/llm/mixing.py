"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé 2004).

To upsample a source 2.3 times, every document is included twice, and a third time with probability 0.3. Sampling those
extra copies independently would miss the target due to sampling variance. The cube method's *flight phase* instead moves
the inclusion probabilities randomly to 0 or 1, only in directions that preserve the source's expected word and document
counts. At most two documents per source keep a fractional probability, and the *landing phase* resolves them.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import positions_in_runs
from tastegrid.functions.hashing import SEED
from tastegrid.llm.rows import (
    ROW_KEY,
    join_results,
    select_with_row_key,
    apply_chunked_udf,
    with_struct_fields,
)
from tastegrid.llm.words import VERBATIM, Words, mix
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import add_global_row_number
from tastegrid.operators.sizing import by_piece, hash_partition_id
from tastegrid.sources.workspace import materialize, materialize_with_count

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

DOCUMENTS_PER_SAMPLING_GROUP = 250_000
_MIN_SAMPLING_GROUPS = 32
_CONTENT_COLUMNS = ("text", "source")
_ROUNDING_TOLERANCE = 1e-9


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name, falling back to `default`."""
    entries = (
        F.lit(value)
        for name, weight in weights.items()
        if name is not None
        for value in (name, weight)
    )
    weight_map = F.create_map(*entries).cast("map<string,double>")
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        weight_map[F.col("source")]
    )
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = add_global_row_number(
            sources_df, [F.asc_nulls_last("source")], "place", first=0
        )
        return numbered_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[F.col("place") % len(weights)]
        ).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add `size`, `source_size`, `target` (per source) and `taken` (sampled words, including repeats) to every row.

    Sizes count words delimited by ASCII whitespace. A budget of `share` of all words is allocated to sources by weight.
    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed by weight. All
    documents in a source have the same expected number of copies. They are sampled whole, except for at most one per
    source, which the landing phase truncates to meet the target. The sample depends on the seed and the rows, not on
    their order or partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and are not sampled. Duplicate rows
    all count and are sampled as one unit. Null ids and other columns pass through; empty input returns no rows.
    """
    sizes_df = with_struct_fields(
        select_with_row_key(docs, content=_CONTENT_COLUMNS),
        apply_chunked_udf(_count_words, "size bigint", "text"),
    )
    sizes_df = sizes_df.withColumn("stratum", F.xxhash64("source", F.isnull("source")))
    units_df = sizes_df.groupBy(*ROW_KEY, "source", "stratum", "size").agg(
        F.count("*").alias("n_rows")
    )
    units_df, n_units = materialize_with_count(units_df)
    sources_df = materialize(
        units_df.groupBy("source", "stratum").agg(
            F.expr("sum(size * n_rows) as source_size")
        )
    )
    targets_df = materialize(
        _allocate_targets(materialize(weighting(sources_df)), share, max_repeats)
    )

    expected_copies_df = join_dimensions(
        units_df.drop("source"), {"stratum": targets_df}
    ).withColumns(
        {
            "copies": F.expr(
                f"if(size = 0, 0, least(target / source_size, {max_repeats}))"
            ),
            "draw": F.xxhash64(F.lit(seed), *ROW_KEY),
        }
    )
    n_groups = max(
        _MIN_SAMPLING_GROUPS, math.ceil(n_units / DOCUMENTS_PER_SAMPLING_GROUP)
    )

    def sample_by_group(df: DataFrame, partition_key: str, land: bool) -> DataFrame:
        grouped = by_piece(
            df.withColumn("piece", hash_partition_id(n_groups, partition_key)),
            "piece",
            n_groups,
        )
        return grouped.applyInArrow(
            lambda group: _draw_balanced_sample(group.drop_columns("piece"), land),
            df.schema.toNullable(),
        )

    # The flight phase leaves at most two documents per random group and source, so landing is cheap even for a huge source.
    post_flight_df = materialize(
        sample_by_group(expected_copies_df, "draw", land=False)
    )
    is_resolved = F.col("copies") == F.floor("copies")
    sampled_df = post_flight_df.filter(is_resolved).union(
        sample_by_group(post_flight_df.filter(~is_resolved), "stratum", land=True)
    )
    result_df = sampled_df.selectExpr(
        *ROW_KEY,
        "size",
        "source_size",
        "target",
        "bigint(rint(copies * size)) as taken",
    )
    return join_results(docs, result_df, _CONTENT_COLUMNS)


def expand_mix(plan_df: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per `copy` (1-based). The last copy's `text` may be truncated."""
    copies_df = plan_df.filter("taken > 0").withColumn(
        "copy", F.expr("explode(sequence(1, ceil(taken / size)))")
    )
    words_expr = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"
    truncated_expr = f"array_join(slice({words_expr}, 1, int(taken % size)), ' ')"
    return copies_df.withColumn(
        "text", F.expr(f"if(copy * size <= taken, text, {truncated_expr})")
    )


def _count_words(texts: pa.Array) -> dict:
    return {"size": Words.of(texts, VERBATIM).counts}


def _allocate_targets(
    sources_df: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by water-filling: raise the words per unit weight until the capped targets sum to it."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        totals = sources_df.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(
                F.col("source_size") * share - F.when(is_capped, cap).otherwise(0)
            ).alias("words_left"),
            F.sum(F.when(~is_capped, weight)).alias("weight_left"),
        ).first()
        if totals.n_full <= n_capped or not totals.weight_left:
            return sources_df.select(
                "stratum",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = totals.words_left / totals.weight_left
        n_capped = totals.n_full


def _draw_balanced_sample(units: pa.Table, land: bool) -> pa.Table:
    """Run the flight phase balanced on word and document counts. If `land`, run it again on word counts only."""
    units = units.sort_by([("stratum", "ascending"), ("draw", "ascending")])
    strata, rng_states, sizes, n_rows = (
        np.asarray(units[name]) for name in ("stratum", "draw", "size", "n_rows")
    )
    probs, whole_copies = np.modf(np.asarray(units["copies"]))
    constraints = np.stack([sizes * n_rows, n_rows]).astype(np.float64)
    rng_states = mix(rng_states.view(np.uint64) + np.uint64(land))
    for active_constraints in (
        (constraints, constraints[:1]) if land else (constraints,)
    ):
        _run_flight_phase(probs, active_constraints, strata, rng_states)
    return units.set_column(
        units.schema.get_field_index("copies"), "copies", pa.array(whole_copies + probs)
    )


def _run_flight_phase(
    probs: np.ndarray,
    constraints: np.ndarray,
    strata: np.ndarray,
    rng_states: np.ndarray,
) -> None:
    """Update the inclusion probabilities in place until no stratum has more fractional units than constraints.

    A group with one more unit than constraints has a nontrivial null space (Chauvet and Tillé 2006). All such groups
    step at once, forward or backward to a face of the cube, with probabilities that preserve every expected value.
    """
    group_size = len(constraints) + 1
    while True:
        probs[probs < _ROUNDING_TOLERANCE], probs[probs > 1 - _ROUNDING_TOLERANCE] = (
            0,
            1,
        )
        fractional_units = np.flatnonzero((probs > 0) & (probs < 1))
        group_ends = np.flatnonzero(
            positions_in_runs(strata[fractional_units]) % group_size == group_size - 1
        )
        if not len(group_ends):
            return
        groups = fractional_units[group_ends[:, None] - np.arange(group_size)]
        direction = _null_space_direction(constraints[:, groups])
        forward_step = _max_step_size(probs[groups], direction)
        backward_step = _max_step_size(probs[groups], -direction)
        rng_states[groups[:, 0]] = mix(rng_states[groups[:, 0]] + 1)
        is_forward = rng_states[groups[:, 0]] / 2.0**64 < backward_step / (
            forward_step + backward_step
        )
        probs[groups] += (
            np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )


def _null_space_direction(constraints: np.ndarray) -> np.ndarray:
    """Return a vector for each group that is orthogonal to its one or two constraints."""
    first_constraint = constraints[0]
    pairwise_direction = np.zeros_like(first_constraint)
    pairwise_direction[:, 0], pairwise_direction[:, 1] = (
        first_constraint[:, 1],
        -first_constraint[:, 0],
    )
    if len(constraints) == 1:
        return pairwise_direction
    normal = np.cross(first_constraint, constraints[1])
    return np.where(normal.any(axis=1, keepdims=True), normal, pairwise_direction)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each group's largest step along `direction` that keeps its probabilities within [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
