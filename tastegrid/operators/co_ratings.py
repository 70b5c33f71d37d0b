"""Exact, skew-tolerant top-k item neighbors by Jaccard similarity of their raters.

Each task is assigned a set of items, its *anchors*. It receives one copy of each of their raters' items, counts the
anchors' co-occurrences with these *partners*, and returns only the top-k candidates. An item is shuffled as a four-byte
index, its `place` when sorted by rater count and then id, so that a task can hold many items and each user is
replicated to few tasks. Two techniques bound the work per task:

- An item with too many raters for one task is flagged `is_shared`, and a regular Spark aggregation counts its partners.
- A very active user's items can be pruned. Consider two items that share only such users, and the least active of those
  users. Any item of that user with the same more active raters, and fewer raters overall, is at least as similar. So
  the rarest few items of each such equivalence class can serve as its *representatives*. A user for whom this saves
  most of the work is a *hub*, and the hubs shared by a candidate pair are looked up instead of counted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.arrays import (
    top_k_per_group,
    flatten_lists,
    list_parent_indices,
    positions_in_runs,
    concat_ranges,
    run_starts,
)
from tastegrid.operators import baskets
from tastegrid.operators.joins import join_dimensions, truly_sized
from tastegrid.operators.packing import by_piece
from tastegrid.operators.ranking import add_global_row_number, top_per_group
from tastegrid.operators.sizing import partition_count_for_work
from tastegrid.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Per-task limits on the four-byte partners held in memory and on the anchor-partner co-occurrences processed.
PARTNERS_PER_TASK = 32_000_000
COOCCURRENCES_PER_TASK = 300_000_000
# A hub's representatives make up at most this fraction of their items.
HUB_SHARE = 0.25
_COOCCURRENCES_PER_BATCH = 1 << 17
# Memory cost of an anchor and of a partner rated by hubs, relative to a regular partner.
_ANCHOR_WEIGHT = 8
_HUB_PARTNER_WEIGHT = 16

_HUB_COLUMNS = ("place", "n_hubs", "hubs_hash")
_COUNTS_SCHEMA = "place int, other_place int, n_both bigint, n_direct bigint"


class CoRatings:
    """Distinct pairs materialized as `links`, with the user's `user_no` and `n_items` and item's `item_no` and `place`.

    `users` and `items` map the surrogate keys back to ids. Item keys are assigned in id order.
    """

    def __init__(self, pairs: DataFrame):
        users = pairs.groupBy("user_id").agg(F.count("*").alias("n_items"))
        users, totals = materialize_with_metrics(
            users.withColumn("user_no", F.monotonically_increasing_id()),
            n_pairs=F.expr("coalesce(sum(n_items), 0)"),
        )
        items = add_global_row_number(
            pairs.groupBy("item_id").agg(F.count("*").alias("n_users")),
            ["item_id"],
            "item_no",
        )
        self._placed = add_global_row_number(
            items, ["n_users", "item_no"], "place"
        ).withColumn("place", F.expr("int(place)"))
        self.n_pairs = totals["n_pairs"]
        self.users = users.select("user_no", "user_id")
        self.items = items.select("item_no", "item_id")
        dimensions = {"item_id": self._placed.drop("n_users"), "user_id": users}
        self.links = materialize(join_dimensions(pairs, dimensions).drop(*dimensions))

    def closest_items(self, k: int) -> DataFrame:
        """Return the `k` most similar `other_no` for each `item_no`, with `pos`, `n_shared` and `similarity`."""
        hubs, representatives = self._hubs(k)
        links = join_dimensions(
            self.links.select("user_no", "n_items", "place"), {"user_no": hubs}, "left"
        ).selectExpr(
            "*",
            "n_stand_ins is not null as is_hub",
            "coalesce(n_stand_ins, n_items) as n_partners",
        )
        item_hubs = (
            links.filter("is_hub")
            .groupBy("place")
            .agg(F.expr("sort_array(collect_list(user_no)) as hubs"))
        )
        item_hubs, n_hub_items = materialize_with_count(item_hubs)
        weight = _HUB_PARTNER_WEIGHT if n_hub_items else 1
        n_tasks = _task_count(links, weight)
        skew_flags = links.groupBy("place").agg(
            (4 * weight * F.sum("n_partners") > PARTNERS_PER_TASK).alias("is_shared")
        )
        hub_stats = item_hubs.selectExpr(
            "place", "size(hubs) as n_hubs", "xxhash64(hubs) as hubs_hash"
        )
        skew_info = materialize(
            skew_flags.filter("is_shared").join(hub_stats, "place", "full")
        )
        enriched = join_dimensions(links, {"place": skew_info}, "left").fillna(
            {"is_shared": False, "n_hubs": 0, "hubs_hash": 0}
        )
        counts = _count_shared_raters(
            enriched,
            representatives if n_hub_items else None,
            n_tasks,
            _Judge.of(self._placed, k),
        )

        item_dim = truly_sized(
            self._placed.select("place", "item_no").join(item_hubs, "place", "left")
        )
        candidates = join_dimensions(
            counts,
            {
                "other_place": item_dim.toDF("other_place", "other_no", "other_hubs"),
                "place": item_dim,
            },
        )
        n_shared = F.expr(
            "n_direct + coalesce(array_size(array_intersect(hubs, other_hubs)), 0)"
        ).alias("n_shared")
        similarity = (n_shared / (F.col("n_both") - n_shared)).alias("similarity")
        scored = candidates.select("item_no", "other_no", n_shared, similarity)
        return materialize(
            top_per_group(scored, ["item_no"], [F.desc("similarity"), "other_no"], k)
        )

    def _hubs(self, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the hubs with their representative count (`n_stand_ins`), and all very active users' representatives.

        Very active users have more items than the square root of the pair count, which also bounds their number.
        """
        active_links = self.links.filter(F.col("n_items") > math.isqrt(self.n_pairs))
        activity_window = Window.partitionBy("item_no").orderBy(
            F.desc("n_items"), "user_no"
        )
        hashed_links = active_links.withColumn(
            "raters_hash", F.bit_xor(F.xxhash64("user_no")).over(activity_window)
        )
        # Keep k + 1 per class, since an item cannot be its own neighbor.
        representatives = materialize(
            top_per_group(hashed_links, ["user_no", "raters_hash"], ["place"], k + 1)
        )
        counts = representatives.groupBy("user_no", "n_items").agg(
            F.count("*").alias("n_stand_ins")
        )
        hubs = counts.filter(F.col("n_stand_ins") <= HUB_SHARE * F.col("n_items")).drop(
            "n_items"
        )
        return materialize(hubs), representatives.select("user_no", "place")


def _task_count(links: DataFrame, weight: int) -> int:
    """Return the fewest tasks within both limits. A user's partners are replicated to each task with their items."""
    spark = links.sparkSession
    choices = [
        spark.sparkContext.defaultParallelism << doublings for doublings in range(20)
    ]
    memory_exprs = (
        f"{weight} * n_partners / greatest(n_items, {tasks}) + {_ANCHOR_WEIGHT} / {tasks}"
        for tasks in choices
    )
    sum_exprs = (
        f"coalesce(sum(count * ({expr})), 0)"
        for expr in ("double(n_partners)", *memory_exprs)
    )
    n_cooccurrences, *task_sizes = (
        links.groupBy("n_items", "n_partners").count().selectExpr(*sum_exprs).first()
    )
    min_tasks = next(
        (
            n_tasks
            for n_tasks, size in zip(choices, task_sizes)
            if size <= PARTNERS_PER_TASK
        ),
        choices[-1],
    )
    return max(
        min_tasks,
        partition_count_for_work(spark, n_cooccurrences, COOCCURRENCES_PER_TASK),
    )


def _count_shared_raters(
    links: DataFrame,
    representatives: DataFrame | None,
    n_tasks: int,
    selector: "_Judge",
) -> DataFrame:
    """Return each candidate pair's shared non-hub rater count (`n_direct`) and summed rater counts (`n_both`)."""
    task = F.when(~F.col("is_shared"), F.col("place") % n_tasks)
    links = links.withColumns({"n_items": F.col("n_partners"), "task": task})
    fields, hub_exprs = ["place"], []
    if representatives is not None:
        fields = _HUB_COLUMNS
        hub_exprs = [
            f"filter({items}, x -> x.n_hubs > 0) as {items}_traits"
            for items in ("anchors", "basket")
        ]
    has_one_basket = ~F.col("is_hub") & (F.col("n_items") <= baskets.ITEMS_PER_BASKET)
    task_rows = _build_task_rows_from_basket(
        links.filter(has_one_basket), n_tasks, fields
    )
    task_rows = task_rows.unionByName(
        _build_task_rows_by_join(links.filter(~has_one_basket), representatives, fields)
    )

    assigned = task_rows.filter("task is not null")
    assigned = assigned.selectExpr(
        "task",
        "is_hub",
        "anchors.place as anchors",
        "basket.place as basket",
        *hub_exprs,
    )
    counts = by_piece(assigned, "task", n_tasks).applyInArrow(
        lambda rows: selector.among_visits(rows), _COUNTS_SCHEMA
    )

    hot_pairs = task_rows.filter("task is null").selectExpr(
        "is_hub", "basket", "explode(anchors) as anchor"
    )
    hot_pairs = hot_pairs.selectExpr("is_hub", "anchor", "explode(basket) as partner")
    group_keys = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("anchor", "partner")
        for name in fields
    ]
    hot_counts = hot_pairs.groupBy(*group_keys).agg(
        F.count_if(~F.col("is_hub")).alias("n_direct")
    )
    return materialize(
        counts.unionByName(hot_counts.mapInArrow(selector.among_counts, _COUNTS_SCHEMA))
    )


def _build_task_rows_from_basket(
    links: DataFrame, n_tasks: int, fields: Sequence[str]
) -> DataFrame:
    """Build one row per user and task. The `anchors` are filtered from the `basket` to avoid a separate shuffle."""
    per_user = links.groupBy("user_no", "is_hub").agg(
        F.collect_list(F.struct(*fields)).alias("basket"),
        F.expr("collect_list(if(is_shared, place, null)) as shared"),
    )
    tasks = f"transform(basket, x -> if(array_contains(shared, x.place), null, x.place % {n_tasks})) as tasks"
    task_rows = per_user.selectExpr("is_hub", "basket", tasks).selectExpr(
        "*", "explode(array_distinct(tasks)) as task"
    )
    return task_rows.selectExpr(
        "task",
        "is_hub",
        "filter(basket, (x, i) -> tasks[i] <=> task) as anchors",
        "basket",
    )


def _build_task_rows_by_join(
    links: DataFrame, representatives: DataFrame | None, fields: Sequence[str]
) -> DataFrame:
    """Build one row per user, task and `basket` of partners, with the user's `anchors` in that task."""
    partners = links
    if representatives is not None:
        hub_partners = links.filter("is_hub").join(
            representatives, representatives.columns, "left_semi"
        )
        partners = links.filter("not is_hub").unionByName(hub_partners)
    by_task = links.groupBy("task", "user_no", "n_items", "is_hub")
    anchors = by_task.agg(F.collect_list(F.struct(*fields)).alias("anchors"))
    by_user = (df.withColumnRenamed("user_no", "user_id") for df in (anchors, partners))
    return baskets.beside_baskets(*by_user, *fields).select(
        "task", "is_hub", "anchors", "basket"
    )


@dataclass(frozen=True)
class _Judge:
    """Selects the top-`k` candidate pairs. Items from `first_places[i]` to the next boundary have `n_users[i]` raters."""

    k: int
    first_places: np.ndarray
    n_users: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, k: int) -> "_Judge":
        """Build a selector from the distinct rater counts, which are safe to collect: at most sqrt(2 * n_pairs)."""
        boundaries = (
            items.groupBy("n_users")
            .agg(F.min("place").alias("place"))
            .toArrow()
            .sort_by("place")
        )
        return cls(
            k, np.asarray(boundaries["place"]), np.asarray(boundaries["n_users"])
        )

    def among_visits(self, task_rows: pa.Table) -> pa.Table:
        """Return the candidate pairs for a task's anchors. `task_rows` must contain every row for those anchors."""
        hub_stats = _HubTraits.of(task_rows)
        batches = _iter_cooccurrences(task_rows, hub_stats, self.k)
        candidates = (
            self._contenders(*batch, hub_stats.at(batch[0]), hub_stats.at(batch[1]))
            for batch in batches
        )
        return pa.concat_tables(candidates).combine_chunks()

    def among_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidates within each batch of fully aggregated pair counts."""
        for batch in batches:
            pairs = batch.sort_by(
                [("anchor_place", "ascending"), ("partner_place", "ascending")]
            )
            columns = {
                name: np.asarray(pairs[name], np.int64) for name in pairs.column_names
            }
            zeros = np.zeros(len(pairs), np.int64)
            (item, *item_hubs), (other, *other_hubs) = (
                [columns.get(f"{side}_{name}", zeros) for name in _HUB_COLUMNS]
                for side in ("anchor", "partner")
            )
            yield from self._contenders(
                item, other, columns["n_direct"], item_hubs, other_hubs
            ).to_batches()

    def _raters(self, item_indices: np.ndarray) -> np.ndarray:
        return self.n_users[
            np.searchsorted(self.first_places, item_indices, side="right") - 1
        ]

    def _contenders(
        self,
        item: np.ndarray,
        other: np.ndarray,
        n_direct: np.ndarray,
        item_hubs: Sequence,
        other_hubs: Sequence,
    ) -> pa.Table:
        """Prune pairs that cannot reach the anchor's top `k` for any hub overlap. Pairs must be sorted by `place`."""
        (n_hubs, hubs_hash), (n_other_hubs, other_hash), n_other = (
            item_hubs,
            other_hubs,
            self._raters(other),
        )
        n_both = self._raters(item) + n_other
        min_shared = n_direct + n_hubs * (hubs_hash == other_hash)
        max_shared = n_direct + np.minimum(n_hubs, n_other_hubs)
        is_other = item != other
        lower_bound = is_other * min_shared / (n_both - min_shared)
        upper_bound = max_shared / (n_both - max_shared)

        anchor = np.cumsum(np.diff(item, prepend=item[:1]) != 0)
        top_k = top_k_per_group(anchor, lower_bound, other, self.k)
        kth = top_k[positions_in_runs(anchor[top_k]) == self.k - 1]
        thresholds = np.full(anchor.max(initial=0) + 1, -1.0)
        thresholds[anchor[kth]] = lower_bound[kth]
        threshold = thresholds[anchor]
        # `place` order matches id order only among items with the same rater count, so only those can break ties here.
        n_ahead = np.cumsum(lower_bound >= threshold) - (lower_bound >= threshold)
        n_ahead -= n_ahead[
            np.arange(len(item))
            - positions_in_runs(anchor * (n_other.max(initial=0) + 1) + n_other)
        ]

        is_candidate = is_other & (
            (upper_bound > threshold) | (upper_bound == threshold) & (n_ahead < self.k)
        )
        columns = {
            "place": item.astype(np.int32),
            "other_place": other.astype(np.int32),
        }
        columns |= {"n_both": n_both, "n_direct": n_direct}
        return pa.table(
            {name: values[is_candidate] for name, values in columns.items()}
        )


@dataclass(frozen=True)
class _HubTraits:
    """Hub count and hash lookup for the sorted `places` rated by hubs. All others map to a final sentinel of zeros."""

    places: np.ndarray
    n_hubs: np.ndarray
    hubs_hash: np.ndarray

    @classmethod
    def of(cls, task_rows: pa.Table) -> "_HubTraits":
        flattened = [
            pc.list_flatten(task_rows[name])
            for name in task_rows.column_names
            if name.endswith("_traits")
        ]
        columns = [
            np.concatenate(
                [*(pc.struct_field(entries, name) for entries in flattened), [sentinel]]
            )
            for name, sentinel in zip(_HUB_COLUMNS, (np.iinfo(np.int64).max, 0, 0))
        ]
        first_indices = np.unique(columns[0], return_index=True)[1]
        return cls(*(values[first_indices] for values in columns))

    def at(self, item_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.places, item_indices)
        row[self.places[row] != item_indices] = -1
        return self.n_hubs[row], self.hubs_hash[row]


def _iter_cooccurrences(
    task_rows: pa.Table, hub_stats: _HubTraits, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted batches of (anchor, partner, `n_direct`) co-occurrences, never splitting an anchor across batches.

    A partner that co-occurs only once with an anchor without hubs is dropped if `k` others have a lower `place`.
    """
    partners = task_rows["basket"].combine_chunks()
    sizes = np.diff(partners.offsets)
    is_direct = ~np.asarray(task_rows["is_hub"])
    by_anchor = flatten_lists(task_rows["anchors"]).astype(
        np.int64
    ) << 32 | list_parent_indices(task_rows["anchors"])
    by_anchor.sort()
    row_indices = by_anchor.astype(np.int32)
    starts = run_starts(by_anchor >> 32)
    n_cooccurrences = np.add.reduceat(sizes[row_indices], starts, dtype=np.int64)
    split_points = starts[
        run_starts(
            (np.cumsum(n_cooccurrences) - n_cooccurrences) // _COOCCURRENCES_PER_BATCH
        )
    ][1:]

    for anchors, batch_rows in zip(
        np.split(by_anchor, split_points), np.split(row_indices, split_points)
    ):
        # The lowest bit flags non-hub co-occurrences, so that a single sort is enough to group and count them.
        keys = np.repeat(
            anchors - batch_rows + is_direct[batch_rows], sizes[batch_rows]
        )
        keys += flatten_lists(partners.take(batch_rows)).view(np.uint32) << 1
        keys.sort()
        offsets = np.append(run_starts(keys >> 1), len(keys))
        is_candidate = np.diff(offsets) > 1
        items = anchors[run_starts(anchors >> 32)] >> 32
        start, stop = (
            np.searchsorted(offsets, np.searchsorted(keys, bound << 32))
            for bound in (items, items + 1)
        )
        is_candidate[
            concat_ranges(
                start,
                np.where(
                    hub_stats.at(items)[0],
                    stop - start,
                    np.minimum(stop - start, k + 1),
                ),
            )
        ] = True
        candidates = np.flatnonzero(is_candidate)
        pairs = keys[offsets[candidates]]
        yield pairs >> 32, (pairs & 0xFFFFFFFF) >> 1, offsets[
            candidates + 1
        ] - np.searchsorted(keys, pairs | 1)
