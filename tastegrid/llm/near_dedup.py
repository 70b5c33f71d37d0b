"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk 2006; Christiani 2019).

Each document gets a small set of *half keys*, and every pair of them is the key of one hash table: 24 half keys
of 4 minhashes give 276 tables from 96 minhashes instead of 2,208. Documents that share a bucket are candidates, and
an edge is added only after an exact comparison of their full shingle sets.

Pairs within a bucket are never enumerated. Identical sets are deduplicated first. Each set is then compared with its
bucket centers, which resolves nearly all candidates. A set that is still in a different connected component than a
bucket's center is an *outlier* of that bucket (`is_stray`). A component and its outliers form a *candidate group*
(`contest`), which is compared in tiles of bounded size that emit only cross-component edges. Each tile compares its
probe side (`is_across`) with its build side (`is_down`). In large groups, shingles exclusive to one component are used
to prune most comparisons up front without losing any edges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.arrays import concat_ranges, run_starts, to_lists, to_vectors
from tastegrid.functions.hashing import uniform
from tastegrid.llm.rows import (
    ROW_KEY,
    join_results,
    key_columns,
    select_with_row_key,
    map_chunks,
    apply_chunked_udf,
    iter_text_chunks,
    with_struct_fields,
)
from tastegrid.llm.words import (
    LOWER_CASED,
    Words,
    mix,
    hash_ngrams,
    truncate_hashes,
    count_hashes_per_row,
)
from tastegrid.operators.graph import find_component_roots
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import top_per_group
from tastegrid.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate number of shingles on each side of a tile. Each text counts as at least `_MIN_NODE_WEIGHT`.
TILE_SIDE = 1 << 17
_MIN_NODE_WEIGHT = 128
_PARITY_BITS = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is 1 in 18,000 exactly at the threshold and negligible at 90% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_half_keys: int = 24
    hashes_per_half_key: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"a shingle needs a word, and a link between 1 and 100 percent: {self}"
            )

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets of this similarity share no bucket (fewer than two half keys match)."""
        match_prob = jaccard**self.hashes_per_half_key
        n_keys = self.n_half_keys
        return (1 - match_prob) ** n_keys + n_keys * match_prob * (1 - match_prob) ** (
            n_keys - 1
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text in a chunk as sorted (row index, hash) arrays."""
        words = Words.of(texts, LOWER_CASED)
        ngram_lengths = np.minimum(words.counts, self.shingle_words)
        n_ngrams = words.counts - np.maximum(ngram_lengths - 1, 0)
        row_indices = np.repeat(np.arange(len(texts)), n_ngrams)
        hashes = hash_ngrams(
            words.hashes(),
            concat_ranges(words.firsts[:-1], n_ngrams),
            ngram_lengths[row_indices],
        )
        return count_hashes_per_row(truncate_hashes(hashes), row_indices)[:2]

    def half_keys(
        self, row_indices: np.ndarray, shingles: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Compute one row of half keys per text from the output of `shingles`. Texts without shingles get zeros."""
        starts = run_starts(row_indices)
        values = shingles.astype(np.uint32)
        n_hashes = self.n_half_keys * self.hashes_per_half_key
        multipliers = (
            mix(np.arange(1, 1 + n_hashes, dtype=np.uint64)).astype(np.uint32) | 1
        )
        keys = np.zeros((n_texts, self.n_half_keys), np.uint64)
        for key_index, key_multipliers in enumerate(
            multipliers.reshape(self.n_half_keys, -1)
        ):
            key = np.full(len(starts), key_index << 32, np.uint64)
            for multiplier in key_multipliers:
                key = mix(key + np.minimum.reduceat(values * multiplier, starts))
            keys[row_indices[starts], key_index] = key
        return keys.view(np.int64)

    def reached(self, n_shared: np.ndarray, n_union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * n_shared >= self.min_percent * n_union


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` (the row has that id).

    Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds its distinct
    n-grams of `shingle_words` words; a shorter text is a single shingle. Two texts are connected if their Jaccard
    similarity is at least `min_percent`. Bucket sizes are not capped.

    A null text, or one without words, has an empty set and matches nothing. Duplicate rows get the same result.
    `component_id` is null only if all ids in the component are null. Other columns pass through; empty input gives
    empty output.
    """
    return join_results(
        docs, _cluster_documents(docs, similarity).dropDuplicates(ROW_KEY)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, deduplicated and with the input schema.

    Full rows are joined only against the keys that have rows to drop, which avoids shuffling them when Spark can
    broadcast those keys.
    """
    key_counts = _cluster_documents(docs, similarity).groupBy(*ROW_KEY, "kept").count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("not kept or count > 1"), n_repeated=F.count_if("kept")
    )
    keyed_docs = docs.select(*key_columns(), F.struct("*")).toDF(*ROW_KEY, "original")
    deduplicated = keyed_docs.join(duplicate_keys, ROW_KEY, "left_anti")
    if metrics["n_repeated"]:
        exact_duplicates = keyed_docs.join(
            duplicate_keys.filter("kept"), ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            top_per_group(exact_duplicates, ROW_KEY, ROW_KEY, 1).drop("pos")
        )
    return deduplicated.select("original.*")


def _cluster_documents(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    schema = "n_shingles bigint, set_digest binary, half_keys array<bigint>"
    hashed_docs = with_struct_fields(
        select_with_row_key(docs, "doc_id"),
        apply_chunked_udf(
            lambda texts: _compute_signatures(texts, similarity), schema, "text"
        ),
    )
    signatures = materialize(hashed_docs.drop("text"))

    representative = F.struct(*ROW_KEY, "n_shingles", "half_keys")
    by_digest = signatures.filter("n_shingles > 0").groupBy("set_digest")
    by_digest = by_digest.agg(
        F.min("doc_id").alias("first_id"), F.min(representative).alias("example")
    )
    distinct_sets = materialize(
        by_digest.selectExpr(
            "set_digest", "first_id", "example.*", "monotonically_increasing_id() node"
        )
    )

    set_roots = distinct_sets.join(
        _find_component_roots(docs, distinct_sets, similarity), "node", "left"
    )
    set_roots = materialize(
        set_roots.selectExpr("set_digest", "first_id", "coalesce(root, node) as root")
    )
    component_ids = materialize(
        set_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    set_components = join_dimensions(set_roots, {"root": component_ids}).select(
        "set_digest", "component_id"
    )
    clustered = join_dimensions(
        signatures.drop("half_keys"), {"set_digest": set_components}, "left"
    )
    clustered = clustered.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return clustered.selectExpr(
        *ROW_KEY, "n_shingles", "component_id", "doc_id <=> component_id as kept"
    )


def _compute_signatures(texts: pa.Array, similarity: SimilaritySettings) -> dict:
    row_indices, shingles = similarity.shingles(texts)
    sizes = np.bincount(row_indices, minlength=len(texts))
    half_keys = similarity.half_keys(row_indices, shingles, len(texts))
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
    ]
    return {
        "n_shingles": sizes,
        "set_digest": digests,
        "half_keys": to_vectors(half_keys),
    }


def _find_component_roots(
    docs: DataFrame, distinct_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the `root` of each `node` with an edge. Nodes share a root exactly when verified edges connect them."""
    candidates = materialize(_find_candidate_nodes(distinct_sets))
    representatives = distinct_sets.join(candidates, "node", "left_semi").select(
        "node", *ROW_KEY
    )
    texts = materialize(
        select_with_row_key(docs)
        .join(representatives, ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    edges = _verify_pairs(
        materialize(_pair_with_bucket_centers(candidates)), texts, similarity
    )
    roots = materialize(find_component_roots(*materialize_with_count(edges)))

    groups = materialize(_build_candidate_groups(candidates, roots))
    # In a dense cluster, the diagonal tiles match nearly every outlier at linear cost, so few need further tiles.
    for build_tiles in (
        _build_diagonal_tiles,
        partial(_build_remaining_tiles, texts=texts, similarity=similarity),
    ):
        tiles, n_rows = materialize_with_count(
            build_tiles(_filter_unresolved_groups(groups))
        )
        if not n_rows:
            break
        by_tile = join_dimensions(tiles, {"node": texts}).groupBy("tile")
        cross_edges = by_tile.applyInArrow(
            lambda tile: _find_cross_component_edges(tile, similarity),
            "source bigint, target bigint",
        )
        root_mapping = materialize(
            find_component_roots(*materialize_with_count(cross_edges))
        )
        roots = materialize(
            _remap_roots(roots, root_mapping, "root").unionByName(
                root_mapping.join(roots, "node", "left_anti")
            )
        )
        groups = _remap_roots(groups, root_mapping, "root", "main_root")
    return roots


def _remap_roots(rows: DataFrame, root_mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the roots in `columns` with the roots of the components they were merged into."""
    joined = join_dimensions(
        rows, {name: root_mapping.toDF(name, f"new_{name}") for name in columns}, "left"
    )
    return joined.withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in columns}
    ).select(*rows.columns)


def _find_candidate_nodes(distinct_sets: DataFrame) -> DataFrame:
    """Return each `node` that may share a bucket, with its shared half keys (`halves`) and a tie-free `centrality`.

    Centrality grows with how often a node's half keys are shared. In a cluster of edited copies, the most central
    node is the one closest to the original.
    """
    node_keys = distinct_sets.select(
        "node", "n_shingles", F.explode("half_keys").alias("half")
    )
    shared_keys = join_dimensions(
        node_keys,
        {"half": materialize(node_keys.groupBy("half").count().filter("count > 1"))},
    )
    centrality = F.expr(f"sum(count) + {uniform('node')} as centrality")
    candidates = shared_keys.groupBy("node", "n_shingles").agg(
        F.collect_list("half").alias("halves"), centrality
    )
    return candidates.filter("size(halves) > 1")


def _pair_with_bucket_centers(candidates: DataFrame) -> DataFrame:
    """Pair each node with its bucket centers (`other`): nodes that are the most central for two of its half keys."""
    node_keys = candidates.selectExpr("node", "centrality", "explode(halves) as half")
    centers = materialize(
        node_keys.groupBy("half").agg(F.max_by("node", "centrality").alias("other"))
    )
    pair_counts = (
        join_dimensions(node_keys, {"half": centers})
        .filter("node != other")
        .groupBy("node", "other")
        .count()
    )
    return pair_counts.filter("count > 1").select("node", "other")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return (`source`, `target`) edges for the pairs whose exact Jaccard similarity meets the threshold."""

    def compare_texts(left: pa.Array, right: pa.Array) -> dict:
        row_indices, shingles = map(
            np.concatenate, zip(similarity.shingles(left), similarity.shingles(right))
        )
        pair_indices, _, counts = count_hashes_per_row(shingles, row_indices)
        n_shared, n_union = (
            np.bincount(rows, minlength=len(left))
            for rows in (pair_indices[counts > 1], pair_indices)
        )
        return {"is_link": similarity.reached(n_shared, n_union)}

    text_pairs = join_dimensions(
        pairs, {"node": texts, "other": texts.toDF("other", "other_text")}
    )
    compared = with_struct_fields(
        text_pairs,
        apply_chunked_udf(compare_texts, "is_link boolean", "text", "other_text"),
    )
    return compared.filter("is_link").selectExpr("node as source", "other as target")


def _build_candidate_groups(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Group the nodes of each component (`main_root`) with the outliers of the buckets whose center it contains.

    Any two nodes that share a bucket but not a component end up in one group, with at least one of them an outlier.
    Half keys that occur in only one component are filtered out before they are paired into buckets.
    """
    node_cols = ["node", "root", "n_shingles", "centrality"]
    with_roots = materialize(
        candidates.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    node_keys = with_roots.selectExpr(*node_cols, "explode(halves) as half")
    is_mixed = F.expr("min(root) != max(root) as is_mixed")
    cross_component_keys = materialize(
        node_keys.groupBy("half").agg(is_mixed).filter("is_mixed").select("half")
    )
    boundary_nodes = (
        join_dimensions(node_keys, {"half": cross_component_keys})
        .groupBy(*node_cols)
        .agg(F.expr("sort_array(collect_list(half)) halves"))
    )
    boundary_nodes = materialize(boundary_nodes.filter("size(halves) > 1"))

    bucket_entries = (
        boundary_nodes.selectExpr("*", "posexplode(halves) as (position, first_half)")
        .selectExpr(
            *node_cols,
            "first_half",
            "explode(slice(halves, 1, position)) as second_half",
        )
        .selectExpr(*node_cols, "xxhash64(first_half, second_half) as bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        is_mixed, F.max_by("root", "centrality").alias("main_root")
    )
    outliers = join_dimensions(
        bucket_entries, {"bucket": materialize(buckets.filter("is_mixed"))}
    ).filter("root != main_root")
    members = (
        outliers.select(*node_cols, "main_root")
        .distinct()
        .union(boundary_nodes.select(*node_cols, "root"))
    )
    return members.withColumn("contest", F.col("main_root"))


def _filter_unresolved_groups(groups: DataFrame) -> DataFrame:
    """Return the nodes of groups with outliers, adding `weight` and the group's tile column count (`n_columns`)."""
    weight_expr = f"greatest(n_shingles, {_MIN_NODE_WEIGHT}) as weight"
    nodes = groups.selectExpr(
        "contest",
        "node",
        "root",
        "n_shingles",
        "root != main_root as is_stray",
        weight_expr,
    )
    column_counts = nodes.groupBy("contest").agg(
        F.expr(f"if(any(is_stray), ceil(sum(weight) / {TILE_SIDE}), 0) as n_columns")
    )
    return join_dimensions(
        nodes, {"contest": materialize(column_counts.filter("n_columns > 0"))}
    )


def _build_diagonal_tiles(nodes: DataFrame) -> DataFrame:
    """Build tiles that compare each outlier with the nodes of its own tile column (all nodes, in a small group)."""
    tile_expr = "xxhash64(contest, pmod(xxhash64(node), n_columns)) as tile"
    return nodes.selectExpr(
        tile_expr, "node", "root", "is_stray as is_across", "true as is_down"
    )


def _build_remaining_tiles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles covering every edge the diagonal of a large group may have missed; empty if no group is large.

    The smaller set of a pair goes on the probe side and the larger on the build side. One of them is an outlier, so
    each group has two grids: outliers against all nodes, and non-outliers against outliers.
    """
    large_groups, n_nodes = materialize_with_count(nodes.filter("n_columns > 1"))
    if not n_nodes:
        return large_groups
    candidates = materialize(_with_max_match_size(large_groups, texts, similarity))
    common_cols = ["node", "root", "weight"]
    outlier_grid = "xxhash64(contest, true)"
    main_grid = "xxhash64(contest, false)"
    probe_grid = f"if(is_stray, {outlier_grid}, {main_grid})"
    build_grids = f"explode(if(is_stray, array({outlier_grid}, {main_grid}), array({outlier_grid})))"
    probe_side = candidates.filter("reach >= n_shingles").selectExpr(
        *common_cols, "true", "n_shingles", probe_grid
    )
    build_side = candidates.selectExpr(
        *common_cols, "false", "least(n_shingles, reach)", build_grids
    )
    return _cut_into_tiles(
        _assign_strips(
            probe_side.union(build_side).toDF(*common_cols, "is_across", "size", "grid")
        )
    )


def _with_max_match_size(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the nodes that may have a match in their group and add `reach`, the maximum size of a matching set.

    A node's overlap with another component is limited to its shingles that occur in several components of the group.
    Pages that fill one template with different words are therefore pruned, or can only match sets smaller than any of
    them.
    """

    def extract_shingles(chunk: pa.RecordBatch) -> dict:
        row_indices, shingles = similarity.shingles(chunk["text"])
        return {
            "node": chunk["node"],
            "shingles": to_lists(pa.array(shingles), np.bincount(row_indices)),
        }

    node_texts = texts.join(nodes, "node", "left_semi")
    shingle_sets = materialize(
        map_chunks(node_texts, extract_shingles, "node bigint, shingles array<bigint>")
    )
    node_shingles = shingle_sets.join(nodes, "node").selectExpr(
        "contest", "node", "root", "explode(shingles) as shingle"
    )
    node_shingles = node_shingles.withColumn(
        "shingle", F.xxhash64("contest", "shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.expr("min(root) != max(root) as is_mixed"))
        .filter("is_mixed")
    )
    shared_counts = (
        join_dimensions(
            node_shingles, {"shingle": materialize(shared_shingles.select("shingle"))}
        )
        .groupBy("contest", "node")
        .count()
    )
    min_percent = similarity.min_percent
    candidates = nodes.join(shared_counts, ["contest", "node"]).filter(
        f"100 * count >= {min_percent} * n_shingles"
    )
    return candidates.withColumn(
        "reach", F.expr(f"{100 + min_percent} * count div {min_percent} - n_shingles")
    )


def _assign_strips(grid_nodes: DataFrame) -> DataFrame:
    """Range-partition each grid by `size` into strips of bounded probe-side weight.

    Each probe node goes to one `strip`, and each build node is replicated to every strip that holds a `size` up to its
    own. Boundaries come from the cumulative probe weight, which requires sorting only the distinct sizes of a grid.
    """
    grid_nodes = grid_nodes.withColumn("step", F.xxhash64("grid", "size"))
    size_groups = grid_nodes.groupBy("step", "grid", "size").agg(
        F.expr("sum(if(is_across, weight, 0)) as length")
    )
    cumulative_window = Window.partitionBy("grid").orderBy("size")
    size_groups = size_groups.select(
        "step", "length", F.sum("length").over(cumulative_window).alias("stop")
    )
    probe_strip = f"array((stop - 1 - pmod(xxhash64(node), length)) div {TILE_SIDE})"
    strip_indices = F.expr(
        f"explode(if(is_across, {probe_strip}, sequence(0L, (stop - 1) div {TILE_SIDE})))"
    )
    assigned = join_dimensions(
        grid_nodes, {"step": materialize(size_groups.filter("stop > 0"))}
    ).withColumn("number", strip_indices)
    return materialize(
        assigned.selectExpr(
            "xxhash64(grid, number) as strip", "node", "root", "weight", "is_across"
        )
    )


def _cut_into_tiles(strips: DataFrame) -> DataFrame:
    """Split each strip into tiles that pair all of its probe nodes with a bounded partition of its build nodes."""
    n_columns = F.expr(
        f"if(any(is_across), ceil(sum(if(is_across, 0, weight)) / {TILE_SIDE}), 0) as n_columns"
    )
    column_counts = materialize(
        strips.groupBy("strip").agg(n_columns).filter("n_columns > 0")
    )
    column_indices = F.expr(
        "explode(if(is_across, sequence(0L, n_columns - 1), array(pmod(xxhash64(node), n_columns))))"
    )
    tiled = join_dimensions(strips, {"strip": column_counts}).withColumn(
        "column", column_indices
    )
    return tiled.selectExpr(
        "xxhash64(strip, column) as tile",
        "node",
        "root",
        "is_across",
        "not is_across as is_down",
    )


def _find_cross_component_edges(
    tile: pa.Table, similarity: SimilaritySettings
) -> pa.Table:
    """Return verified edges between the roots of a tile, skipping roots already connected by earlier edges.

    The symmetric difference of two sets is at least their size difference, and at least the Hamming distance of their
    parity bitmaps (Sandes et al. 2020). This exact lower bound prunes most candidates before the full set comparison.
    """
    shingle_sets, half_keys, bitmaps = [], [], []
    for chunk in iter_text_chunks(tile.to_batches()):
        row_indices, shingles = similarity.shingles(chunk["text"])
        shingle_sets += np.split(shingles, run_starts(row_indices)[1:])
        half_keys.append(similarity.half_keys(row_indices, shingles, len(chunk)))
        bin_counts = np.bincount(
            row_indices * _PARITY_BITS + shingles % _PARITY_BITS,
            minlength=len(chunk) * _PARITY_BITS,
        )
        bitmaps.append(
            np.packbits(bin_counts & 1).view(np.uint64).reshape(len(chunk), -1)
        )
    half_keys = np.concatenate(half_keys)
    bitmaps = np.concatenate(bitmaps)
    sizes = np.array(list(map(len, shingle_sets)))
    roots = np.asarray(tile["root"]).copy()
    is_build_side = np.asarray(tile["is_down"])
    edges = []

    for probe in np.flatnonzero(tile["is_across"]):
        candidates = np.flatnonzero(
            is_build_side
            & (roots != roots[probe])
            & ((half_keys == half_keys[probe]).sum(axis=1) > 1)
        )
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        min_diffs = np.maximum(hamming_distances, abs(sizes[candidates] - sizes[probe]))
        size_sums = sizes[candidates] + sizes[probe]
        for candidate in candidates[
            similarity.reached(size_sums - min_diffs, size_sums + min_diffs)
        ]:
            if roots[candidate] == roots[probe]:
                continue
            n_shared = len(
                np.intersect1d(
                    shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                )
            )
            if similarity.reached(n_shared, sizes[probe] + sizes[candidate] - n_shared):
                edges.append((roots[probe], roots[candidate]))
                roots[roots == roots[probe]] = roots[candidate]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )
