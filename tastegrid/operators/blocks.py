"""Task-local processing of a group of blocks with an `UpdateRule`. See `sweeps` for how groups are coordinated."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from tastegrid.functions import arrays

# The `parcel` payload holds vectors, each with a bitmask of receiving blocks in `readers`, or partial sums for `ids`.
MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["to_group", "to_block", "from_block", "n_vectors"], pa.int32())
    | {"readers": pa.binary(), "ids": pa.list_(pa.string()), "parcel": pa.binary()}
)
_BLOCK_MASK_DTYPE = np.uint16
MAX_BLOCKS_PER_GROUP = np.iinfo(_BLOCK_MASK_DTYPE).bits
_CELLS_PER_BATCH = 4096

# Ids with the same cell count, batched for vectorization: (target indices, vector index of each cell, cells).
_CellBatch = tuple[np.ndarray, np.ndarray, np.ndarray]
# (target indices, one row of values per target).
_Rows = tuple[np.ndarray, np.ndarray]
# The integer columns and the cell batch columns of a serialized block.
_ROUTE_COLUMNS = ("vector_slots", "vector_addresses", "vector_starts", "sum_addresses")
_NUMBER_COLUMNS = ("n_ratings", *_ROUTE_COLUMNS)
_BATCH_COLUMNS = ("ordinary_cells", "hot_cells", "cells_of_others")
# Batches are stored concatenated: each batch's id count and cells per id, then the target and source vector indices.
_BATCH_FIELDS = ("heights", "widths", "targets", "sources")
# Columns with at most this many distinct values, such as star ratings, are dictionary-encoded as one byte per cell.
_MAX_DICTIONARY_SIZE = 128


@dataclass(frozen=True)
class UpdateRule(ABC):
    """The update that a sweep computes from the other side's vectors of length `rank`.

    Methods operate on batches of ids: `vectors` is ids x cells x rank, and `cells[column]` is ids x cells.
    """

    rank: int

    @property
    def sum_precision(self) -> DTypeLike:
        """The dtype used to shuffle partial sums."""
        return np.float64

    @abstractmethod
    def sums(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return one row of partial sums per id. Rows must be additive over disjoint subsets of the id's cells."""

    @abstractmethod
    def finish(self, sums: np.ndarray) -> np.ndarray:
        """Compute one result per id from its fully aggregated sums."""

    def whole(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Compute one result per id directly from all its cells."""
        return self.finish(self.sums(vectors, cells))

    def pack(self, sums: np.ndarray) -> np.ndarray:
        """Pack the sums into as few columns as possible for the shuffle, keeping them additive."""
        return sums

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Restore the sums from the output of `pack`."""
        return packed

    def conclude(self, block_no: int, results: np.ndarray) -> np.ndarray:
        """Return a block's new vectors from all its results. Columns beyond the next rule's `rank` are not sent."""
        return results


@dataclass(frozen=True)
class Block:
    """A partition of one side's ids with their rating matrix cells. An id's slot is its index in `ids`.

    Vectors are sent without ids: sender and receiver both know which are expected and order them by block, then by id.
    """

    block_no: int
    ids: pa.Array
    n_ratings: np.ndarray
    # Cells of fully local ids and of hot ids, keyed by slot; then cells keyed by the hotter id they are summed for.
    ordinary_cells: list[_CellBatch]
    hot_cells: list[_CellBatch]
    cells_of_others: list[_CellBatch]
    # Routing: the slots of outgoing vectors grouped by destination block, and each partial sum's destination and id.
    vector_slots: np.ndarray
    vector_addresses: np.ndarray
    vector_starts: np.ndarray
    sum_addresses: np.ndarray
    served_ids: pa.StringArray

    @classmethod
    def of(cls, table: pa.Table, value_columns: Sequence[str]) -> "Block":
        """Index a block's cells. A row with a null `other` is a placeholder for a hot id's cells in `other_block`."""
        ids, slot = arrays.factorize_sorted(table["id"])
        slot = slot.astype(np.int32)
        other_block = np.asarray(table["other_block"], dtype=np.int32)
        is_local = np.asarray(table["other"].is_valid())
        other_is_hotter = np.asarray(table["other_is_hotter"])
        is_hot = (np.bincount(slot[~is_local], minlength=len(ids)) > 0)[slot]
        routes = _build_routing_table(
            slot[~other_is_hotter], other_block[~other_is_hotter], len(ids)
        )
        vector_idx = _received_vector_indices(
            table["other"].combine_chunks(), other_block, is_local
        )
        first_rows = np.flatnonzero(other_is_hotter)[
            np.unique(vector_idx[other_is_hotter], return_index=True)[1]
        ]
        sum_ids = table["other"].take(first_rows).cast(pa.string()).combine_chunks()
        # Arrow's pool retains freed memory. Release it, since the remaining work allocates through NumPy.
        pa.default_memory_pool().release_unused()

        cells = arrays.to_records(table, [(name, np.float64) for name in value_columns])
        return cls(
            table["block_no"][0].as_py(),
            ids,
            np.bincount(slot, cells["n_ratings"]).astype(np.int64),
            _build_cell_batches(slot, vector_idx, cells, is_local & ~is_hot),
            _build_cell_batches(slot, vector_idx, cells, is_local & is_hot),
            _build_cell_batches(vector_idx, slot, cells, other_is_hotter),
            *routes,
            other_block[first_rows],
            sum_ids,
        )

    @staticmethod
    def row_schema(id_type: pa.DataType, value_columns: Sequence[str]) -> pa.Schema:
        """Return the schema of serialized blocks with the given id type and value columns."""
        batch_fields = dict.fromkeys(_BATCH_FIELDS, pa.list_(pa.int32()))
        for name in value_columns:
            batch_fields |= {
                name: pa.list_(pa.float64()),
                f"{name}_codes": pa.list_(pa.int8()),
            }
        return pa.schema(
            {
                "block_no": pa.int32(),
                "ids": pa.list_(id_type),
                "served_ids": pa.list_(pa.string()),
            }
            | {"n_ratings": pa.list_(pa.int64())}
            | dict.fromkeys(_ROUTE_COLUMNS, pa.list_(pa.int32()))
            | dict.fromkeys(_BATCH_COLUMNS, pa.struct(batch_fields))
        )

    def to_row(self, value_columns: Sequence[str]) -> pa.Table:
        """Serialize the block to a single-row table."""
        columns = {
            "block_no": [self.block_no],
            "ids": arrays.to_lists(self.ids, [len(self.ids)]),
        }
        columns |= {
            "served_ids": arrays.to_lists(self.served_ids, [len(self.served_ids)])
        }
        columns |= {
            name: _to_single_list(getattr(self, name)) for name in _NUMBER_COLUMNS
        }
        columns |= {
            name: _serialize_batches(getattr(self, name), value_columns)
            for name in _BATCH_COLUMNS
        }
        return pa.table(columns).cast(self.row_schema(self.ids.type, value_columns))

    @classmethod
    def from_row(cls, row: pa.Table) -> "Block":
        """Deserialize a block from the output of `to_row`."""
        ids = {name: row[name][0].values for name in ("ids", "served_ids")}
        int_arrays = {name: arrays.flatten_lists(row[name]) for name in _NUMBER_COLUMNS}
        batches = {name: _deserialize_batches(row[name][0]) for name in _BATCH_COLUMNS}
        return cls(row["block_no"][0].as_py(), **ids, **int_arrays, **batches)

    def adopt(self, factors: pa.Table, rank: int) -> np.ndarray:
        """Return this block's vectors from `factors` in slot order, with zeros for missing ids."""
        factors = factors.filter(pc.equal(factors["to_block"], self.block_no))
        features = arrays.flatten_lists(factors["features"])
        indices = arrays.lookup_indices(self.ids, factors["id"])
        vectors = np.zeros((len(indices), rank), features.dtype)
        vectors[indices >= 0] = features.reshape(len(factors), rank)[
            indices[indices >= 0]
        ]
        return vectors

    def compute(
        self, messages: pa.Table, rule: UpdateRule, router: "Post"
    ) -> np.ndarray:
        """Compute new vectors in slot order from the messages sent to this block's group."""
        results = None
        for slots, batch in self._results(messages, rule, router):
            results = (
                np.empty((len(self.ids), *batch.shape[1:]), batch.dtype)
                if results is None
                else results
            )
            results[slots] = batch
        return rule.conclude(self.block_no, results)

    def add_sums(
        self,
        sums: np.ndarray | None,
        sum_ids: pa.Array,
        vectors: np.ndarray,
        rule: UpdateRule,
    ) -> np.ndarray:
        """Add this block's partial sums to its group's running `sums`, which have one row per id in `sum_ids`."""
        sorted_targets = np.sort(
            _flatten_and_concat(targets for targets, *_ in self.cells_of_others)
        )
        row_indices = arrays.lookup_indices(self.served_ids, sum_ids)
        for targets, partial_sums in _compute_packed_sums(
            rule, self.cells_of_others, vectors
        ):
            sums = (
                np.zeros((len(sum_ids), partial_sums.shape[1]))
                if sums is None
                else sums
            )
            sums[row_indices[np.searchsorted(sorted_targets, targets)]] += partial_sums
        return sums

    def _results(
        self, messages: pa.Table, rule: UpdateRule, router: "Post"
    ) -> Iterator[_Rows]:
        other_vectors = router.vectors_for(self.block_no, messages, rule.rank)
        yield from _apply_to_batches(rule.whole, self.ordinary_cells, other_vectors)
        sum_rows = np.flatnonzero(
            np.asarray(messages["to_block"].fill_null(-1)) == self.block_no
        )
        if len(sum_rows):
            rows = sum_rows[np.argsort(np.asarray(messages["from_block"])[sum_rows])]
            ids = pa.chunked_array([messages["ids"][row].values for row in rows])
            received = arrays.deserialize_records(
                (messages["parcel"][row] for row in rows), rule.sum_precision
            )
            received = received.astype(np.float64, copy=False).reshape(len(ids), -1)
            local = _compute_packed_sums(rule, self.hot_cells, other_vectors)
            slots, sums = _sort_by_target(
                [
                    (arrays.lookup_indices(ids, self.ids.cast(pa.string())), received),
                    *local,
                ]
            )
            starts = arrays.run_starts(slots)
            yield slots[starts], rule.finish(rule.unpack(np.add.reduceat(sums, starts)))


@dataclass(frozen=True)
class Post:
    """Routes messages between `n_groups` groups, to which each side's blocks are assigned round-robin."""

    n_groups: int
    precision: DTypeLike

    def send(
        self,
        block_rows: pa.Table,
        solved: Iterable[tuple[Block, np.ndarray]],
        rule: UpdateRule,
    ) -> pa.Table:
        """Build messages for the other side's `rule` from a group's serialized blocks and (block, vectors) pairs."""
        sum_ids, row_indices = arrays.factorize_sorted(
            pc.list_flatten(block_rows["served_ids"])
        )
        messages = [MESSAGE_SCHEMA.empty_table()]
        sums = None
        for block, vectors in solved:
            # Compute sums from the vectors exactly as sent, so that results do not depend on which ids are hot.
            outgoing = vectors[:, : rule.rank].astype(self.precision, copy=False)
            messages += self._vector_letters(block, outgoing)
            if block.cells_of_others:
                sums = block.add_sums(sums, sum_ids, outgoing, rule)
            del block, vectors, outgoing

        destinations = np.zeros(len(sum_ids), np.int32)
        destinations[row_indices] = arrays.flatten_lists(block_rows["sum_addresses"])
        for indices in arrays.group_indices_by_value(destinations):
            dest = int(destinations[indices[0]])
            ids = arrays.to_lists(sum_ids.take(indices), [len(indices)])
            payload = sums[indices].astype(rule.sum_precision, copy=False)
            messages.append(
                self._letter(
                    block_rows["block_no"][0].as_py(),
                    dest,
                    payload,
                    to_block=[dest],
                    ids=ids,
                )
            )
        return pa.concat_tables(messages)

    def vectors_for(self, block_no: int, messages: pa.Table, rank: int) -> np.ndarray:
        """Extract the vectors that a block needs from its group's messages, ordered by sender."""
        rows = np.flatnonzero(messages["readers"].is_valid())
        rows = rows[np.argsort(np.asarray(messages["from_block"])[rows])]
        counts = messages["n_vectors"].take(rows).to_pylist()
        selections = [
            self._marked_for(block_no, messages["readers"][row], count)
            for row, count in zip(rows, counts)
        ]
        vectors = np.empty((sum(map(len, selections)), rank), self.precision)
        start = 0
        for row, count, idx in zip(rows, counts, selections):
            payload = messages["parcel"][row].as_buffer()
            shape = (count, rank)
            vectors[start : start + len(idx)] = arrays.decompress_matrix_rows(
                payload, shape, self.precision, idx
            )
            start += len(idx)
        return vectors

    def _mark(self, block_no: int) -> int:
        return 1 << block_no // self.n_groups

    def _marked_for(
        self, block_no: int, readers: pa.BinaryScalar, n_vectors: int
    ) -> np.ndarray:
        masks = pa.decompress(
            readers.as_buffer(),
            n_vectors * np.dtype(_BLOCK_MASK_DTYPE).itemsize,
            "zstd",
            asbytes=True,
        )
        return np.flatnonzero(
            (np.frombuffer(masks, _BLOCK_MASK_DTYPE) & self._mark(block_no)) > 0
        )

    def _vector_letters(self, block: Block, vectors: np.ndarray) -> Iterator[pa.Table]:
        """Yield one message per destination group, with a single copy of each vector that its blocks need."""
        dests = block.vector_addresses.tolist()
        slots_by_dest = np.split(block.vector_slots, block.vector_starts[1:])
        for indices in arrays.group_indices_by_value(
            block.vector_addresses % self.n_groups
        ):
            masks = np.zeros(len(vectors), _BLOCK_MASK_DTYPE)
            for i in indices:
                masks[slots_by_dest[i]] |= self._mark(dests[i])
            slots = np.flatnonzero(masks > 0)
            payload = arrays.compress_matrix(vectors.take(slots, axis=0))
            readers = pa.compress(masks[slots].tobytes(), "zstd", asbytes=True)
            yield self._letter(
                block.block_no,
                dests[indices[0]],
                payload,
                readers=[readers],
                n_vectors=[len(slots)],
            )

    def _letter(
        self, sender: int, dest: int, payload: np.ndarray, **headers: Sequence
    ) -> pa.Table:
        columns = {name: [None] for name in MESSAGE_SCHEMA.names} | headers
        columns |= {"to_group": [dest % self.n_groups], "from_block": [sender]}
        return pa.table(
            columns | {"parcel": arrays.serialize_records(payload, np.zeros(1, int))},
            schema=MESSAGE_SCHEMA,
        )


def _build_routing_table(
    slot: np.ndarray, dest: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each destination's distinct slots concatenated, the distinct destinations, and their start offsets."""
    routes = dest.astype(np.int64) * n_slots + slot
    routes.sort()
    destinations, slots = np.divmod(routes[arrays.run_starts(routes)], n_slots)
    starts = arrays.run_starts(destinations)
    return slots.astype(np.int32), destinations[starts], starts


def _received_vector_indices(
    other_ids: pa.Array, other_block: np.ndarray, is_local: np.ndarray
) -> np.ndarray:
    """Return each local cell's index into the received vectors. Ids are sorted separately for each sender."""
    vector_idx = np.zeros(len(other_ids), np.int32)
    offset = 0
    for cell_indices in arrays.group_indices_by_value(other_block):
        local_indices = cell_indices[is_local[cell_indices]]
        distinct, codes = arrays.factorize_sorted(other_ids.take(local_indices))
        vector_idx[local_indices] = offset + codes
        offset += len(distinct)
    return vector_idx


def _build_cell_batches(
    target: np.ndarray, source: np.ndarray, cells: np.ndarray, mask: np.ndarray
) -> list[_CellBatch]:
    """Group the cells selected by `mask` by `target` and batch them by degree. `source` is each cell's vector index."""
    order = np.flatnonzero(mask).astype(np.int32)
    degree = np.bincount(target[order])
    order = order[np.argsort((degree << 32 | np.arange(len(degree)))[target[order]])]
    widths, heights = np.unique(degree[degree > 0], return_counts=True)
    batches = []
    for width, bucket in zip(widths, np.split(order, np.cumsum(widths * heights))):
        by_target = bucket.reshape(-1, width)
        for chunk in np.array_split(
            by_target, min(len(by_target), 1 + len(bucket) // _CELLS_PER_BATCH)
        ):
            batches.append((target[chunk[:, 0]], source[chunk], cells[chunk]))
    return batches


def _flatten_and_concat(parts: Iterable) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int8), *map(np.ravel, parts)])


def _to_single_list(values: np.ndarray) -> pa.ListArray:
    return arrays.to_lists(pa.array(values), [len(values)])


def _serialize_batches(
    batches: list[_CellBatch], value_columns: Sequence[str]
) -> pa.StructArray:
    rows = [(*cells.shape, targets, sources) for targets, sources, cells in batches]
    fields = {
        name: _flatten_and_concat(row[i] for row in rows)
        for i, name in enumerate(_BATCH_FIELDS)
    }
    for name in value_columns:
        fields[name], fields[f"{name}_codes"] = _dictionary_encode(
            _flatten_and_concat(cells[name] for *_, cells in batches)
        )
    return pa.StructArray.from_arrays(
        [_to_single_list(values) for values in fields.values()], list(fields)
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary and codes, or the original values and empty codes if the cardinality is too high."""
    distinct = np.unique(values)
    if len(distinct) > _MAX_DICTIONARY_SIZE:
        return values, np.empty(0, np.int8)
    return distinct, np.searchsorted(distinct, values).astype(np.int8)


def _deserialize_batches(serialized: pa.StructScalar) -> list[_CellBatch]:
    fields = {name: np.asarray(values.values) for name, values in serialized.items()}
    heights, widths, targets, sources = (fields.pop(name) for name in _BATCH_FIELDS)
    cells = np.empty(
        len(sources),
        [(name, np.float64) for name in fields if f"{name}_codes" in fields],
    )
    for name in cells.dtype.names:
        codes = fields[f"{name}_codes"]
        cells[name] = fields[name][codes] if len(codes) else fields[name]
    batches, id_offset, cell_offset = [], 0, 0
    for height, width in zip(heights.tolist(), widths.tolist()):
        id_span = slice(id_offset, id_offset + height)
        span = slice(cell_offset, cell_offset + height * width)
        batches.append(
            (
                targets[id_span],
                sources[span].reshape(height, width),
                cells[span].reshape(height, width),
            )
        )
        id_offset, cell_offset = id_span.stop, span.stop
    return batches


def _apply_to_batches(
    func: Callable, batches: list[_CellBatch], vectors: np.ndarray
) -> Iterator[_Rows]:
    for targets, sources, cells in batches:
        yield targets, func(
            vectors.take(sources, axis=0).astype(np.float64, copy=False), cells
        )


def _compute_packed_sums(
    rule: UpdateRule, batches: list[_CellBatch], vectors: np.ndarray
) -> Iterator[_Rows]:
    return _apply_to_batches(
        lambda *batch: rule.pack(rule.sums(*batch)), batches, vectors
    )


def _sort_by_target(parts: Iterable[_Rows]) -> _Rows:
    targets, rows = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(targets, kind="stable")
    return targets[order], rows[order]
