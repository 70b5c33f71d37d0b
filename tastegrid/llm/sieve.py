"""A fixed-size Bloom filter for dropping non-matching rows within a task, before the shuffle."""

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each cell is 64 bits, so the bit array takes 2 MB regardless of how many hashes are inserted.
N_CELLS = 1 << 18
# Maximum number of hashes to exclude explicitly, which takes another 2 MB.
N_EXCEPTIONS = 1 << 18


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over hashes. It has no false negatives, and its false positive rate grows as it fills."""

    cells: np.ndarray
    exceptions: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Sieve":
        """Build a filter from a column of hashes. Spark aggregates the bits; only the cells are collected."""
        cell_index = F.expr(f"int(shiftright({column}, 12) & {N_CELLS - 1}) as cell")
        bitmask = F.expr(
            f"shiftleft(1L, int({column} & 63)) | shiftleft(1L, int(shiftright({column}, 6) & 63))"
        )
        nonzero_cells = (
            df.groupBy(cell_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        )
        cells = np.zeros(N_CELLS, np.int64)
        cells[np.asarray(nonzero_cells["cell"])] = nonzero_cells["bits"]
        return cls(cells)

    def without(
        self, non_members: DataFrame, column: str, frequency_column: str
    ) -> "Sieve":
        """Return a copy that also rejects the most frequent hashes in `non_members`, which must not have been inserted.

        A few words make up most of any text, so even a saturated filter then rejects most of a corpus.
        """
        frequent_hashes = np.asarray(
            non_members.orderBy(F.desc(frequency_column), column)
            .limit(N_EXCEPTIONS)
            .toArrow()[column]
        )
        return replace(
            self,
            exceptions=np.union1d(
                self.exceptions, frequent_hashes[self.passes(frequent_hashes)]
            ),
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the 64-bit hashes that the filter might contain."""
        hashes = hashes.view(np.int64)
        cells = self.cells[hashes >> 12 & len(self.cells) - 1]
        mask = (cells >> (hashes & 63) & cells >> (hashes >> 6 & 63) & 1).astype(bool)
        if len(self.exceptions):
            indices = np.searchsorted(self.exceptions, hashes[mask])
            mask[np.flatnonzero(mask)] = (
                self.exceptions.take(indices, mode="clip") != hashes[mask]
            )
        return mask
