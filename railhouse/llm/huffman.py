"""Length-limited canonical Huffman coding, vectorized over rows of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from railhouse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    get_row_indices,
    get_element_positions,
    to_binary,
    to_lists,
)

# An uncompressed row of ids is a binary value of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
# A code must fit in a four-byte read, whatever its bit offset within the first byte.
_MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``longest`` bits, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the
    smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= longest <= _MAX_CODE_LENGTH or len(used_ids) > 2**longest:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids in at most {longest} bits each"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]

    levels, packages = [], counts[:0]
    for _ in range(longest):
        weights = np.concatenate([counts[ids_by_count], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = is_leaf[:num_selected].sum()
        lengths[ids_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length, then id.

    Each row is encoded as a separate bit stream, most significant bit first and padded to a byte
    boundary. Checkpoints store the bit offset of each block of ``block_size`` ids, so decoding can
    start at any block.
    """

    def __init__(self, lengths: np.ndarray, block_size: int) -> None:
        self.lengths = lengths
        self.block_size = block_size
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of maximum-length bit patterns that have each code as a prefix.
        self._widths = 1 << (self._longest - lengths[self._in_order])

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._widths)[:-1]
        return codes << (64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each lookahead bit pattern to the id whose code prefixes it."""
        return np.repeat(self._in_order.astype(ID_TYPE), self._widths)

    def _blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row block offsets, and each block's row index and start index in the ids."""
        block_offsets = lengths_to_offsets(-(-np.diff(offsets) // self.block_size))
        rows = get_row_indices(block_offsets)
        return (
            block_offsets,
            rows,
            offsets[rows] + self.block_size * get_element_positions(block_offsets),
        )

    def encode(self, id_rows: pa.Array) -> pa.StructArray:
        """Encode each row of ids as ``checkpoints`` and ``bits``. Every id must have a code."""
        ids, offsets = from_binary(id_rows, ID_TYPE)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        row_starts = unpadded_offsets[offsets]
        byte_offsets = lengths_to_offsets((np.diff(row_starts) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - row_starts)[:-1], np.diff(offsets)
        )

        # Codes never overlap, so addition acts as bitwise OR. The low 32 bits spill into the next word.
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            word_pairs,
            bit_offsets >> 5,
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64),
        )
        stream = (
            (word_pairs >> 32 | np.roll(word_pairs, 1)).astype(">u4").view(np.uint8)
        )

        block_offsets, rows, block_starts = self._blocks(offsets)
        checkpoints = to_lists(
            unpadded_offsets[block_starts] - row_starts[rows], block_offsets
        )
        bits = to_binary(stream, byte_offsets)
        return pa.StructArray.from_arrays([checkpoints, bits], ["checkpoints", "bits"])

    def decode(
        self, counts: pa.Array, checkpoints: pa.Array, bits: pa.Array
    ) -> pa.Array:
        """Decode rows of ids, advancing all blocks in lockstep with one table lookup per id."""
        stream, byte_offsets = from_binary(bits)
        padded = np.concatenate([stream, np.zeros(4, np.uint8)])
        word_at_byte = np.ndarray(len(stream) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        offsets = lengths_to_offsets(counts.to_numpy())
        _, rows, block_starts = self._blocks(offsets)
        block_sizes = np.minimum(offsets[rows + 1] - block_starts, self.block_size)
        by_size_desc = np.argsort(-block_sizes, kind="stable")
        cursors = (8 * byte_offsets[rows] + checkpoints.flatten().to_numpy())[
            by_size_desc
        ]
        block_starts = block_starts[by_size_desc]

        ids = np.empty(offsets[-1], ID_TYPE)
        mask = 2**self._longest - 1
        for step, num_active in enumerate(
            len(block_sizes) - np.bincount(block_sizes).cumsum()[:-1]
        ):
            cursors = cursors[:num_active]
            lookahead = (
                word_at_byte[cursors >> 3] >> (32 - self._longest - (cursors & 7))
            ) & mask
            ids[block_starts[:num_active] + step] = decoded_ids = self._table[lookahead]
            cursors += self.lengths[decoded_ids]
        return to_binary(ids, offsets)
