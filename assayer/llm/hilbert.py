"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return one row of bytes per row of ``cells``, as a sort key for Hilbert curve order.

    ``cells`` holds coordinates of ``bits`` bits each (at most 8). Consecutive cells on the curve
    are adjacent in the grid.
    """
    axes = cells.T.astype(np.uint8, order="C")
    bit_masks = [np.uint8(1 << bit) for bit in reversed(range(1, bits))]
    # From the highest bit down, invert the first axis's lower bits or swap them with this axis's.
    for mask in bit_masks:
        for axis in axes:
            is_bit_set = axis & mask > 0
            swap_bits = (axes[0] ^ axis) & mask - 1
            axis ^= np.where(is_bit_set, 0, swap_bits)
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
    shifts = np.arange(bits - 1, -1, -1, dtype=np.uint8)
    gray_code = (axes.T[:, None, :] >> shifts[:, None] & 1).reshape(
        len(cells), bits * len(axes)
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
