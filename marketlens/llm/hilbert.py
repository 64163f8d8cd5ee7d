"""Positions on a Hilbert curve: rows that are close on it are close in every dimension."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of each row of cell numbers below ``2 ** bits``.

    ``bits`` times the number of dimensions is 63 at most. The coordinates are first turned, bit
    by bit from the top, into the orientation that the curve has in their part of the cube; their
    Gray code is the position.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            exchanged = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, exchanged)
            axis ^= exchanged
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    flips = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    positions = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            positions = positions << 1 | (axis >> level) & 1
    return positions
