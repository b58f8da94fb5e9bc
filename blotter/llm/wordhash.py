"""Hashes of all words of many texts at once, with numpy.

A word's hash is a polynomial in its bytes modulo 2**64.  Running sums over a
block of texts give every word's polynomial as a difference of two sums, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text hashed in one go; only a single longer text makes a larger block.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if length <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of texts of about ``BLOCK_BYTES`` each, as (first, end, UTF-8 texts)."""
    run: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if run and size + len(data) > BLOCK_BYTES:
            yield first, i, run
            run, first, size = [], i, 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, first + len(run), run


def word_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin.

    Words are runs of bytes other than space and the controls tab to carriage
    return.  The second array has one entry more than there are texts.
    """
    data = np.frombuffer(b"\n" + b"\n".join(run) + b"\n", dtype=np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:])
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)],
                     dtype=np.uint64)
    hashes = mix((sums[ends] - sums[starts - 1]) * _power_table(_INVERSE, len(data))[starts])
    text_starts = np.cumsum([1] + [len(text) + 1 for text in run])
    return hashes, np.searchsorted(starts, text_starts)
