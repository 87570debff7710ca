"""Code ids by their frequencies with a range asymmetric numeral system, many lanes at once.

Ids are dealt over lanes in turn, and each lane has a state of its own. All lanes of all given blocks take a
step together, so one array operation codes thousands of ids. Coding runs backwards and decoding forwards.
"""

from __future__ import annotations

import numpy as np

#: All frequencies sum up to 2**SCALE_BITS.
SCALE_BITS = 20
#: States lie from 2**31 up to 2**63; a state that leaves this range hands over or takes up a word of 32 bits.
LEAST_STATE = np.uint64(1 << 31)
WORD_BITS, SCALE = np.uint64(32), np.uint64(SCALE_BITS)
LANES = 256


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole numbers in proportion to the counts that sum up to 2**SCALE_BITS, at least 1 where a count is."""
    used = np.flatnonzero(counts)
    scaled = np.zeros(len(counts), np.int64)
    if not len(used):
        return scaled
    if len(used) > 1 << (SCALE_BITS - 1):
        raise ValueError(f"more than {1 << (SCALE_BITS - 1)} different ids")
    # One part is set aside for each used id, so none gets nothing.
    scaled[used] = 1 + (counts[used] * (((1 << SCALE_BITS) - len(used)) / counts.sum())).astype(np.int64)
    scaled[counts.argmax()] += (1 << SCALE_BITS) - scaled.sum()
    return scaled


class EntropyCode:
    """Codes blocks of ids that each have a frequency."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequencies) - self.frequencies
        self.id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, blocks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The lanes' states and the words of each block. Rows are blocks; their length is a multiple of LANES."""
        steps = blocks.reshape(len(blocks), -1, LANES)
        states = np.full((len(blocks), LANES), LEAST_STATE)
        words, written = np.zeros(steps.shape, np.uint32), np.zeros(steps.shape, bool)
        for step in range(steps.shape[1] - 1, -1, -1):
            ids = steps[:, step]
            frequency = self.frequencies[ids]
            full = states >= frequency << np.uint64(63 - SCALE_BITS)
            words[:, step], written[:, step] = states & np.uint64(0xFFFFFFFF), full
            states = np.where(full, states >> WORD_BITS, states)
            whole = states // frequency
            states = (whole << SCALE) + (states - whole * frequency) + self.below[ids]
        return [(own, row[mask]) for own, row, mask in zip(states, words, written)]

    def decode(self, blocks: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
        """The ids of blocks that hold `size` ids each, a multiple of LANES; rows are blocks."""
        states = np.array([own for own, _ in blocks])
        # A block's last state never needs a word, but the array operation below reads one.
        words = np.concatenate([row for _, row in blocks] + [np.zeros(1, np.uint32)]).astype(np.uint64)
        lengths = np.array([len(row) for _, row in blocks])
        at = (np.cumsum(lengths) - lengths)[:, None]
        ids = np.empty((len(blocks), size // LANES, LANES), np.uint32)
        for step in range(size // LANES):
            place = states & np.uint64((1 << SCALE_BITS) - 1)
            ids[:, step] = found = self.id_at[place]
            states = self.frequencies[found] * (states >> SCALE) + place - self.below[found]
            low = states < LEAST_STATE
            upto = np.cumsum(low, axis=1)
            states[low] = states[low] << WORD_BITS | words[(at + upto - 1)[low]]
            at = at + upto[:, -1:]
        return ids.reshape(len(blocks), size)
