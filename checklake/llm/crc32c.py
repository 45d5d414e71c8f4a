"""Vectorized CRC-32C (Castagnoli) over batches of byte strings.

Because a CRC is linear, each string can be split into 64-byte lanes that are checksummed in
parallel. Each lane's CRC is then advanced over the bytes that follow it, and the results are XORed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from checklake.llm.batches import sizes_to_offsets

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
LANE_LEVEL = 4
LANE_BYTES = 4 << LANE_LEVEL
# These four bytes take a zero register to all ones, the CRC-32C initial value.
LANE_PREFIX = bytes.fromhex("54641f64")


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    # Leading zeros leave a zero register unchanged, so they can pad the first lane.
    pad_lengths = [-(len(string) + len(LANE_PREFIX)) % LANE_BYTES for string in strings]
    parts = [
        p
        for pad_length, s in zip(pad_lengths, strings, strict=True)
        for p in (bytes(pad_length), LANE_PREFIX, s)
    ]
    lanes = np.frombuffer(b"".join(parts), "<u4").reshape(-1, LANE_BYTES // 4)
    lane_crcs = np.zeros(len(lanes), np.uint32)
    for words in np.ascontiguousarray(lanes.T):
        lane_crcs = _advance_registers(lane_crcs ^ words, 0)

    n_lanes = np.array(
        [(len(s) + len(LANE_PREFIX) - 1) // LANE_BYTES + 1 for s in strings], np.int64
    )
    offsets = sizes_to_offsets(n_lanes)
    n_trailing_lanes = np.repeat(offsets[1:], n_lanes) - np.arange(len(lanes)) - 1
    for bit in range(int(n_trailing_lanes.max(initial=0)).bit_length()):
        lane_indices = np.flatnonzero(n_trailing_lanes >> bit & 1)
        lane_crcs[lane_indices] = _advance_registers(
            lane_crcs[lane_indices], LANE_LEVEL + bit
        )
    return ~np.bitwise_xor.reduceat(lane_crcs, offsets[:-1])


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return CRCs rotated and offset so that they stay effective on data containing its own CRC."""
    crc = crc32c(strings)
    return ((crc >> 15) | (crc << 17)) + np.uint32(MASK_DELTA)


def _advance_registers(registers: np.ndarray, level: int) -> np.ndarray:
    """Return the CRC registers after processing 4 * 2^level zero bytes."""
    low_table, high_table = _build_lookup_tables(level)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _build_lookup_tables(level: int) -> np.ndarray:
    if level:
        return _advance_registers(_build_lookup_tables(level - 1), level - 1)
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    for _ in range(32):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(POLYNOMIAL))
    return registers
