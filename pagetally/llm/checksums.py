"""CRC-32C of many byte strings at once, and the masked form that record files store."""

from __future__ import annotations

import numpy as np

LANE = 64
_POLYNOMIAL = np.uint32(0x82F63B78)


def _byte_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ _POLYNOMIAL, steps >> 1).astype(np.uint32)
    return steps


_STEP = _byte_steps()


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _lane_shifts() -> list[np.ndarray]:
    """Tables that move a checksum past 1, 2, 4, ... lanes of zero bytes."""
    shift = np.array([np.arange(256, dtype=np.uint32) << np.uint32(8 * b) for b in range(4)])
    for _ in range(LANE):
        shift = _STEP[shift & 255] ^ (shift >> 8)
    shifts = [shift]
    for _ in range(31):
        shifts.append(np.array([_apply(shifts[-1], part) for part in shifts[-1]]))
    return shifts


_SHIFTS = _lane_shifts()


def crc32c(parts: list[bytes]) -> np.ndarray:
    """The CRC-32C of each byte string.

    Strings are cut into lanes of 64 bytes that advance together; zero bytes in
    front of a string do not change its checksum, so the first lane is padded there.
    """
    sizes = np.array([len(p) for p in parts], np.int64)
    lanes = -(-np.maximum(sizes, 4) // LANE)
    ends = np.cumsum(lanes) * LANE
    data = np.zeros(int(ends[-1]) if len(parts) else 0, np.uint8)
    for part, size, end in zip(parts, sizes, ends):
        if size >= 4:
            data[end - size : end] = np.frombuffer(part, np.uint8)
            data[end - size : end - size + 4] ^= 255
    crc = np.zeros(len(data) // LANE, np.uint32)
    for column in np.ascontiguousarray(data.reshape(-1, LANE).T):
        crc = _STEP[(crc ^ column) & 255] ^ (crc >> 8)
    left = np.repeat(np.cumsum(lanes), lanes) - 1 - np.arange(len(crc))
    for bit in range(int(left.max()).bit_length() if len(left) else 0):
        far = np.flatnonzero(left >> bit & 1)
        crc[far] = _apply(_SHIFTS[bit], crc[far])
    out = np.bitwise_xor.reduceat(crc, np.cumsum(lanes) - lanes) ^ np.uint32(0xFFFFFFFF) if len(parts) else crc
    for i in np.flatnonzero(sizes < 4):
        value = 0xFFFFFFFF
        for byte in parts[i]:
            value = int(_STEP[(value ^ byte) & 255]) ^ value >> 8
        out[i] = value ^ 0xFFFFFFFF
    return out


def masked_crc32c(parts: list[bytes]) -> np.ndarray:
    """Checksums rotated and offset, so that stored checksums can be checksummed again."""
    crc = crc32c(parts)
    return (crc >> np.uint32(15) | crc << np.uint32(17)) + np.uint32(0xA282EAD8)
