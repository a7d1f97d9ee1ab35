"""Vectorized CRC-32C checksums for batches of byte strings.

Each string is left-padded to a multiple of the block size, and all block CRCs are computed at once.
Because CRCs are linear, each can then be advanced to the end of its string and combined with XOR.
"""

import numpy as np

from tillworth.llm.arrays import offsets_of

# The bit-reversed Castagnoli polynomial and the masking constant used in TFRecord framing.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
BLOCK_WORDS = 16
_ALL_ONES = 0xFFFFFFFF


class Checksummer:
    """A CRC-32C calculator that caches its lookup tables, which take a few milliseconds to build."""

    def __init__(self):
        half_words = np.arange(1 << 16, dtype=np.uint32)
        register = np.stack([half_words, half_words << 16])
        for _ in range(32):
            register = (register >> 1) ^ (register & 1) * np.uint32(POLYNOMIAL)
        # Table k advances a register by 2**k zero words, with one row per 16-bit half.
        self._tables = [register]

        # Compute the prefix word that sets a zero register to the standard initial value.
        word = _ALL_ONES
        for _ in range(32):
            word = (word ^ POLYNOMIAL) << 1 | 1 if word >> 31 else word << 1
        self._opening = word.to_bytes(4, "little")

    def checksums(self, strings: list[bytes]) -> np.ndarray:
        """Return the CRC-32C of each byte string."""
        block_bytes = 4 * BLOCK_WORDS
        lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + len(
            self._opening
        )
        prefixes = [
            bytes(padding) + self._opening
            for padding in (-lengths % block_bytes).tolist()
        ]
        padded = b"".join(part for pair in zip(prefixes, strings) for part in pair)
        blocks = np.frombuffer(padded, "<u4").reshape(-1, BLOCK_WORDS)
        crcs = np.zeros(len(blocks), np.uint32)
        for words in blocks.T:
            crcs = self._carry(crcs ^ words, 0)

        offsets = offsets_of(-(-lengths // block_bytes))
        trailing_words = BLOCK_WORDS * (
            np.repeat(offsets[1:], np.diff(offsets)) - 1 - np.arange(len(crcs))
        )
        for power in range(int(trailing_words.max(initial=0)).bit_length()):
            to_advance = np.flatnonzero(trailing_words >> power & 1)
            crcs[to_advance] = self._carry(crcs[to_advance], power)
        return ~np.bitwise_xor.reduceat(crcs, offsets[:-1])

    def masked(self, strings: list[bytes]) -> np.ndarray:
        """Return masked (rotated and offset) CRCs, which stay reliable on data with embedded CRCs."""
        crcs = self.checksums(strings)
        return (crcs >> 15 | crcs << 17) + np.uint32(MASK_DELTA)

    def _carry(self, registers: np.ndarray, power: int) -> np.ndarray:
        while len(self._tables) <= power:
            self._tables.append(self._carry(self._tables[-1], len(self._tables) - 1))
        low, high = self._tables[power]
        return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)
