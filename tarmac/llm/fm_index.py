"""An FM-index over one shard's word symbols, supporting batched phrase lookups."""

import numpy as np

from tarmac.llm.words import expand_runs, lengths_to_offsets

# Right-padding value for phrases shorter than the longest in the batch.
NO_SYMBOL = -1


def suffix_array(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel."""
    size, prefix_len = len(symbols), 63 // bits
    padded = np.append(symbols, np.zeros(prefix_len, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits
        keys |= padded[offset : offset + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes[rows], keys = suffixes[rows[sort_order]], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[rows]] = np.maximum.accumulate(rows * is_group_start)
        # Re-sort only the suffixes that are still tied, using twice the prefix length.
        rows = rows[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[suffixes[rows]] * size + ranks[suffixes[rows] + prefix_len]
        prefix_len *= 2
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, least significant bit first.

    This layout sorts the leaves by symbol, so descending from a position yields the number of
    smaller symbols plus the symbol's rank. That is the LF mapping used by an FM-index.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for level in range(bits):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaves by following ``symbols`` (default: the symbols stored there)."""
        for level, vector in enumerate(self._levels):
            is_set = vector.at(positions) if symbols is None else symbols >> level & 1
            rank = vector.rank(positions)
            positions = np.where(is_set, vector.zeros + rank, positions - rank)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_every: int = 16):
        bits = alphabet_size.bit_length()
        text = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffixes = suffix_array(text, bits)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._tree = WaveletTree(text[suffixes - 1], bits)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index (its row in ``phrases``) and start position of every match."""
        low, high = self._search(phrases)
        phrase_indices, offsets = expand_runs(high - low)
        return phrase_indices, self._locate(low[phrase_indices] + offsets)

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the suffix array range of each phrase using backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for column in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (column != NO_SYMBOL))
            low[active] = self._tree.descend(low[active], column[active])
            high[active] = self._tree.descend(high[active], column[active])
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by LF-mapping each until it reaches a sampled suffix."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._tree.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts
