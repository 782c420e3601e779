"""An FM-index over the passages of one shard, with search vectorised across a batch of queries.

The index stores neither the passages nor their suffix array. Backward search needs only their
Burrows-Wheeler transform, stored as a wavelet tree whose size is close to the word entropy.
Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010): when a match cannot be extended to the left,
it falls back to its parent longest common prefix (LCP) interval.
"""

import numpy as np

from curbline.llm.arrays import lengths_to_offsets

_SEPARATOR = 0
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max()))


class _WaveletLevel:
    """One wavelet tree level, covering paths >= ``first_path``; smaller paths end above it.

    The level's nodes are concatenated into one bit vector. Each child node has an offset that maps
    a rank (a count of zeros or ones) in that vector to a position on the next level.
    """

    def __init__(
        self, paths: np.ndarray, first_path: int, shift: int, child_starts: np.ndarray
    ):
        self.first_path = first_path
        self._shift = shift
        self._start = child_starts[0]
        goes_right = (paths >> shift & 1).astype(bool)
        rank1 = lengths_to_offsets(goes_right)
        node_starts = child_starts[::2] - self._start
        padded = np.pad(goes_right, (0, 64 - len(paths) % 64))
        self.bits = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = _downcast(rank1[::64])
        self._offsets = child_starts.astype(np.int32)
        self._offsets[0::2] -= node_starts - rank1[node_starts]
        self._offsets[1::2] -= rank1[node_starts]

    def descend(self, paths: np.ndarray, positions: np.ndarray) -> np.ndarray:
        child = (paths - self.first_path) >> self._shift
        bit_idx = positions - self._start
        word_idx = bit_idx >> 6
        ones_in_word = np.bitwise_count(
            self.bits[word_idx] & _LOW_BIT_MASKS[bit_idx & 63]
        )
        rank1 = np.add(self._ones_before[word_idx], ones_in_word, dtype=np.int64)
        return np.where(child & 1, rank1, bit_idx - rank1) + self._offsets[child]


class WaveletTree:
    """A wavelet tree over a symbol sequence, shaped by symbol frequency.

    A symbol's path is its canonical Shannon code. Frequent symbols have shallow leaves on the left
    of the tree, and the bit vectors exceed the sequence's entropy by less than one bit per symbol.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        counts = np.bincount(symbols, minlength=alphabet)
        weights = np.maximum(counts, 1)
        depths = np.ceil(np.log2(weights.sum() / weights)).astype(np.int64)
        leaves = np.argsort(depths, kind="stable")
        height = int(depths.max())
        depths = depths[leaves]
        symbol_to_leaf = np.argsort(leaves)
        paths = lengths_to_offsets(1 << height - depths)[:-1]
        leaf_starts = lengths_to_offsets(counts[leaves])
        self._paths = _downcast(paths[symbol_to_leaf])
        self._to_sorted = (
            lengths_to_offsets(counts)[:-1] - leaf_starts[symbol_to_leaf]
        ).astype(np.int32)
        sequence, self._levels = self._paths[symbols], []
        for shift in reversed(range(height)):
            first_path = paths[np.searchsorted(depths, height - shift)]
            children = (
                np.arange(first_path >> shift, (paths[-1] >> shift | 1) + 1) << shift
            )
            child_starts = leaf_starts[np.searchsorted(paths, children)]
            active_paths = sequence[child_starts[0] :]
            self._levels.append(
                _WaveletLevel(active_paths, first_path, shift, child_starts)
            )
            active_paths[:] = active_paths[
                np.argsort(active_paths >> shift, kind="stable")
            ]

    @property
    def bit_count(self) -> int:
        """The total size of the bit vectors, in bits."""
        return sum(8 * level.bits.nbytes for level in self._levels)

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of all smaller symbols plus equal symbols before each position."""
        paths = self._paths[symbols].astype(np.int64)
        path_order = np.argsort(paths)
        paths = paths[path_order]
        level_positions = positions.take(path_order, axis=-1)
        for level in self._levels:
            start = paths.searchsorted(level.first_path)
            level_positions[..., start:] = level.descend(
                paths[start:], level_positions[..., start:]
            )
        ranks = np.empty_like(level_positions)
        ranks[..., path_order] = level_positions
        return ranks + self._to_sorted[symbols]


class _RangeMinima:
    """A segment tree of minima over aligned ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value below its threshold."""
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        is_pending = low < high
        for minima in self._levels:
            if not is_pending.any():
                break
            active = active[is_pending]
            low = low[is_pending]
            high = high[is_pending]
            found[active] = is_below = (
                np.minimum(minima[low], minima[high - 1]) < thresholds[active]
            )
            low, high = (low + 1) >> 1, high >> 1
            is_pending = ~is_below & (low < high)
        return found


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array of adjacent suffixes.

    Separators sort first and are treated as distinct, so no comparison runs past one.
    """
    separator_counts = np.cumsum(text == _SEPARATOR, dtype=np.int32)
    levels = [
        np.where(text == _SEPARATOR, separator_counts, text + separator_counts[-1])
    ]
    while True:
        ranks, step = levels[-1], 1 << (len(levels) - 1)
        sort_keys = ranks.astype(np.int64) << 32
        sort_keys[:-step] |= ranks[step:]
        suffix_array = np.argsort(sort_keys)
        key_changed = np.diff(sort_keys[suffix_array]) != 0
        if key_changed.all():
            break
        levels.append(np.empty_like(ranks))
        levels[-1][suffix_array] = lengths_to_offsets(key_changed)
    lcp = np.zeros(len(text) - 1, np.int32)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += (
            1 << level
        )
    return suffix_array, lcp


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value, and 0 for zeros."""
    indices = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    active = np.flatnonzero(values > 0)
    while (active := active[values[indices[active]] >= values[active]]).size:
        indices[active] = indices[indices[active]]
    return indices


class FMIndex:
    """An FM-index over passages of symbols in ``[1, alphabet)``, each with a numeric owner id."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owner_ids: np.ndarray,
        alphabet: int,
    ):
        text = np.insert(symbols.astype(np.int32), offsets[1:], _SEPARATOR)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], alphabet)
        self._owner_numbers, owner_ranks = np.unique(owner_ids, return_inverse=True)
        self._owners = _RangeMinima(
            np.repeat(_downcast(owner_ranks), np.diff(offsets) + 1)[suffix_array]
        )
        self._common = _downcast(np.pad(lcp, 1))
        self._wider_low = _find_previous_smaller(self._common)
        self._wider_high = self._size - _find_previous_smaller(self._common[::-1])[::-1]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        Only passages with a smaller owner id than the query's can match. Queries are disjoint
        ranges of ``symbols``; positions outside them get zero.
        """
        lengths = np.zeros(len(symbols), np.int32)
        symbols = symbols.astype(np.int64)
        zeros = np.zeros(len(starts), np.int64)
        owner_ids = self._owner_numbers.searchsorted(owner_ids)
        state = np.stack(
            [ends - 1, starts, owner_ids, zeros, zeros, zeros + self._size]
        )
        while (state := state[:, state[0] >= state[1]]).size:
            position, _, owner_rank, match_len, low, high = state
            extended_interval = self._preceding.sorted_rank(
                symbols[position], np.stack([low, high])
            )
            can_extend = self._owners.any_below(*extended_interval, owner_rank)
            should_advance = can_extend | (match_len == 0)
            boundary = np.where(self._common[low] >= self._common[high], low, high)
            lengths[position] = match_len[:] = np.where(
                can_extend, match_len + 1, self._common[boundary]
            )
            low[:] = np.where(
                can_extend, extended_interval[0], self._wider_low[boundary]
            )
            high[:] = np.where(
                can_extend, extended_interval[1], self._wider_high[boundary]
            )
            position -= should_advance
        return lengths
