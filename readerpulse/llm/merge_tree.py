"""Byte-pair encoding (BPE) merges using segment trees.

Each word has a min segment tree with one leaf per symbol. A leaf packs the rank of the pair
starting at that symbol into its high bits and the position into its low bits, so the root is the
leftmost pair with the lowest rank. A merge updates three leaves and their ancestors, so a word of
n symbols costs O(n log n). Words of similar length are batched and each step is vectorized.
"""

import numpy as np

from readerpulse.llm.ragged import Ragged

_NO_MERGE = np.iinfo(np.int64).max
_NO_SYMBOL = -1
_LOW_32_MASK = 2**32 - 1
_LEAF_BATCH_SIZE = 2**16


class MergeRules:
    """A vocabulary's BPE merge rules: rows of (left id, right id, merged id), ordered by rank."""

    def __init__(self, rules: np.ndarray):
        pair_keys = rules[:, 0].astype(np.int64) << 32 | rules[:, 1]
        order = pair_keys.argsort(kind="stable")
        self._pairs = np.append(pair_keys[order], _NO_MERGE)
        self._ranks = np.append(order, 0)
        self._merged = rules[:, 2]

    def apply(self, words: Ragged) -> Ragged:
        """Merge each word's symbols until no rule applies and return the result."""
        # Pad each word on both sides and round the leaf count up to a power of two.
        depths = np.ceil(np.log2(words.sizes + 2)).astype(int)
        symbols = words.values.copy()
        for depth in np.unique(depths).tolist():
            rows_at_depth = np.flatnonzero(depths == depth)
            batch_size = max(_LEAF_BATCH_SIZE >> depth, 1)
            for rows in np.split(
                rows_at_depth, range(batch_size, len(rows_at_depth), batch_size)
            ):
                sizes = words.offsets[rows + 1] - words.offsets[rows]
                symbol_indices = Ragged.of_ranges(words.offsets[rows], sizes).values
                grid_indices = Ragged.of_ranges(
                    (np.arange(len(rows)) << depth) + 1, sizes
                ).values
                grid = np.full((len(rows) << depth) + 1, _NO_SYMBOL)
                grid[grid_indices] = symbols[symbol_indices]
                self._merge_grid(grid, depth)
                symbols[symbol_indices] = grid[grid_indices]
        return words.holding(symbols).where(symbols != _NO_SYMBOL)

    def _merge_grid(self, grid: np.ndarray, depth: int) -> None:
        """Apply merges in place to the words stored in ``grid`` with a stride of ``2**depth``."""
        positions = np.arange(len(grid) - 1)
        prev_pos, next_pos = positions - 1, positions + 1
        trees = _SegmentForest(self._leaves(grid, positions, next_pos), depth)
        active_words = np.arange(len(positions) >> depth)
        while len(active_words := active_words[trees.roots(active_words) != _NO_MERGE]):
            best_merges = trees.roots(active_words)
            left = best_merges & _LOW_32_MASK
            right = next_pos[left]
            grid[left], grid[right] = self._merged[best_merges >> 32], _NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left, right])
            trees.update(changed, self._leaves(grid, changed, next_pos[changed]))

    def _leaves(
        self, grid: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
    ) -> np.ndarray:
        pair_keys = grid[left_pos] << 32 | grid[right_pos]
        leaves = np.full(len(pair_keys), _NO_MERGE)
        valid = np.flatnonzero(pair_keys >= 0)
        rule_indices = np.searchsorted(self._pairs, pair_keys[valid])
        has_rule = self._pairs[rule_indices] == pair_keys[valid]
        leaves[valid[has_rule]] = (
            self._ranks[rule_indices[has_rule]] << 32 | left_pos[valid[has_rule]]
        )
        return leaves


class _SegmentForest:
    """Min segment trees of equal depth, stored as the lower levels of a single tree."""

    def __init__(self, leaves: np.ndarray, depth: int):
        self._levels = [leaves]
        for _ in range(depth):
            children = self._levels[-1]
            self._levels.append(np.minimum(children[::2], children[1::2]))

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        return self._levels[-1][tree_indices]

    def update(self, nodes: np.ndarray, values: np.ndarray) -> None:
        for level in self._levels[:-1]:
            level[nodes] = values
            nodes, values = nodes >> 1, np.minimum(values, level[nodes ^ 1])
        self._levels[-1][nodes] = values
