import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readerpulse.llm.count_tree import (
    CountTree,
    to_common_dimension,
    build_count_vectors,
)
from readerpulse.llm.hilbert import hilbert_keys
from readerpulse.llm.merge_tree import MergeRules
from readerpulse.llm.quality import STATISTICS, FourierMap, fit_isotonic_curve
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.shingles import shingle_sets
from readerpulse.llm.weak_labels import aggregate_votes
from tests.llm.corpus import mutate_text, generate_text

property_settings = settings(deadline=None, database=None)


@property_settings
@given(
    st.lists(st.text("aAbé\x00 \n", max_size=40), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    tokenized = [text.encode().lower().split() for text in texts]
    reference_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    hashed_sets = [
        set(row) for row in shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    for i, j in product(range(len(texts)), repeat=2):
        assert len(hashed_sets[i] & hashed_sets[j]) == len(
            reference_sets[i] & reference_sets[j]
        )


def test_count_tree_keeps_every_similar_pair_and_prunes_most_others():
    rng = random.Random(1)
    base_texts = [generate_text(rng, rng.randint(150, 400)) for _ in range(60)]
    texts = [
        mutate_text(rng, base, rng.randrange(8))
        for base in base_texts
        for _ in range(4)
    ]
    shingles = shingle_sets(pa.array(texts), 4)
    tree = CountTree(to_common_dimension(build_count_vectors(shingles)), Fraction(4, 5))
    root = tree.load(np.arange(len(texts)))
    candidates = [
        tuple(sorted(pair)) for pair in tree.candidates(root, root).T.tolist()
    ]
    indexed_sets = list(enumerate(map(set, shingles)))
    expected = {
        (i, j)
        for (i, a), (j, b) in combinations(indexed_sets, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert root.children and expected and expected <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= 60 * 6


@property_settings
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6), st.randoms())
def test_merge_tree_merges_leftmost_lowest_rank_pair_first(words, rng):
    pairs = rng.sample(list(product(range(5), repeat=2)), 14)
    rules = {pair: (rank, rng.randrange(5)) for rank, pair in enumerate(pairs)}

    def merge_brute_force(word: list[int]) -> list[int]:
        while candidates := [
            (rules[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in rules
        ]:
            (_, merged), i = min(candidates)
            word = [*word[:i], merged, *word[i + 2 :]]
        return word

    merges = MergeRules(
        np.array([(*pair, merged) for pair, (_, merged) in rules.items()])
    )
    symbols = Ragged.of_sizes(np.array(sum(words, []), np.int32), list(map(len, words)))
    assert [row.tolist() for row in merges.apply(symbols)] == list(
        map(merge_brute_force, words)
    )


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(len(STATISTICS), 20))
    fourier_map = FourierMap.draw(np.ones(len(STATISTICS)), 20_000, 4.0)
    features = fourier_map(pa.record_batch(list(points), names=STATISTICS))[:, :-1]
    squared_distances = np.square(points[:, :, None] - points[:, None, :]).sum(axis=0)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 32), abs=0.04
    )


def test_isotonic_curve_pools_decreasing_bins_by_weight():
    _, probabilities = fit_isotonic_curve(
        [(0.1, 0, 2), (0.2, 1, 1), (0.3, 1, 2), (0.4, 0, 2), (0.9, 4, 4)]
    )
    assert probabilities.tolist() == [0, 0.4, 0.4, 0.4, 1]


def test_reliabilities_are_estimated_without_ground_truth():
    rng = np.random.default_rng(1)
    reliability = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliability, true_labels, -true_labels)
    votes *= rng.random((50_000, 4)) < 0.8
    estimated, _ = aggregate_votes(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliability, abs=0.015)
