"""Unit tests for the array kernels, using randomized inputs."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from docketline.llm.kernels import minimizers, suffix_sort
from docketline.llm.kernels.chunks import group_aligned_chunks
from docketline.llm.kernels.difference_cover import smallest_cover
from docketline.llm.kernels.knapsack import RESERVE, fit_budget
from docketline.llm.tokens.length_table import TokenLengthTable


def generate_repetitive_bytes(rng: np.random.Generator, length: int) -> np.ndarray:
    data = np.resize(rng.choice([0, 1, 255], rng.integers(1, 90)), length).astype(
        np.uint8
    )
    data[rng.integers(0, length, length // 150)] = 7
    return data


@pytest.mark.parametrize(
    "period, size", [(2, 2), (3, 2), (7, 3), (13, 4), (16, 5), (21, 5), (31, 6)]
)
def test_every_position_pair_shifts_into_difference_cover(period, size):
    cover = smallest_cover(period)
    left, right = np.indices((period, period))
    assert len(cover.residues) == size
    assert (cover.holds(left + cover.shifts) & cover.holds(right + cover.shifts)).all()


@pytest.mark.parametrize(
    "period, depth", [(2, 4), (3, 7), (7, 14), (7, 33), (13, 64), (31, 400)]
)
@pytest.mark.parametrize("seed", range(4))
def test_buckets_form_the_suffix_array(monkeypatch, period, depth, seed):
    monkeypatch.setattr(suffix_sort, "SUFFIXES_PER_BUCKET", 128)
    text = generate_repetitive_bytes(np.random.default_rng(seed), 2_000)
    suffixes = np.arange(len(text) - depth + 1)
    buckets = suffix_sort.SuffixSorter(text, depth, smallest_cover(period)).buckets(
        suffixes
    )
    suffix_array, differs_from_prev = map(np.concatenate, zip(*buckets))
    prefixes = [text[start : start + depth].tobytes() for start in suffix_array]
    assert sorted(suffix_array) == list(suffixes)
    assert prefixes == sorted(prefixes)
    assert differs_from_prev.tolist() == [
        True,
        *(prev != curr for prev, curr in itertools.pairwise(prefixes)),
    ]


@pytest.mark.parametrize("seed_length", [1, 6, 30])
def test_each_substring_is_in_one_segment_and_equal_substrings_share_a_key(seed_length):
    rng = np.random.default_rng(seed_length)
    ends = np.cumsum([0, 29, 30, 31, 0, 70_000, 500, 3])
    length = 30
    data = generate_repetitive_bytes(rng, ends[-1])
    key_by_substring = {}
    starts = []
    for segments in minimizers.split_by_minimizer(data, ends, length, seed_length):
        assert segments.n_strings.max() <= minimizers.MAX_STRINGS_PER_PIECE
        for segment_start, n_strings, key, _ in zip(*segments):
            for start in range(segment_start, segment_start + n_strings):
                starts.append(start)
                assert (
                    key_by_substring.setdefault(
                        data[start : start + length].tobytes(), key
                    )
                    == key
                )
    text_bounds = itertools.pairwise([0, *ends])
    assert starts == [
        start
        for text_start, end in text_bounds
        for start in range(text_start, end - length + 1)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_fit_budget_is_optimal_for_small_budgets(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(np.arange(1, 200), 4, replace=False)
    counts = rng.integers(1, 7, 4)
    budget = int(rng.integers(0, lengths @ counts + 1))
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in itertools.product(*(range(n + 1) for n in counts))
    )
    selected_counts = fit_budget(lengths, counts, budget, seed)
    assert abs(lengths @ selected_counts - budget) == min_error
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_fit_budget_meets_large_budget_exactly_without_length_bias():
    lengths = np.arange(3, 3_000, 7)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert budget > RESERVE and lengths @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=0.001)


@pytest.mark.parametrize("size", [0, 1, 1_000])
def test_length_table_lookup_finds_only_stored_keys(size):
    colliding_keys = np.arange(2 * size + 1, dtype=np.uint64) << 8
    table = TokenLengthTable(colliding_keys[:size], np.arange(size))
    assert table.lookup(colliding_keys).tolist() == [
        *range(size),
        *[TokenLengthTable.ABSENT] * (size + 1),
    ]


def test_chunks_never_split_a_group():
    keys = np.repeat(np.arange(40), np.arange(40) % 9 * 3)
    batches = pa.table({"key": keys}).to_batches(7)
    chunks = [
        chunk["key"].to_pylist() for chunk in group_aligned_chunks(batches, ["key"], 10)
    ]
    assert list(itertools.chain(*chunks)) == keys.tolist()
    assert all(prev[-1] != curr[0] for prev, curr in itertools.pairwise(chunks))
    assert max(map(len, chunks)) < 10 + 24
