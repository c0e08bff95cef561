"""Tests for string factorization and caching against pure Python, on strings near the maximum inline length."""

import random

import pyarrow as pa

from staffscope.llm import short_strings


def generate_random_strings(seed):
    rng = random.Random(seed)
    return [
        "same-start"[: rng.randrange(11)]
        + "".join(rng.choices("ab\0", k=rng.randrange(6)))
        for _ in range(999)
    ]


def test_factorize_returns_distinct_strings_and_indices():
    strings = generate_random_strings(0)
    distinct, indices = short_strings.factorize_strings(pa.array(strings))
    assert (
        sorted(distinct.to_pylist()) == sorted(set(strings))
        and distinct.take(indices).to_pylist() == strings
    )


def test_cache_matches_direct_computation_under_collisions(monkeypatch):
    def repeat_twice(strings):
        return pa.array([2 * string.encode() for string in strings.to_pylist()])

    monkeypatch.setattr(short_strings, "_CACHE_BITS", 6)
    cache = short_strings.StringCache()
    for strings in map(
        pa.array,
        [generate_random_strings(0), generate_random_strings(1), [""], ["a"], ["a"]],
    ):
        assert cache.look_up(strings, repeat_twice) == repeat_twice(strings)
