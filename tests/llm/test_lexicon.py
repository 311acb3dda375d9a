import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketmill.llm.lexicon import StringCache


def lookup_and_get_misses(cache, strings):
    """Look up the strings, verify their values and return the cache misses."""
    misses = []

    def reverse_bytes(uncached):
        misses.extend(uncached.to_pylist())
        return pa.array([string.encode()[::-1] for string in misses], pa.large_binary())

    values = cache.values(pa.array(strings, pa.large_string()), reverse_bytes)
    assert values.to_pylist() == [string.encode()[::-1] for string in strings]
    return misses


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab\0é", max_size=20), unique=True), max_size=5))
def test_values_are_correct_regardless_of_cache_state(batches):
    cache = StringCache(capacity=12, longest=18)
    for strings in batches * 2:
        lookup_and_get_misses(cache, strings)
    assert len(cache) <= 12


def test_cache_respects_length_and_capacity_limits():
    cache = StringCache(capacity=3, longest=4)
    strings = ["", "too long", "a", "ab", "late"]
    assert lookup_and_get_misses(cache, strings) == strings
    assert lookup_and_get_misses(cache, strings[::-1]) == ["late", "too long"]


def test_handles_hash_collisions():
    cache = StringCache(capacity=10, longest=32)
    for middle in "xyxzy":
        lookup_and_get_misses(cache, [f"the same{middle}all over"])
