import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.hashing import GOLDEN_GAMMA, rolling_hashes, is_in

LOW_CARDINALITY_LISTS = st.lists(st.sampled_from([0, 1, 7, 2**63, 2**64 - 1]))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 14))
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(value * GOLDEN_GAMMA**power for power, value in enumerate(reversed(window)))
        % 2**64
        for window in windows
    ]
    assert rolling_hashes(np.array(values, np.uint64), width).tolist() == expected


@settings(deadline=None)
@given(LOW_CARDINALITY_LISTS, LOW_CARDINALITY_LISTS)
def test_is_in_matches_list_membership(values, lookup_values):
    mask = is_in(np.array(values, np.uint64), np.array(lookup_values, np.uint64))
    assert mask.tolist() == [value in lookup_values for value in values]
