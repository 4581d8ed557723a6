"""Common prefixes of suffixes, and repeated strings found through them, against plain comparison."""

import numpy as np
import pytest

from shelfwise.llm import repeated_bytes


@pytest.mark.parametrize("letters,size", [(1, 40), (2, 90), (3, 300), (9, 200)])
def test_common_prefixes_equal_plain_comparison(letters, size):
    draw = np.random.default_rng(letters)
    text = draw.integers(1, letters + 1, size)
    text[draw.integers(0, size, 4)] = 0  # piece ends
    text[-1] = 0
    ends = np.flatnonzero(text == 0)
    rest = ends[np.searchsorted(ends, np.arange(size))] - np.arange(size)
    array = repeated_bytes.suffix_array(text.astype(np.int16), size)
    array = array[rest[array] >= 2]
    before, common = repeated_bytes.common_prefixes(text.astype(np.int16), array, rest)
    want_before, want = np.full(size, -1), np.zeros(size, int)
    for a, b in zip(array[:-1], array[1:]):
        want_before[b] = a
        while want[b] < rest[b] and a + want[b] < size and text[a + want[b]] == text[b + want[b]]:
            want[b] += 1
    assert before.tolist() == want_before.tolist() and common.tolist() == want.tolist()


def test_repeated_starts_in_pieces_that_share_a_middle():
    draw = np.random.default_rng(1)
    shared = draw.integers(97, 123, 500).astype(np.uint8)
    pieces = [np.concatenate([draw.integers(97, 123, a), shared, draw.integers(97, 123, b)]).astype(np.uint8) for a, b in ((30, 9), (0, 77), (200, 0))]
    pieces.append(draw.integers(97, 123, 700).astype(np.uint8))
    got = [x.tolist() for x in repeated_bytes.repeated_starts(pieces, 400)]
    assert got == [list(range(30, 131)), list(range(101)), list(range(200, 301)), []]
    assert [x.tolist() for x in repeated_bytes.repeated_strings(pieces, 400)] == got
