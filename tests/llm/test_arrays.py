"""The steps inside tasks against numpy's own."""

from __future__ import annotations

import numpy as np
import pytest

from footfall.llm.arrays import number_hashes


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
def test_hashes_that_differ_in_their_lowest_bits_alone_stay_apart(size):
    random = np.random.default_rng(size)
    hashes = random.choice(
        [-(2**63), -4, 2**40, 2**63 - 8], size
    ) + random.integers(8, size=size)
    for found, expected in zip(
        number_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        np.testing.assert_array_equal(found, expected)
