"""Encoding and packing against the tokenizers library."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chillgrid.llm import packing, queries


def test_every_capacity_holds():
    rng = np.random.default_rng(3)
    counts = Counter(rng.integers(1, 100, 5000).tolist())
    capacity = packing.Capacity(tokens=128, documents=4, cost=9000, weights=(1.0, 0.5, 0.5))
    load, ranks = defaultdict(list), defaultdict(set)
    counts = {n: c for n, c in counts.items() if n * n <= 9000}
    for length, low, high, first, offset in packing.plan_bins(counts, capacity):
        for rank in range(low, high):
            load[first + rank - low].append((offset, length))
            ranks[length].add(rank)
    assert {n: len(r) for n, r in ranks.items()} == counts
    for pieces in load.values():
        assert len(pieces) <= 4 and sum(n * n for _, n in pieces) <= 9000 and sum(n for _, n in pieces) <= 128
    with pytest.raises(ValueError):
        packing.plan_bins({200: 1}, capacity)
