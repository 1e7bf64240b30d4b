"""Fillings of a sequence that are hard to find, and packings with no sequence too many."""

import random
from collections import Counter

import pytest

from ctrlab.llm.bin_completion import best_filling, complete_bins, fillings, least_sequences, pack_into


def total(filling):
    return sum(length * n for length, n in filling.items())


def fewest_sequences(pieces, room):
    """The true minimum: for every set of pieces, the fewest sequences and then the least in the last one."""
    best = [(1, 0)]
    for chosen in range(1, 1 << len(pieces)):
        ways = []
        for k, piece in enumerate(pieces):
            if chosen >> k & 1:
                full, used = best[chosen ^ 1 << k]
                ways.append((full, used + piece) if used + piece <= room else (full + 1, piece))
        best.append(min(ways))
    return best[-1][0]


def test_filling_behind_many_nearly_full_ones_is_found():
    # Only the odd piece can fill an odd room, and every other piece is tried before it.
    counts = {201: 1, **{length: 9 for length in range(300, 400, 2)}}
    assert total(best_filling(3001, counts)) == 3001


def test_filling_is_the_best_one():
    rng = random.Random(3)
    for _ in range(50):
        counts = dict(Counter(rng.randint(1, 40) for _ in range(8)))
        sums = {0}
        for length, n in counts.items():
            for _ in range(n):
                sums |= {s + length for s in sums}
        room = rng.randint(1, 60)
        assert total(best_filling(room, counts)) == max(s for s in sums if s <= room)


def test_every_filling_is_listed_once():
    found = list(fillings(10, {2: 3, 3: 2, 5: 1, 11: 4}, most_waste=1))
    assert found == [{5: 1, 3: 1, 2: 1}, {3: 2, 2: 2}, {5: 1, 2: 2}, {3: 1, 2: 3}]


@pytest.mark.parametrize("seed", range(4))
def test_no_sequence_too_many(seed):
    rng = random.Random(seed)
    for _ in range(500):
        room = rng.choice([20, 50, 100])
        longest = rng.choice([room, room * 2 // 3, room // 2])
        pieces = [rng.randint(1, longest) for _ in range(rng.randint(1, 9))]
        packed = complete_bins(Counter(pieces), room)
        assert Counter(n for filling, times in packed for n, k in filling.items() for _ in range(k * times)) == Counter(pieces)
        assert all(total(filling) <= room for filling, _ in packed)
        fewest = fewest_sequences(pieces, room)
        assert sum(times for _, times in packed) == fewest
        assert least_sequences(Counter(pieces), room) <= fewest


def test_search_spreads_pieces_that_best_fit_leaves_over():
    lengths = Counter([17, 26, 34, 35, 39, 42, 47, 54])
    assert len(complete_bins(lengths, 100)) == 3
    assert pack_into(lengths, 100, 2) is None
    assert complete_bins({}, 100) == [] == pack_into({}, 100, 0)


def test_many_equal_pieces_are_planned_at_once():
    assert complete_bins({60: 10**9, 40: 10**9}, 100) == [({60: 1, 40: 1}, 10**9)]
