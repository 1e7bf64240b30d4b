"""Bin completion: pack lengths into as few sequences as possible.

A sequence is filled around the longest piece left.  First each takes its fullest filling, which
serves millions of equal sequences at once.  If that takes more sequences than the lengths prove
necessary, it is the incumbent of a branch-and-bound search: the last sequences are opened again
and their pieces are spread over one sequence less.  The search branches over the fillings that
no other one dominates, as long as the waste they leave still allows a better result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

#: Fillings tried for each set of sequences that is opened again.
SEARCH_STEPS = 2_000
#: Sequences opened again at first; each time without success there are twice as many.
FIRST_REOPENED = 16

#: Pieces of one sequence: how many of each length, longest first.
Filling = dict[int, int]


def _reachable(room: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """For each k, a number whose bit s tells whether the k shortest lengths can fill s tokens."""
    within = (1 << (room + 1)) - 1
    sums = [1]
    for length in lengths:
        reached, most, step = sums[-1], min(counts[length], room // length), 1
        while most > 0:
            step = min(step, most)
            reached |= reached << (step * length) & within
            most -= step
            step *= 2
        sums.append(reached)
    return sums


def fillings(room: int, counts: dict[int, int], most_waste: int) -> Iterator[Filling]:
    """All fillings of ``room`` that leave at most ``most_waste`` tokens free, fullest first.

    Of equally full ones those with the longest pieces come first: short pieces are easier to
    place later.  ``counts`` says how many pieces have each length.
    """
    lengths = sorted(length for length, n in counts.items() if n and length <= room)
    sums = _reachable(room, lengths, counts)

    def exactly(total: int, usable: int) -> Iterator[Filling]:
        if not total:
            yield {}
        while total and sums[usable] >> total & 1:
            usable -= 1
            length = lengths[usable]
            for times in range(min(counts[length], total // length), 0, -1):
                if sums[usable] >> (total - times * length) & 1:
                    for rest in exactly(total - times * length, usable):
                        yield {length: times} | rest

    for total in range(room, max(room - most_waste, 0) - 1, -1):
        yield from exactly(total, len(lengths))


def best_filling(room: int, counts: dict[int, int]) -> Filling:
    """The fullest filling of ``room``, with the longest pieces of all equally full ones."""
    return next(fillings(room, counts, room))


def is_dominated(filling: Filling, room: int, counts: dict[int, int]) -> bool:
    """Whether a piece left out could take the place of shorter ones in ``filling``.

    Those shorter pieces fit wherever the longer one would go, so nothing is lost by swapping.
    """
    free = room - sum(length * n for length, n in filling.items())
    every = _reachable(room, list(filling), filling)[-1]
    for length, n in counts.items():
        if n > filling.get(length, 0):
            # A piece cannot take the place of its like.
            others = {k: m for k, m in filling.items() if k != length}
            sums = _reachable(room, list(others), others)[-1] if length in filling else every
            low = max(length - free, 1)
            if length >= low and sums >> low & ((1 << (length - low + 1)) - 1):
                return True
    return False


def least_sequences(counts: dict[int, int], length: int) -> int:
    """A number of sequences that no packing can stay below.

    Pieces longer than half a sequence need one each, and pieces from some length on do not fit
    beside the longest ones; the best of these bounds over all such lengths counts.
    """
    sizes = np.array(sorted(counts), np.int64)
    if not len(sizes):
        return 0
    number = np.array([counts[size] for size in sizes.tolist()], np.int64)
    pieces, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (number, number * sizes))
    half = np.searchsorted(sizes, length // 2, side="right")
    from_length = np.arange(half + 1)
    least = np.append(sizes[:half], 0)
    from_length[-1] = 0
    beside = np.maximum(np.searchsorted(sizes, length - least, side="right"), half)
    room = (pieces[beside] - pieces[half]) * length - (tokens[beside] - tokens[half])
    rest = tokens[half] - tokens[from_length] - room
    return int((pieces[-1] - pieces[half] + np.maximum(0, -(-rest // length))).max())


def pack_into(counts: dict[int, int], length: int, sequences: int, steps: int = SEARCH_STEPS) -> list[Filling] | None:
    """Fillings of at most so many ``sequences`` that hold all pieces.

    None if there are none, or if ``steps`` fillings were tried without finding them.
    """
    failed: dict[frozenset, int] = {}

    def branches(left: Filling, free: int, waste: int) -> Iterator[tuple[Filling, Filling, int]]:
        """Fillings of the next sequence, what each leaves over, and the waste then allowed."""
        state = frozenset(left.items())
        if failed.get(state, -1) >= free or least_sequences(left, length) > free:
            return
        failed[state] = free
        longest = max(left)
        others = {n: k - (n == longest) for n, k in left.items() if k > (n == longest)}
        room = length - longest
        for filling in fillings(room, others, min(waste, room)):
            chosen = {longest: 1} | filling | ({longest: filling[longest] + 1} if longest in filling else {})
            rest = {n: k - chosen.get(n, 0) for n, k in left.items() if k > chosen.get(n, 0)}
            dominated = is_dominated(filling, room, others)
            yield (chosen, rest, -1) if dominated else (
                chosen, rest, waste - room + sum(n * k for n, k in filling.items()))

    waste = sequences * length - sum(n * k for n, k in counts.items())
    if not counts or waste < 0:
        return None if counts else []
    path, done = [branches(counts, sequences, waste)], []
    while path and steps:
        step = next(path[-1], None)
        if step is None:
            path.pop()
            done = done[:-1]
            continue
        steps -= 1
        chosen, rest, waste = step
        if waste < 0:
            continue
        if not rest:
            return [*done, chosen]
        done.append(chosen)
        path.append(branches(rest, sequences - len(done), waste))
    return None


def _fullest_first(counts: dict[int, int], length: int) -> list[tuple[Filling, int]]:
    """Each sequence filled as well as possible: fillings, and how often each is used."""
    left, runs = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = Counter({longest: 1}) + Counter(best_filling(length - longest, left))
        left[longest] += 1
        times = min(left[n] // k for n, k in filling.items())
        for n, k in filling.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        runs.append((dict(filling), times))
    return runs


def complete_bins(counts: dict[int, int], length: int) -> list[tuple[Filling, int]]:
    """Fillings of sequences of ``length`` that hold ``counts[n]`` pieces of each length n.

    Each comes with the number of sequences that it fills.  There are as few as possible if the
    search proves or reaches that within its steps, and never more than best-fit filling takes.
    """
    counts = {n: k for n, k in counts.items() if k}
    runs = _fullest_first(counts, length)
    total, least = sum(times for _, times in runs), least_sequences(counts, length)
    reopened = min(FIRST_REOPENED, total)
    while total > least and reopened <= SEARCH_STEPS:
        kept, opened, missing = list(runs), Counter(), reopened
        while missing:
            filling, times = kept.pop()
            again = min(times, missing)
            opened += Counter({n: k * again for n, k in filling.items()})
            missing -= again
            if times > again:
                kept.append((filling, times - again))
        better = pack_into(dict(opened), length, reopened - 1)
        if better is not None:
            runs = kept + [(filling, 1) for filling in better]
            total = sum(times for _, times in runs)
            reopened = min(reopened, total)
        elif reopened < total:
            reopened = min(2 * reopened, total)
        else:
            break
    return runs
