"""Plan the bin packing of sequences from a histogram of piece lengths rather than from individual pieces.

Running time and plan size depend only on the sequence capacity, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

Pattern = tuple[int, ...]

MAX_COMBINATION_SIZE = 3
FILL_RETENTION_RATIOS = (1, 0.9, 0.75, 0.5, 0.25, 0)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences to build for each length pattern, using every piece exactly once.

    Pieces whose lengths sum to ``capacity`` are paired first, since that never increases the sequence count. The
    longest remaining piece then starts a sequence, and the free space is filled exactly with one, two or three
    available pieces. Pieces with no exact complement are packed with best-fit decreasing.

    Balanced complements save short pieces for small gaps, while unbalanced ones consume long pieces early.
    Either strategy can leave the residual without short pieces, in which case it helps to repack the last exact
    fills along with it. A plan is generated for each option, and the one with the fewest sequences is returned.
    """
    plans = (
        plan
        for prefer_balanced in (True, False)
        for plan in _generate_candidate_plans(
            _PieceInventory(counts, prefer_balanced), capacity
        )
    )
    return min(plans, key=Counter.total)


def _generate_candidate_plans(
    inventory: _PieceInventory, capacity: int
) -> Iterator[Counter[Pattern]]:
    pair_patterns = [
        (capacity,),
        *((capacity - length, length) for length in range(1, capacity // 2 + 1)),
    ]
    paired = Counter({pattern: inventory.take(pattern) for pattern in pair_patterns})

    fills: Counter[Pattern] = Counter()
    while pattern := inventory.complete(capacity):
        fills[pattern] += inventory.take(pattern)

    exact_fills = [pattern for pattern in fills if sum(pattern) == capacity]
    for ratio in FILL_RETENTION_RATIOS:
        retained_fills = Counter(
            {
                pattern: fills[pattern]
                for pattern in exact_fills[: round(ratio * len(exact_fills))]
            }
        )
        residual: Counter[int] = Counter()
        for pattern, n_sequences in (fills - retained_fills).items():
            residual.update(
                {length: n * n_sequences for length, n in Counter(pattern).items()}
            )
        yield paired + retained_fills + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack pieces in descending length order, placing each in the smallest gap that fits it."""
    sequences_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    sequences_by_gap[capacity].append(((), sum(counts.values())))
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            gap = next(
                gap for gap in range(length, capacity + 1) if sequences_by_gap[gap]
            )
            pattern, n_sequences = sequences_by_gap[gap].pop()
            per_sequence = min(gap // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            if n_filled < n_sequences:
                sequences_by_gap[gap].append((pattern, n_sequences - n_filled))
            sequences_by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            n_remaining -= per_sequence * n_filled

    plan: Counter[Pattern] = Counter()
    for sequences in sequences_by_gap.values():
        for pattern, n_sequences in sequences:
            plan[pattern] += n_sequences
    del plan[()]
    return plan


class _PieceInventory:
    """Available pieces, with a hash index from (piece count, total length) to a combination of lengths.

    The inventory only shrinks, so an exhausted entry advances to the next combination and never backtracks.
    """

    def __init__(self, counts: Mapping[int, int], prefer_balanced: bool):
        self._counts = Counter(counts)
        self._even_first = prefer_balanced
        self._index: dict[tuple[int, int], tuple[Pattern | None, Iterator[Pattern]]] = (
            {}
        )

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return next(
            (length for length in range(limit, 0, -1) if self._counts[length]), 0
        )

    def take(self, pattern: Pattern) -> int:
        """Remove as many complete copies of ``pattern`` as are available and return the number removed."""
        n_sequences = self._available(pattern)
        for length in pattern:
            self._counts[length] -= n_sequences
        return n_sequences

    def complete(self, capacity: int) -> Pattern:
        """Return the longest piece plus an exact complement, if any. Large gaps are first reduced with more long pieces."""
        prefix, gap, complement = [], capacity, None
        while gap and not complement and (length := self.longest(gap)):
            prefix.append(length)
            self._counts[length] -= 1
            gap -= length
            sizes = range(1, MAX_COMBINATION_SIZE + 1)
            if gap <= MAX_COMBINATION_SIZE * length:
                complement = next(
                    filter(None, (self._find(size, gap) for size in sizes)), None
                )
        self._counts.update(prefix)
        return (*prefix, *(complement or ()))

    def _available(self, pattern: Pattern) -> int:
        return min(
            self._counts[length] // pattern.count(length) for length in set(pattern)
        )

    def _find(self, size: int, total: int) -> Pattern | None:
        pattern, candidates = self._index.get((size, total)) or (
            None,
            self._combinations(size, total, total),
        )
        if not (pattern and self._available(pattern)):
            pattern = next(filter(self._available, candidates), None)
            self._index[size, total] = pattern, candidates
        return pattern

    def _combinations(
        self, size: int, total: int, max_length: int
    ) -> Iterator[Pattern]:
        """Yield all combinations of ``size`` available lengths, each at most ``max_length``, that sum to ``total``."""
        if size == 1:
            if self._counts[total]:
                yield (total,)
            return
        first_lengths = range(-(-total // size), min(max_length, total - size + 1) + 1)
        for length in first_lengths if self._even_first else reversed(first_lengths):
            if self._counts[length] and self._find(size - 1, total - length):
                yield from (
                    (length, *rest)
                    for rest in self._combinations(size - 1, total - length, length)
                )
