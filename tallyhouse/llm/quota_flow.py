"""Small planning problems for source mixing: per-source word targets, and their allocation to documents.

Both use only aggregate counts. A *pattern* is a set of sources, representing all documents in exactly those sources.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases during each epoch over a pattern.
COST_STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction | int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split a budget by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's words to its sources, meeting as much of the quotas as possible at minimum cost.

    Each pattern has parallel incoming arcs, one per cost step, and a word on its n-th arc costs n. The cost of using a
    pattern is thus convex, so unused text in any pattern is preferred to repeated text. All other arcs have zero cost,
    so a path costs the same as its first arc, and successive shortest paths reduces to opening the arcs in cost order.
    """
    network = _ResidualNetwork(capacities, quotas)
    active_patterns = list(capacities)
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.raise_to(
                pattern, capacities[pattern] * step // COST_STEPS_PER_EPOCH
            )
        ]
    return network.flow


class _ResidualNetwork:
    """Tracks the current flow and the unmet quota of each source."""

    def __init__(
        self, capacities: Mapping[Pattern, int], quotas: Mapping[Source, int]
    ) -> None:
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in capacities}
        self._unmet = defaultdict(int, quotas)
        self._members = defaultdict(list)
        self._dead_ends: set[Source] = set()
        for pattern in capacities:
            for source in pattern:
                self._members[source].append(pattern)

    def raise_to(self, pattern: Pattern, target_words: int) -> bool:
        """Augment the pattern's flow to ``target_words``. Return False if the quotas cannot absorb that many."""
        while (remaining := target_words - sum(self.flow[pattern].values())) > 0:
            if not (path := self._path_from(pattern)):
                return False
            reverse_arcs = [
                (supplier, source)
                for (_, source), (supplier, _) in zip(path, path[1:], strict=False)
            ]
            bottleneck = min(
                remaining,
                self._unmet[path[-1][1]],
                *(self.flow[supplier][source] for supplier, source in reverse_arcs),
            )
            for supplier, source in path:
                self.flow[supplier][source] += bottleneck
            for supplier, source in reverse_arcs:
                self.flow[supplier][source] -= bottleneck
            self._unmet[path[-1][1]] -= bottleneck
        return True

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to an unmet quota. Each later pattern diverts flow from the preceding source."""
        queue = deque([[(start, source)] for source in start])
        visited = set(start)
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            if self._unmet[source] > 0:
                return path
            for supplier in () if source in self._dead_ends else self._members[source]:
                if self.flow[supplier][source]:
                    queue.extend(
                        [*path, (supplier, next_source)]
                        for next_source in supplier
                        if next_source not in visited
                    )
                    visited.update(supplier)
        self._dead_ends |= visited
        return []
