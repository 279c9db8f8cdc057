"""Plan a data mixture: compute per-source quotas and allocate document tokens to fill them.

Documents with the same set of sources form a pattern. Planning uses only each pattern's total size.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

Source = str | None
Pattern = tuple[Source, ...]

# Number of times a pattern's per-token cost increases in each epoch.
STEPS_PER_EPOCH = 8


class _PathStep(NamedTuple):
    """An augmenting path edge: ``pattern`` sends flow to ``source`` instead of any previous one."""

    pattern: Pattern
    source: Source


def compute_capped_quotas(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess over a cap is redistributed among the other sources by weight. A source without a
    weight gets a quota of zero.
    """
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    quotas = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_shares = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        cap = Fraction(max_epochs * sizes[source])
        quotas[source] = min(remaining * shares[source] / remaining_shares, cap)
        remaining = remaining - quotas[source]
        remaining_shares = remaining_shares - shares[source]
    return quotas


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[tuple[Pattern, Source], int]:
    """Return the number of tokens allocated from each pattern to each of its sources.

    The quotas are filled as far as ``max_epochs`` passes over the patterns allow, at minimum cost.
    A pattern supplies its tokens in equal steps, and a token in the n-th step costs n. The cost is
    therefore convex: unseen text is used before any is repeated, and repeats are spread evenly.

    Uses the successive shortest paths algorithm. Only the steps have a cost, so the shortest path
    always starts at the cheapest step that can still reach a source with residual capacity.
    """
    residual = Counter(quotas)
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    active_patterns = list(sizes)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        still_active = []
        for pattern in active_patterns:
            size = sizes[pattern]
            supply = (
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH
            )
            while supply and (path := _find_augmenting_path(pattern, flow, residual)):
                supply -= _push_flow(path, supply, flow, residual)
            # Once a pattern has no augmenting path, it never has one again.
            if not supply:
                still_active.append(pattern)
        active_patterns = still_active
    return {
        (p, source): n
        for source, inflows in flow.items()
        for p, n in inflows.items()
        if n
    }


def _find_augmenting_path(
    start: Pattern, flow: Mapping[Source, Counter[Pattern]], residual: Counter[Source]
) -> list[_PathStep] | None:
    """Search breadth-first. Patterns supplying a saturated source can reroute to other sources."""
    queue = deque([_PathStep(start, source)] for source in start)
    visited = set(start)
    while queue:
        path = queue.popleft()
        if residual[path[-1].source]:
            return path
        for pattern, amount in flow[path[-1].source].items():
            next_sources = [
                source for source in pattern if amount and source not in visited
            ]
            visited.update(next_sources)
            queue.extend([*path, _PathStep(pattern, source)] for source in next_sources)
    return None


def _push_flow(
    path: list[_PathStep],
    supply: int,
    flow: Mapping[Source, Counter[Pattern]],
    residual: Counter[Source],
) -> int:
    """Push ``supply`` along the path, up to its bottleneck capacity. Return the amount pushed."""
    reverse_edges = [
        _PathStep(step.pattern, prev.source) for prev, step in zip(path, path[1:])
    ]
    amount = min(
        supply, residual[path[-1].source], *(flow[s][p] for p, s in reverse_edges)
    )
    for pattern, source in path:
        flow[source][pattern] += amount
    for pattern, source in reverse_edges:
        flow[source][pattern] -= amount
    residual[path[-1].source] -= amount
    return amount
