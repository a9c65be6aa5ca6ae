"""Enumerate minimal hitting sets: the minimal sets that intersect every input set. Sets are integer bitmasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def members(bits: int) -> list[int]:
    return [index for index in range(bits.bit_length()) if bits >> index & 1]


def minimal_hitting_sets(sets: Iterable[int]) -> Iterator[int]:
    """Lazily yield each minimal hitting set once, as there can be exponentially many. None exist if any set is empty.

    Based on Murakami and Uno, "Efficient Algorithms for Dualizing Large-Scale Hypergraphs" (2014): add a member of the
    smallest uncovered set, as long as each selected member retains a critical set (one that only it hits).
    """
    sorted_sets = sorted(sets, key=lambda bits: (bits.bit_count(), bits))
    universe_size = max(sorted_sets, default=0).bit_length()
    coverage = [
        sum(1 << index for index, bits in enumerate(sorted_sets) if bits >> member & 1)
        for member in range(universe_size)
    ]

    def extend(
        selected: int, critical_masks: list[int], uncovered: int, candidates: int
    ) -> Iterator[int]:
        if not uncovered:
            yield selected
            return
        branch_mask = (
            sorted_sets[(uncovered & -uncovered).bit_length() - 1] & candidates
        )
        candidates &= ~branch_mask
        for member in members(branch_mask):
            if all(
                remaining_critical := [
                    mask & ~coverage[member] for mask in critical_masks
                ]
            ):
                newly_covered = uncovered & coverage[member]
                yield from extend(
                    selected | 1 << member,
                    [*remaining_critical, newly_covered],
                    uncovered ^ newly_covered,
                    candidates,
                )
            candidates |= 1 << member

    return extend(0, [], (1 << len(sorted_sets)) - 1, (1 << universe_size) - 1)
