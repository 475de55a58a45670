"""Genetic operators for a single island of the bin packing job.

As in Falkenauer's grouping genetic algorithm, the genes are whole bins. Crossover injects well-filled
bins from one parent, drops the other parent's bins that contain any of the same items, and reinserts
the displaced items using best fit.
"""

import random
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence

# A bin is a (load, items) pair, where each item is an index into the island's list of lengths.
Bin = tuple[int, tuple[int, ...]]
Packing = list[Bin]

_INJECTED_BINS = 24
_DISSOLVED_BINS = 24


class Island:
    """A bin packing problem: fit items of ``lengths``, sorted longest first, into bins of ``capacity``."""

    def __init__(self, lengths: Sequence[int], capacity: int, seed: str):
        self.lengths, self.capacity = lengths, capacity
        self.random = random.Random(seed)
        num_large_items = sum(2 * length > capacity for length in lengths)
        self.fewest_possible = max(-(-sum(lengths) // capacity), num_large_items)

    def founders(self, population_size: int) -> list[Packing]:
        """Build the initial population by applying best fit to increasingly noisy item orders.

        The first packing is best-fit decreasing, so later elites are never worse than that baseline.
        """

        def sort_with_noise(noise: float) -> list[int]:
            sort_keys = [
                -length * (1 + noise * self.random.random()) for length in self.lengths
            ]
            return sorted(range(len(sort_keys)), key=sort_keys.__getitem__)

        return [
            self.best_fit([], sort_with_noise(i / population_size))
            for i in range(population_size)
        ]

    def evolve(
        self, population: Iterable[Packing], population_size: int, max_children: int
    ) -> list[Packing]:
        """Generate up to ``max_children`` offspring, evicting the least fit. Return the population, fittest first."""
        ranked = sorted((self.cost(packing), packing) for packing in population)[
            :population_size
        ]
        for _ in range(max_children):
            if len(ranked[0][1]) == self.fewest_possible:
                break
            winner = min(self.random.randrange(len(ranked)) for _ in range(3))
            child = self.cross(ranked[winner][1], donor=self.random.choice(ranked)[1])
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child))
                del ranked[population_size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: Packing) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to emptying a bin."""
        return len(packing), -sum(load * load for load, _ in packing)

    def cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject some of the donor's fullest bins into ``receiver``, and repack a few underfilled bins as a mutation."""
        candidates = self.random.sample(donor, min(len(donor), 3 * _INJECTED_BINS))
        injected = sorted(candidates, reverse=True)[
            : self.random.randint(1, max(len(candidates) // 3, 1))
        ]
        donor_items = {item for _, items in injected for item in items}
        retained, dropped = [], []
        for gene in receiver:
            (retained if donor_items.isdisjoint(gene[1]) else dropped).append(gene)
        # Favour emptier bins, but randomise because any bin with free space may block a better packing.
        retained.sort(
            key=lambda gene: (gene[0] - self.capacity) * self.random.random() ** 4
        )
        num_repacked = self.random.randint(1, _DISSOLVED_BINS)
        displaced = [
            item
            for _, items in dropped + retained[:num_repacked]
            for item in items
            if item not in donor_items
        ]
        return self.best_fit(
            *self._trade_up(retained[num_repacked:] + injected, displaced)
        )

    def best_fit(self, bins: Packing, items: Iterable[int]) -> Packing:
        """Place each item in the fullest bin that can hold it, opening a new bin if none can."""
        bins = list(bins)
        open_bins = sorted(
            (self.capacity - load, bin_id)
            for bin_id, (load, _) in enumerate(bins)
            if load < self.capacity
        )
        for item in items:
            length = self.lengths[item]
            best_index = bisect_left(open_bins, (length, 0))
            if best_index == len(open_bins):
                open_bins.append((self.capacity, len(bins)))
                bins.append((0, ()))
            free_space, bin_id = open_bins.pop(best_index)
            bins[bin_id] = (bins[bin_id][0] + length, (*bins[bin_id][1], item))
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return bins

    def encode(self, packing: Packing) -> list[int]:
        """Return the bin id of each item."""
        bin_by_item = {
            item: bin_id for bin_id, (_, items) in enumerate(packing) for item in items
        }
        return [bin_by_item[item] for item in range(len(self.lengths))]

    def decode(self, bin_ids: Sequence[int]) -> Packing:
        """Build a packing from the bin id of each item.

        Ids from another island may overflow bins or leave items unassigned. Those items are placed by best fit.
        """
        loads = defaultdict(int)
        bin_items = defaultdict(list)
        unassigned = list(range(len(bin_ids), len(self.lengths)))
        for item, (bin_id, length) in enumerate(zip(bin_ids, self.lengths)):
            if loads[bin_id] + length > self.capacity:
                unassigned.append(item)
            else:
                loads[bin_id] += length
                bin_items[bin_id].append(item)
        return self.best_fit(
            [(loads[bin_id], tuple(items)) for bin_id, items in bin_items.items()],
            sorted(unassigned),
        )

    def _trade_up(
        self, bins: Packing, displaced: list[int]
    ) -> tuple[Packing, list[int]]:
        """Swap one item per bin for a longer displaced item where it fits, as short items are easier to place.

        Returns the updated bins and the items left displaced, longest first.
        """
        pending = sorted((self.lengths[item], item) for item in displaced)
        num_items = len(self.lengths)
        for bin_id, (load, items) in enumerate(bins):
            free_space = self.capacity - load
            for item in items if free_space else ():
                length = self.lengths[item]
                best_index = bisect_right(pending, (length + free_space, num_items)) - 1
                if best_index >= 0 and pending[best_index][0] > length:
                    new_length, new_item = pending.pop(best_index)
                    bins[bin_id] = (
                        load + new_length - length,
                        (*(other for other in items if other != item), new_item),
                    )
                    insort(pending, (length, item))
                    break
        return bins, [item for _, item in reversed(pending)]
