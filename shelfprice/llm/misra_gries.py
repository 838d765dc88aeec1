"""Mergeable Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", PODS 2012)."""

from dataclasses import dataclass, field

import numpy as np

from shelfprice.llm.shards import RecordLayout, Tally


@dataclass(frozen=True)
class Summary:
    """A heavy-hitters sketch of up to ``capacity`` hashed ``keys`` and their estimated ``counts``.

    Counts are underestimated by at most ``deficit``, and an untracked key has occurred at most
    ``deficit`` times. Each unit of deficit discards more than ``capacity`` occurrences, so the
    deficit never exceeds the total count divided by ``capacity + 1``.
    """

    capacity: int
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    deficit: int = 0

    def merge(self, other: "Summary") -> "Summary":
        """Return the merged summary. ``other`` may hold exact counts for any number of keys."""
        combined = [
            np.append(self.keys, other.keys),
            np.append(self.counts, other.counts),
        ]
        keys, _, (counts,) = Tally.of(combined, RecordLayout())
        excess = len(keys) - self.capacity
        decrement = (
            int(np.partition(counts, excess - 1)[excess - 1]) if excess > 0 else 0
        )
        keep_mask = counts > decrement
        deficit = self.deficit + other.deficit + decrement
        return Summary(
            self.capacity, keys[keep_mask], counts[keep_mask] - decrement, deficit
        )

    def reaching(self, threshold: int) -> np.ndarray:
        """Return keys that may have occurred at least ``threshold`` times (no false negatives)."""
        if self.deficit >= threshold:
            raise ValueError(
                "The capacity must exceed the mass divided by the threshold"
            )
        return self.keys[self.counts + self.deficit >= threshold]
