"""Content-defined text segmentation, in which identical byte windows always get the same anchor.

A window's anchor is its minimiser, the substring with the lowest hash (Roberts et al., 2004). It
depends only on the window's content. A segment is a run of windows that share one anchor.
"""

from dataclasses import dataclass

import numpy as np

from shelfprice.llm.arrays import run_start_mask, sliding_uint64, expand_ranges, sums

_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments using a sliding window of ``window`` bytes (at least eight)."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        """The anchor length, a power of two near a third of the window size.

        This is long enough to rarely repeat and short enough to be shared by many windows.
        """
        return 1 << max((self.window // 3).bit_length() - 1, 3)

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.window - self.anchor_bytes + 1

    def _anchor_hashes(self, words: np.ndarray) -> np.ndarray:
        hashes, width = words * 0x9E3779B97F4A7C15, 8
        while width < self.anchor_bytes:
            left = hashes[:-width]
            hashes = ((left ^ left >> 29) + 3 * hashes[width:]) * 0xBF58476D1CE4E5B9
            width *= 2
        return hashes

    def _anchor_positions(self, hashes: np.ndarray) -> np.ndarray:
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.leads:
            step = min(width, self.leads - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & _POSITION_MASK).view(np.int64)

    def _echoes(
        self, words: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the segments that duplicate the previous segment in the same text."""
        sizes = window_counts + self.window - 1
        matches = 1 + np.flatnonzero(
            (window_counts[1:] == window_counts[:-1])
            & (np.diff(starts) == window_counts[1:])
        )
        for offset in range(0, sizes[matches].max(initial=0), 8):
            positions = starts[matches] + np.minimum(offset, sizes[matches] - 8)
            matches = matches[
                words[positions] == words[positions - window_counts[matches]]
            ]
        return np.bincount(matches, minlength=len(starts)) > 0

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return each segment's source ``row``, ``anchor`` hash, ``start`` and ``windows`` count.

        ``lead`` is the anchor's offset from the segment start. Periodic text would produce one
        segment per period, so consecutive duplicates are merged into the first. ``covered`` is the
        window count including the merged segments.
        """
        words = sliding_uint64(data)
        hashes = self._anchor_hashes(words)
        window_starts = expand_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.window + 1, 0)
        )
        anchors = self._anchor_positions(hashes)[window_starts]
        run_starts = np.flatnonzero(run_start_mask(anchors))
        starts = window_starts[run_starts]
        window_counts = np.diff(run_starts, append=len(window_starts))
        keep_indices = np.flatnonzero(~self._echoes(words, starts, window_counts))
        starts = starts[keep_indices]
        anchors = anchors[run_starts[keep_indices]]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        return {
            "row": rows,
            "anchor": hashes[anchors].view(np.int64),
            "start": (starts - offsets[rows]).astype(np.int32),
            "windows": window_counts[keep_indices].astype(np.int32),
            "lead": (anchors - starts).astype(np.int32),
            "covered": sums(
                window_counts, np.append(keep_indices, len(window_counts))
            ).astype(np.int32),
        }
