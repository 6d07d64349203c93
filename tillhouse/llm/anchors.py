"""Content-defined anchors (minimizers) for fixed-length sliding windows over text.

A window's *anchor* is the minimum hash over its substrings of about half the window length.
Identical windows have the same anchor, and adjacent windows usually do too.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import mix64, enumerate_runs

# Hash windows in blocks that fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: text index, offset, window count, anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for sliding windows of ``window`` bytes."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: long enough to rarely match by chance, short enough to be shared often."""
        return max(1, self.window // 2 - 1)

    @property
    def reach(self) -> int:
        """Maximum number of windows containing one anchor occurrence; also caps the run length."""
        return self.window - self.anchor_bytes + 1

    @property
    def run_bytes(self) -> int:
        """Maximum number of bytes covered by a run."""
        return self.window + self.reach - 1

    @property
    def overlap(self) -> float:
        """Expected number of runs covering each byte."""
        return 1 + 2 * (self.window - 1) / (self.reach + 1)

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Group all windows of the texts delimited by ``offsets`` into anchor runs."""
        padded = np.concatenate([data, np.zeros(self.window + 8, np.uint8)])
        # A run also ends where windows start to extend past the end of their text.
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets], is_boundary[start_limits] = True, True
        run_anchors = [np.zeros(0, np.uint64)]
        prev_anchor = 0
        for start in range(0, len(data), _WINDOWS_PER_BLOCK):
            anchors = self._anchors(
                padded, start, min(_WINDOWS_PER_BLOCK, len(data) - start)
            )
            block_mask = is_boundary[start : start + len(anchors)]
            block_mask[0] |= anchors[0] != prev_anchor
            block_mask[1:] |= anchors[1:] != anchors[:-1]
            run_anchors.append(anchors[np.flatnonzero(block_mask)])
            prev_anchor = anchors[-1]

        bounds = np.flatnonzero(is_boundary)
        text_idx = enumerate_runs(np.diff(np.searchsorted(bounds, offsets)))[0]
        lengths = np.where(bounds[:-1] < start_limits[text_idx], np.diff(bounds), 0)
        # Periodic text can keep one anchor indefinitely, so split runs every ``reach`` windows.
        run_idx, split_idx = enumerate_runs(-(-lengths // self.reach))
        text_idx = text_idx[run_idx]
        split_offsets = split_idx * self.reach
        return AnchorRuns(
            text_idx,
            bounds[run_idx] + split_offsets - offsets[text_idx],
            np.minimum(lengths[run_idx] - split_offsets, self.reach),
            mix64(np.concatenate(run_anchors)[run_idx]),
        )

    def _anchors(self, padded: np.ndarray, start: int, count: int) -> np.ndarray:
        """Compute anchors for ``count`` windows using a sliding minimum that doubles in width."""
        hashes = np.zeros(count + self.reach - 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            byte_mask = np.uint64(256 ** min(8, self.anchor_bytes - offset) - 1)
            hashes += (
                np.ndarray(len(hashes), "<u8", padded, start + offset, (1,)) & byte_mask
            )
            hashes ^= hashes >> 32
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes
