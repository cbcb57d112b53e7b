"""Select an anchor for every window of a text, so that identical windows get the same anchor at any position.

Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): a window's anchor is the minimum hash among its
``choices`` equal-length substrings. Adjacent windows usually share an anchor, so there are few distinct anchors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadloom.llm.kernels.hashing import SpanHasher, splitmix64_mix
from loadloom.llm.kernels.ragged import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    batch_slices,
    run_start_mask,
)
from loadloom.llm.kernels.words import split_on_whitespace

_BATCH_BYTES = 1 << 17
_POSITION_MASK = np.uint64((1 << 32) - 1)


class AnchorConfig(NamedTuple):
    """Settings for anchor selection.

    A window spans ``window`` words or bytes. Each ``home`` partition key is derived from a tile of ``tile``
    consecutive windows in one text.
    """

    by_words: bool
    window: int
    choices: int
    tile: int


class _AnchorRuns(NamedTuple):
    """Runs of windows ``[first, stop)`` in ``row`` that share one occurrence of ``anchor``."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


class _TextBatch:
    """A batch of texts small enough to fit in the CPU cache, with their anchor runs."""

    def __init__(self, rows: pa.Table, config: AnchorConfig, hasher: SpanHasher):
        self.rows = rows
        self._texts = self._units = to_ragged_bytes(rows["content"])
        self._words = split_on_whitespace(self._texts) if config.by_words else None
        if self._words:
            hashes = hasher.spans(
                self._words.data, self._words.starts, self._words.ends
            )
            self._units = Ragged(hashes, self._words.bounds)
        self.runs = _find_anchor_runs(self._units, config, hasher)

    def excerpts(
        self, row: np.ndarray, first: np.ndarray, stop: np.ndarray
    ) -> pa.Array:
        """Return the bytes of the given word or byte ranges."""
        first = self._units.bounds[row] + first
        stop = self._units.bounds[row] + stop
        if self._words:
            first = self._words.starts[first]
            stop = self._words.ends[stop - 1]
        return to_binary_array(self._texts.cut(first, stop)).cast(pa.binary())


def list_anchors(block: pa.Table, config: AnchorConfig) -> pa.Table:
    """Return each distinct ``anchor`` in a block, with its minimum ``home`` and whether it is ``repeated`` there."""
    partial_aggregates = []
    for batch in _iter_batches(block, config):
        row, first, _, anchor = batch.runs
        row_hashes = splitmix64_mix(
            batch.rows["content_key"].to_numpy() + batch.rows["start"].to_numpy()
        ).view(np.int64)
        home = splitmix64_mix(row_hashes[row] + first // config.tile).view(np.int64)
        partial_aggregates.append(
            _aggregate_anchors(anchor, home, batch.rows["copies"].to_numpy()[row])
        )
    anchor, home, count = _aggregate_anchors(
        *map(np.concatenate, zip(*partial_aggregates))
    )
    block_ids = pa.repeat(block["block"][0], len(anchor))
    return pa.table(
        {"block": block_ids, "anchor": anchor, "home": home, "repeated": count > 1}
    )


def extract_segments(
    block: pa.Table, homes: pa.Table, config: AnchorConfig
) -> pa.Table:
    """Extract maximal segments, capped at about one tile, whose anchors all map to the same ``home`` in ``homes``."""
    homes = homes.sort_by("anchor")
    anchors = homes["anchor"].to_numpy()
    anchor_homes = homes["home"].to_numpy()
    segments = []
    for batch in _iter_batches(block, config):
        anchor_indices = np.searchsorted(anchors, batch.runs.anchor)
        matched_runs = np.flatnonzero(anchor_indices < len(anchors))
        matched_runs = matched_runs[
            anchors[anchor_indices[matched_runs]] == batch.runs.anchor[matched_runs]
        ]
        row, first, stop, _ = (column[matched_runs] for column in batch.runs)
        home = anchor_homes[anchor_indices[matched_runs]]

        is_start = run_start_mask(row, home) | (first != np.roll(stop, 1))
        is_start |= run_start_mask(
            (first - first[is_start][np.cumsum(is_start) - 1]) // config.tile
        )
        row, first, stop = row[is_start], first[is_start], stop[np.roll(is_start, -1)]
        doc_columns = {
            name: batch.rows[name].take(row)
            for name in ("doc_id", "content_key", "copies")
        }
        start = batch.rows["start"].to_numpy()[row] + first
        content = batch.excerpts(row, first, stop + config.window - 1)
        segments.append(
            pa.table(
                {
                    **doc_columns,
                    "start": start,
                    "content": content,
                    "home": home[is_start],
                }
            )
        )
    return pa.concat_tables(segments)


def _iter_batches(block: pa.Table, config: AnchorConfig) -> Iterator[_TextBatch]:
    hasher = SpanHasher()
    return (
        _TextBatch(block[rows], config, hasher)
        for rows in batch_slices(
            to_ragged_bytes(block["content"]).lengths, _BATCH_BYTES
        )
    )


def _find_anchor_runs(
    units: Ragged, config: AnchorConfig, hasher: SpanHasher
) -> _AnchorRuns:
    choices = min(config.choices, config.window)
    hashes = hasher.windows(units.values, config.window - choices + 1)
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    stops = np.maximum(units.bounds[1:] - config.window + 1, units.bounds[:-1])
    is_boundary = np.zeros(len(units.values) + 1, bool)
    is_boundary[: len(rolling_min)] = run_start_mask(rolling_min)
    is_boundary[units.bounds] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    row = units.row_of(boundaries[:-1])
    in_bounds = boundaries[:-1] < stops[row]
    row = row[in_bounds]
    first = boundaries[:-1][in_bounds]
    stop = boundaries[1:][in_bounds]
    anchor = hashes[rolling_min[first] & _POSITION_MASK].view(np.int64)
    return _AnchorRuns(row, first - units.bounds[row], stop - units.bounds[row], anchor)


def _aggregate_anchors(
    anchor: np.ndarray, home: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(anchor)
    group_starts = np.flatnonzero(run_start_mask(anchor[order]))
    return (
        anchor[order[group_starts]],
        np.minimum.reduceat(home[order], group_starts),
        np.add.reduceat(count[order], group_starts),
    )
