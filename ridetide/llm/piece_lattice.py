"""Viterbi (max-plus) search over the lattice of all pieces in a text, vectorised across text segments.

For a unigram model, an arc's weight is its piece's score, and the best path is the model's encoding. BPE does not
maximise scores, but its encoding is the unique path on which every adjacent pair of pieces is also the encoding of
its own concatenation (Berglund and van der Merwe, 2023). A BPE arc has weight 0 after such a compatible piece and
-inf otherwise. In both cases the search only needs to store the best piece ending at each position.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ridetide.llm.piece_model import PieceModel
from ridetide.llm.words import (
    to_binary_array,
    code_points,
    mix,
    expand_ranges,
    to_utf8_buffers,
)

_MAX_BATCH_CHARS = 1 << 18
_PAIR_CACHE_SIZE = 1 << 20
_SENTINEL_CODE_POINT = np.array([0x110000], np.uint32)


class Lattice:
    """Runs lattice searches for a single task."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.longest = int(model.lengths.max())
        self._pairs = np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def best_paths(self, texts: list[str]) -> pa.ListArray:
        """Return the piece ids on the best path through each normalised text.

        Texts are split at positions that no piece spans, which lie on all paths. Distinct segments are searched once.
        """
        points = code_points("".join(texts))
        bounds = np.cumsum([0, *map(len, texts)])
        is_cut = self._forced_cuts(points)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        segments = to_binary_array(points, cuts).dictionary_encode()

        data, segment_bounds = to_utf8_buffers(segments.dictionary)
        paths = [
            self._backtrace(*batch)
            for batch in _split_into_batches(data.view(np.uint32), segment_bounds // 4)
        ]
        paths = (
            pa.chunked_array(paths, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(cuts, bounds)), paths.values
        )

    def boundary_states(
        self, points: np.ndarray, cut: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces that can cover the character before ``cut``, and how far each extends past the cut."""
        if cut in (0, len(points)):
            return np.array([self.model.edge]), np.array([0])
        window = points[cut - self.longest : cut + self.longest]
        starts, pieces = self._arcs(window, np.full(len(window), len(window)))
        overhangs = starts + self.model.lengths[pieces] - self.longest
        covers = (starts < self.longest) & (overhangs >= 0)
        return pieces[covers], overhangs[covers]

    def transfer_matrix(self, points: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the best score from each boundary state at ``start`` to each at ``end``, up to an additive constant.

        Text between two forced cuts adds the same score to every entry, so it is skipped.
        """
        entry_states, entry_offsets = self.boundary_states(points, start)
        exit_states, overhangs = self.boundary_states(points, end)
        cuts = np.flatnonzero(self._forced_cuts(points))
        cuts = cuts[(cuts >= start + self.longest) & (cuts <= end - self.longest)]
        parts = (
            [points[: cuts[0]], _SENTINEL_CODE_POINT, points[cuts[-1] : end]]
            if len(cuts)
            else [points[:end]]
        )
        segments = [np.concatenate(parts)[start + offset :] for offset in entry_offsets]

        rows = []
        for batch, bounds in _split_into_batches(
            np.concatenate(segments), np.cumsum([0, *map(len, segments)])
        ):
            scores, last_ids, ends = self._forward(
                batch, bounds, entry_states[len(rows) : len(rows) + len(bounds) - 1]
            )
            for exit_starts in (
                ends[:, None] + overhangs - self.model.lengths[exit_states]
            ):
                rows.append(
                    scores[exit_starts]
                    + self._weights(last_ids[exit_starts], exit_states)
                )
        return np.array(rows)

    def _forced_cuts(self, points: np.ndarray) -> np.ndarray:
        char_ids = self.model.letters.take(points, mode="clip")
        is_cut = np.ones(len(points) + 1, bool)
        is_cut[1:-1] = ~self.model.joinable[char_ids[:-1], char_ids[1:]]
        return is_cut

    def _arcs(
        self, points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of every matching piece that ends at or before ``limits[start]``."""
        model, starts = self.model, np.arange(len(points))
        nodes = model.trie.get_indexer(points.astype(np.int64))
        matches = [
            (starts, np.where(nodes < 0, model.unknown, model.piece_at_node[nodes]))
        ]
        for length in range(1, self.longest):
            is_active = (nodes >= 0) & (starts + length < limits[starts])
            starts = starts[is_active]
            if not len(starts):
                break
            nodes = model.trie.get_indexer(
                (nodes[is_active] + 1) << 21 | points[starts + length]
            )
            pieces = np.where(nodes < 0, -1, model.piece_at_node[nodes])
            matches.append((starts[pieces >= 0], pieces[pieces >= 0]))
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _forward(
        self, points: np.ndarray, bounds: np.ndarray, prev_ids: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return the best score and last piece id at every position, and the end position of each segment."""
        segment_ids, offsets = expand_ranges(np.diff(bounds))
        starts, pieces = self._arcs(points, bounds[1:][segment_ids])
        steps = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))[starts]
        order = np.argsort(steps, kind="stable")
        sources = (starts + segment_ids[starts])[order]
        pieces = pieces[order]
        targets = sources + self.model.lengths[pieces]

        segment_shifts = np.arange(len(bounds) - 1)
        scores = np.full(len(points) + len(segment_shifts), -np.inf)
        last_ids = np.full(len(scores), self.model.edge, np.int32)
        scores[bounds[:-1] + segment_shifts], last_ids[bounds[:-1] + segment_shifts] = (
            0,
            prev_ids,
        )
        for low, high in pairwise([0, *np.cumsum(np.bincount(steps))]):
            source = sources[low:high]
            piece = pieces[low:high]
            target = targets[low:high]
            candidate_scores = scores[source] + self._weights(last_ids[source], piece)
            improved = np.flatnonzero(candidate_scores > scores[target])
            scores[target[improved]], last_ids[target[improved]] = (
                candidate_scores[improved],
                piece[improved],
            )
        return scores, last_ids, bounds[1:] + segment_shifts

    def _backtrace(self, points: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        model = self.model
        _, last_ids, ends = self._forward(points, bounds, model.edge)
        on_path = np.zeros(len(last_ids), bool)
        cursors = ends
        while len(cursors := cursors[last_ids[cursors] != model.edge]):
            on_path[cursors] = True
            cursors = cursors - model.lengths[last_ids[cursors]]
        positions = np.flatnonzero(on_path)

        # Byte fallback: each unknown character is its own segment and is encoded as UTF-8 bytes.
        is_unknown = last_ids[positions] == model.unknown
        encoded_chars = [
            chr(point).encode()
            for point in points[bounds[:-1][last_ids[ends] == model.unknown]]
        ]
        widths = np.ones(len(positions), np.int64)
        widths[is_unknown] = [len(char_bytes) for char_bytes in encoded_chars]
        ids = np.repeat(last_ids[positions], widths)
        ids[np.repeat(is_unknown, widths)] = model.byte_ids[
            np.frombuffer(b"".join(encoded_chars), np.uint8)
        ]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(widths)[np.searchsorted(positions, ends)]), ids
        )

    def _weights(self, prev_ids: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self.model.is_bpe:
            return self.model.scores[pieces]
        # Each cache slot stores one pair, with its compatibility flag in the lowest bit.
        pair_keys = prev_ids.astype(np.int64) << 32 | pieces << 1
        slots = mix(pair_keys).view(np.int64) & (_PAIR_CACHE_SIZE - 1)
        compatible = self._pairs[slots] ^ pair_keys
        if len(misses := np.flatnonzero(compatible >> 1)):
            compatible[misses] = self._stay_apart(prev_ids[misses], pieces[misses])
            self._pairs[slots[misses]] = pair_keys[misses] | compatible[misses]
        return np.where(compatible, 0, -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE builds both pieces without merging across their boundary. Ties go to the leftmost merge."""
        model = self.model
        compatible = model.reachable[right]
        pending = np.flatnonzero(compatible)
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_idx = (left[pending], left_step[pending])
            right_idx = (right[pending], right_step[pending])
            left_score = model.next_merge[left_idx]
            right_score = model.next_merge[right_idx]
            boundary_key = (
                model.last_symbol[left_idx].astype(np.int64) << 32
                | model.first_symbol[right_idx]
            )
            boundary_score = model.merge_scores[model.merges.get_indexer(boundary_key)]
            compatible[pending] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[
                compatible[pending] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return compatible


def _split_into_batches(
    points: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of whole segments, each small enough for one search."""
    batch_starts = np.flatnonzero(np.diff(bounds[:-1] // _MAX_BATCH_CHARS, prepend=-1))
    for start, end in pairwise([*batch_starts, len(bounds) - 1]):
        yield points[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[
            start
        ]
