"""Tokenise a batch of texts and build the features and edges of a skip-chain CRF graph."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa

from ridetide.llm.pii_examples import CONTEXT_PREFIXES
from ridetide.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from ridetide.llm.skip_chain import Graph
from ridetide.llm.words import Words, mix, expand_ranges, hash_spans

# Labels are encoded as indices into this tuple.
LABELS = ("none", *PATTERN_KINDS, "name", "secret", "id")

_CAPITAL = 1
_DIGIT = 2
_AT = 4
_JOINER = 8
_INNER_CAPITAL = 16
_CASELESS = 32
_IS_UPPER = np.array([chr(code_point).isupper() for code_point in range(0x800)])

# Word hashes of each context prefix, lowercased and without punctuation.
_CONTEXT_PREFIX_HASHES = [
    Words(pa.array([re.sub(r"[\W_]", " ", prefix.lower())])).hashes()
    for prefix in CONTEXT_PREFIXES
]


class Tokens:
    """A tokenised batch. Tokens are alphanumeric runs, optionally joined by a single ``.``, ``-`` or ``@``.

    The graph's ``nodes`` are the tokens that are capitalised, contain a digit, overlap a pattern match or follow
    a context prefix, plus any token with the same normalised form in the same text. The remaining tokens only
    provide context. ``found`` holds the pattern matches as ``(label, start, end)`` rows, with byte offsets into
    the concatenated texts.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts, _token_mask)
        data = words.data
        digits = np.flatnonzero(_in_char_range(data, "0", "9"))
        at_signs = np.flatnonzero(data == ord("@"))
        joiners = np.flatnonzero(words.in_word & _in_char_range(data, "-", "."))
        ascii_upper = np.flatnonzero(_in_char_range(data, "A", "Z"))
        self.found = self._match_patterns(np.concatenate([digits, at_signs]))

        shape = np.zeros(len(words.starts), np.int64)
        upper = np.concatenate([ascii_upper, _two_byte_uppercase_starts(data)])
        is_initial = (
            words.starts[np.searchsorted(words.starts, upper, "right") - 1] == upper
        )
        flag_offsets = {
            _DIGIT: digits,
            _AT: at_signs[words.in_word[at_signs]],
            _JOINER: joiners,
        }
        for flag, offsets in (
            flag_offsets
            | {_CAPITAL: upper[is_initial], _INNER_CAPITAL: upper[~is_initial]}
        ).items():
            shape[np.searchsorted(words.starts, offsets, "right") - 1] |= flag
        # Almost all scripts with a UTF-8 lead byte of 0xD7 (Hebrew) or higher are caseless.
        shape[data[words.starts] >= 0xD7] |= _CASELESS
        self.matched = self.labels_of(self.found)

        # Normalise so that tokens differing only in ASCII case, dots and hyphens get the same hash.
        lowercased = data.copy()
        lowercased[ascii_upper] += 32
        starts, ends = (
            pos - np.searchsorted(joiners, pos) for pos in (words.starts, words.ends)
        )
        hashes = hash_spans(np.delete(lowercased, joiners), starts, ends)
        is_candidate = (
            (shape & (_CAPITAL | _DIGIT) > 0)
            | (self.matched > 0)
            | self._introduced(hashes)
        )
        mention_keys = pd.Index(hashes + mix(words.owner))
        self.nodes = np.flatnonzero(mention_keys.isin(mention_keys[is_candidate]))
        self.graph = Graph(
            self._features(shape, hashes),
            (self._chain_edges(), self._skip_edges(shape, hashes)),
        )

    def labels_of(self, spans: np.ndarray) -> np.ndarray:
        """Return each token's label, taken from the last ``(label, start, end)`` span that overlaps it."""
        first_token = np.searchsorted(self.words.ends, spans[:, 1], "right")
        span_idx, offset = expand_ranges(
            np.searchsorted(self.words.starts, spans[:, 2]) - first_token
        )
        labels = np.zeros(len(self.words.starts), np.int64)
        labels[first_token[span_idx] + offset] = spans[span_idx, 0]
        return labels

    def _match_patterns(self, candidate_offsets: np.ndarray) -> np.ndarray:
        """Return pattern spans, skipping texts with no digit or ``@`` since every pattern requires one."""
        bounds, spans = self.words.bounds, []
        for row in np.unique(np.searchsorted(bounds, candidate_offsets, "right") - 1):
            matches = find_pattern_spans(
                self.words.data[bounds[row] : bounds[row + 1]].tobytes()
            )
            spans += [
                (LABELS.index(kind), bounds[row] + start, bounds[row] + end)
                for kind, start, end in matches
            ]
        return np.array(spans, np.int64).reshape(-1, 3)

    def _introduced(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that directly follow a context prefix in the same text."""
        text_idx = self.words.owner
        follows_prefix = np.zeros(len(hashes), bool)
        for prefix in _CONTEXT_PREFIX_HASHES:
            starts = np.flatnonzero(hashes[: -len(prefix)] == prefix[0])
            is_full_match = (
                hashes[starts[:, None] + np.arange(len(prefix))] == prefix
            ).all(axis=1)
            next_token = starts + len(prefix)
            follows_prefix[
                next_token[is_full_match & (text_idx[starts] == text_idx[next_token])]
            ] = True
        return follows_prefix

    def _features(self, shape: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        words, nodes = self.words, self.nodes

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            """Return the value ``offset`` tokens from each node, or 0 if that falls outside its text."""
            idx = np.clip(nodes + offset, 0, max(len(values) - 1, 0))
            return np.where(
                (idx == nodes + offset) & (words.owner[idx] == words.owner[nodes]),
                values[idx],
                0,
            )

        next_byte = np.append(words.data, np.uint8(0))[words.ends]
        next_byte[words.ends == words.bounds[1:][words.owner]] = 0
        node_shape = shape[nodes]
        length = (words.ends - words.starts)[nodes]
        coarse_shape = np.where(
            node_shape & _DIGIT,
            _DIGIT,
            node_shape & (_CAPITAL | _INNER_CAPITAL | _CASELESS),
        )
        templates = (
            (self.matched[nodes],),
            (node_shape, np.where(node_shape & _DIGIT, np.frexp(length)[1], 0)),
            (coarse_shape, hashes[nodes]),
            (coarse_shape, shift(hashes, -1)),
            (coarse_shape, shift(hashes, -1), shift(hashes, -2)),
            (
                coarse_shape,
                shift(next_byte, -1),
                shift(shape, -1) & (_CAPITAL | _DIGIT),
            ),
            (coarse_shape, next_byte[nodes], shift(shape, 1) & (_CAPITAL | _DIGIT)),
            (shift(hashes, -1) == hashes[nodes], shift(hashes, 1) == hashes[nodes]),
        )
        keys = np.empty((len(nodes), len(templates)), np.uint64)
        for template_idx, parts in enumerate(templates):
            key = mix(np.full(len(nodes), template_idx))
            for part in parts:
                key = mix(key + part.astype(np.uint64))
            keys[:, template_idx] = key
        return keys.view(np.int64)

    def _chain_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Link nodes in the same text that are separated by a single space."""
        words = self.words
        a = self.nodes[:-1]
        b = self.nodes[1:]
        is_adjacent = (words.ends[a] + 1 == words.starts[b]) & (
            words.data[words.ends[a]] == 0x20
        )
        src = np.flatnonzero(is_adjacent & (words.owner[a] == words.owner[b]))
        return src, src + 1

    def _skip_edges(
        self, shape: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Link each node to its next mention anywhere in the text. Skip very short tokens, which repeat by chance."""
        words, nodes = self.words, self.nodes
        eligible = np.flatnonzero(
            (words.ends - words.starts)[nodes] >= np.where(shape[nodes] & _DIGIT, 6, 3)
        )
        mention_keys = hashes[nodes[eligible]] + mix(words.owner[nodes[eligible]])
        order = np.argsort(mention_keys, kind="stable")
        src = eligible[order[:-1]]
        dst = eligible[order[1:]]
        is_edge = (np.diff(mention_keys[order]) == 0) & (nodes[dst] - nodes[src] > 1)
        return src[is_edge], dst[is_edge]


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _two_byte_uppercase_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of two-byte UTF-8 uppercase letters, including Latin, Greek and Cyrillic."""
    lead_offsets = np.flatnonzero((data[:-1] > 0xC2) & (data[:-1] < 0xE0))
    return lead_offsets[
        _IS_UPPER[
            (data[lead_offsets].astype(np.int64) & 31) << 6
            | data[lead_offsets + 1] & 63
        ]
    ]


def _token_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    in_token = (
        _in_char_range(data | 32, "a", "z")
        | _in_char_range(data, "0", "9")
        | (data >= 0x80)
    )
    # UTF-8 sequences with these lead bytes are punctuation and symbols: U+0080 to U+00BF, U+2000 to U+2FFF.
    for lead_byte, width in (0xC2, 2), (0xE2, 3):
        in_token[
            np.minimum(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(width),
                len(data) - 1,
            )
        ] = False
    is_joiner = np.zeros(len(data) + 1, bool)
    is_joiner[1 : len(data) - 1] = (
        (_in_char_range(data, "-", ".") | (data == ord("@")))[1:-1]
        & in_token[:-2]
        & in_token[2:]
    )
    is_joiner[bounds] = is_joiner[bounds - 1] = False
    return in_token | is_joiner[:-1]
