"""Words and their hashes for a slice of texts at a time, as numpy arrays, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Tasks work through this much text at a time, which bounds their arrays and keeps them in the processor's cache.
SLICE_BYTES = 1 << 20

# The constants of the SplitMix64 generator: its increment and the two multipliers of its output function.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        _, bounds = to_utf8_buffers(batch["text"])
        firsts = np.flatnonzero(np.diff(bounds[:-1] // size, prepend=-1))
        for first, end in zip(firsts, [*firsts[1:], batch.num_rows]):
            yield batch.slice(first, end - first)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def decoded(texts: pa.Array) -> list[str]:
    """The texts as strings, null being empty. Bytes that are no valid UTF-8 become U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(text: str) -> np.ndarray:
    """The code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def expand_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(i, j)`` with ``j < counts[i]``, in order."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def read_integers(data: np.ndarray, at: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The unsigned little-endian integers of one to eight bytes at the given offsets."""
    eights = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    spare_bits = (64 - 8 * widths).astype(np.uint64)
    return eights[at] << spare_bits >> spare_bits


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``, without copying them."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, taken eight at a time. Spans must not be empty."""
    lanes = (ends - starts + 7) >> 3
    span, lane = expand_ranges(lanes)
    at = starts[span] + 8 * lane
    left = ends[span] - at
    hashed = mix(read_integers(data, at, np.minimum(left, 8)) ^ mix(left))
    return np.add.reduceat(hashed, np.cumsum(lanes) - lanes)


def not_blank(data: np.ndarray, _bounds: np.ndarray) -> np.ndarray:
    """Which bytes are none of the ASCII blanks, 0x20 and 0x09 to 0x0D."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """The words of some texts: the longest runs of the bytes that ``in_word`` picks, given all bytes and bounds.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and lies in text ``owner[i]``. Text ``t`` has ``counts[t]`` words,
    from number ``firsts[t]`` on.
    """

    def __init__(
        self,
        texts: pa.Array,
        in_word: Callable[[np.ndarray, np.ndarray], np.ndarray] = not_blank,
    ) -> None:
        self.data, self.bounds = to_utf8_buffers(texts)
        self.in_word = in_word(self.data, self.bounds)
        joined = np.zeros(len(self.data) + 1, bool)
        joined[1:-1] = self.in_word[:-1] & self.in_word[1:]
        joined[self.bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~joined[:-1])
        self.ends = np.flatnonzero(self.in_word & ~joined[1:]) + 1

        edges = np.searchsorted(self.starts, self.bounds)
        self.firsts = edges[:-1]
        self.counts = np.diff(edges)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(
        self, hashes: np.ndarray, size: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first word and a hash of every run of ``size`` words within one text.

        With ``pad_short``, a text that has words but fewer than ``size`` gives one window of all of them.
        """
        # Zeros between the texts keep a window from reaching into the next.
        places = np.arange(len(hashes)) + self.owner * size
        spaced = np.zeros(len(hashes) + (len(self.counts) + 1) * size, np.uint64)
        spaced[places] = hashes
        sums = np.zeros(len(spaced) - size, np.uint64)
        for offset, factor in enumerate(mix(np.arange(size)) | 1):
            sums += spaced[offset : offset + len(sums)] * factor

        whole = np.maximum(
            self.counts - size + 1, np.minimum(self.counts, int(pad_short))
        )
        text, number = expand_ranges(whole)
        first_words = self.firsts[text] + number
        return first_words, mix(sums[places[first_words]])
