"""Sort keys, shuffle serialization and sorting for suffixes truncated to a fixed length.

A suffix's leading token is its *anchor*: its 16-byte substring with the lowest hash (a minimizer,
Roberts et al., 2004). Suffixes are ordered by anchor, then by their bytes, then by document.
Equal suffixes have equal anchors, so they are adjacent, as in a plain suffix array. Consecutive
suffixes of a text usually share an anchor too, so they are shuffled together as one *run*. For
50-byte suffixes, this takes under 4 bytes per suffix instead of 50.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from milkrun.llm import arrays

ANCHOR_BYTES = 16

_POSITION_MASK = np.uint64((1 << 24) - 1)
_NUMBER_COLUMNS = 4


@dataclass(frozen=True)
class Runs:
    """A columnar batch of runs, each made of consecutive suffixes that share an anchor.

    `text` has one row per run, centred on the anchor. The run covers `before` bytes preceding the
    anchor and `after` bytes following it, and the rest of the row is zero-padded. `at` is the
    anchor's offset in document `doc`.
    """

    doc: np.ndarray
    at: np.ndarray
    before: np.ndarray
    after: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.doc)

    def __getitem__(self, rows: np.ndarray | slice) -> "Runs":
        return Runs(*(column[rows] for column in vars(self).values()))

    @staticmethod
    def concat(batches: Sequence["Runs"]) -> "Runs":
        """Concatenate batches of runs. At least one batch is required."""
        return Runs(
            *map(np.concatenate, zip(*(vars(batch).values() for batch in batches)))
        )

    @property
    def reach(self) -> int:
        """The maximum number of bytes a suffix can extend on either side of its anchor."""
        return (self.text.shape[1] - ANCHOR_BYTES) // 2

    def around_anchors(self, before: int = 0, after: int = 0) -> np.ndarray:
        """Return each anchor with `before` preceding and `after` following bytes of context."""
        return self.text[:, self.reach - before : self.reach + ANCHOR_BYTES + after]

    def extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run in its document."""
        return self.at - self.before, self.at + ANCHOR_BYTES + self.after

    def split(self) -> "Runs":
        """Explode the runs into one run per suffix."""
        counts = self.before + self.after - self.reach + 1
        runs = self[np.repeat(np.arange(len(self)), counts)]
        before = runs.before - arrays.positions_within_segments(counts)
        after = self.reach - before
        text = runs.text * _coverage_mask(before, after, self.reach)
        return Runs(runs.doc, runs.at, before, after, text)

    def first_suffixes(self) -> np.ndarray:
        """Return the bytes of the first suffix of each run."""
        windows = sliding_window_view(self.text, self.reach + ANCHOR_BYTES, axis=1)
        return windows[np.arange(len(self)), self.reach - self.before]

    def sort_keys(self) -> np.ndarray:
        """Return a binary sort key (anchor, bytes, document) for the first suffix of each run."""
        doc_bytes = (
            (self.doc.view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8").view(np.uint8)
        )
        parts = [self.around_anchors(), self.first_suffixes(), doc_bytes.reshape(-1, 8)]
        return as_strings(np.hstack(parts))

    def pack(self) -> bytes:
        """Serialize and compress the runs. Integers are split into byte planes to compress well."""
        int_bytes = np.stack([self.doc, self.at, self.before, self.after], axis=1).view(
            np.uint8
        )
        text_bytes = self.text[_coverage_mask(self.before, self.after, self.reach)]
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream:
            stream.write(np.array([len(self), self.reach], np.int64))
            stream.write(int_bytes.T.tobytes())
            stream.flush()
            stream.write(text_bytes)
        return sink.getvalue().to_pybytes()

    @staticmethod
    def unpack(packed: bytes) -> "Runs":
        """Deserialize the output of `pack`."""
        raw = np.frombuffer(
            pa.input_stream(pa.py_buffer(packed), "zstd").read(), np.uint8
        )
        num_runs, reach = raw[:16].view(np.int64).tolist()
        byte_planes, text_bytes = np.split(raw[16:], [8 * _NUMBER_COLUMNS * num_runs])
        doc, at, before, after = (
            byte_planes.reshape(8 * _NUMBER_COLUMNS, -1).T.copy().view(np.int64).T
        )
        text = np.zeros((num_runs, 2 * reach + ANCHOR_BYTES), np.uint8)
        text[_coverage_mask(before, after, reach)] = text_bytes
        return Runs(doc, at, before, after, text)


def _coverage_mask(before: np.ndarray, after: np.ndarray, reach: int) -> np.ndarray:
    """Return a boolean mask of the bytes each run covers in its row."""
    column = np.arange(2 * reach + ANCHOR_BYTES)
    extent = np.arange(reach + 1)[:, None]
    return (column >= reach - extent)[before] & (
        column < reach + ANCHOR_BYTES + extent
    )[after]


def as_strings(rows: np.ndarray) -> np.ndarray:
    """Convert each row of bytes to a fixed-width string that compares lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _find_anchor_positions(data: np.ndarray, reach: int) -> np.ndarray:
    """Return the anchor offset of each full-length suffix in `data`. Ties go to the leftmost."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    min_hashes = (
        words[:-8] * arrays.GOLDEN_RATIO_64 + words[8:]
    ) * arrays.GOLDEN_RATIO_64 & ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    while width <= reach:
        step = min(width, reach + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return (min_hashes & _POSITION_MASK).view(np.int64)


def iter_suffix_runs(
    texts: pa.Array, doc_ids: np.ndarray, base_offsets: np.ndarray, length: int
) -> Iterator[Runs]:
    """Yield runs of all `length`-byte suffixes within a single text, one input slice at a time.

    Positions in each text start at its entry in `base_offsets`.
    """
    data, bounds = arrays.flatten_to_bytes(texts)
    reach = length - ANCHOR_BYTES
    tail_lengths = np.minimum(np.diff(bounds), length - 1)
    invalid_starts = arrays.span_indices(bounds[1:] - tail_lengths, tail_lengths)
    for offset in range(0, len(data) - length + 1, arrays.SLICE_BYTES):
        chunk = data[offset : offset + arrays.SLICE_BYTES + length - 1]
        anchors = _find_anchor_positions(chunk, reach)
        anchors[
            invalid_starts[
                slice(*np.searchsorted(invalid_starts, [offset, offset + len(anchors)]))
            ]
            - offset
        ] = -1

        first = np.flatnonzero(arrays.run_starts(anchors))
        last = np.append(first[1:], len(anchors)) - 1
        first, last = first[anchors[first] >= 0], last[anchors[first] >= 0]
        anchor = anchors[first]
        before = anchor - first
        after = last + reach - anchor
        text = sliding_window_view(np.pad(chunk, reach), length + reach)[anchor]
        text *= _coverage_mask(before, after, reach)
        row = np.searchsorted(bounds, offset + anchor, side="right") - 1
        yield Runs(
            doc_ids[row],
            base_offsets[row] + offset + anchor - bounds[row],
            before,
            after,
            text,
        )


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Rank each row of bytes by the number of rows that sort before it. Equal rows share a rank.

    Implements Bentley and Sedgewick (1997) with eight-byte characters: partition a range three
    ways around a pivot character, and advance to the next character only in the equal partition.
    All ranges at the same recursion depth are partitioned in one vectorized step.
    """
    num_rows, width = strings.shape
    padded = np.zeros((num_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    characters = padded.view(">u8").T.astype(np.uint64, order="C").ravel()
    rng = np.random.default_rng(0)

    # `rows` holds the row indices of all active ranges, concatenated. `column_offset` is the
    # offset in `characters` of the character column that each range is partitioned on.
    ranks, rows = np.zeros(num_rows, np.int64), np.arange(num_rows)
    rank, size, column_offset = np.array([[0], [num_rows], [0]])
    while len(rows):
        starts = arrays.lengths_to_offsets(size)[:-1]
        values = characters[rows + np.repeat(column_offset, size)]
        pivots = values[
            starts + (rng.random(len(size)) * size).astype(np.int64)
        ].repeat(size)
        below, above = values < pivots, values > pivots
        num_below, num_above = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in (below, above)
        )
        rows = np.concatenate(
            [rows.compress(mask) for mask in (below, ~(below | above), above)]
        )
        rank = np.concatenate([rank, rank + num_below, rank + size - num_above])
        column_offset = np.concatenate(
            [column_offset, column_offset + num_rows, column_offset]
        )
        size = np.concatenate([num_below, size - num_below - num_above, num_above])

        is_active = (size > 1) & (column_offset < len(characters))
        is_row_active = np.repeat(is_active, size)
        finished = np.flatnonzero(~is_active)
        ranks[rows.compress(~is_row_active)] = np.repeat(rank[finished], size[finished])
        rows = rows.compress(is_row_active)
        rank, size, column_offset = (
            array.compress(is_active) for array in (rank, size, column_offset)
        )
    return ranks
