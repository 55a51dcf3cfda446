"""Remove benchmark passages from training texts with a generalised suffix automaton.

The automaton (Blumer et al., 1987) accepts every word sequence that occurs in a benchmark item.
Scanning a text with it gives the longest match ending at each word, at a cost independent of the
number of items. A match is removed once it reaches a minimum length or covers a minimum fraction
of an item, whichever takes fewer words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so
matching ignores case, punctuation and line breaks.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.llm import arrays
from milkrun.llm.columns import text_or_empty, unpack_row
from milkrun.operators.ordered import OrderedGroups
from milkrun.sources.scratch import alternating_folders, materialize_with_metrics

_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>,"
    " item_ids array<string>, clean_text string"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Span = tuple[int, int]


class _TokenisedTexts:
    """The normalised words of a batch of texts; `offsets` groups the words by text."""

    def __init__(self, texts: pa.Array):
        data, self.text_starts = arrays.flatten_to_bytes(pc.ascii_lower(texts))
        word_mask = _IS_WORD_BYTE[data]
        self.starts, self.lengths, self.offsets = arrays.find_words(
            word_mask, self.text_starts
        )
        buffers = [
            None,
            pa.py_buffer(arrays.lengths_to_offsets(self.lengths)),
            pa.py_buffer(data[word_mask]),
        ]
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        )


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of several sequences.

    A state represents the substrings with the same end positions. The longest has `length[state]`
    symbols, and the suffix link `link[state]` points to the state of the next shorter suffixes.
    """

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, symbols: list[int]) -> None:
        """Extend the automaton to accept every substring of `symbols`."""
        last = 0
        for symbol in symbols:
            last = self._extend(last, symbol)

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._solid_target(state, symbol)
        new_state = self._new_state({}, 0, self.length[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the transition's target, cloning it unless its length is `length[state] + 1`."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def matches(self, symbols: list[int], longest: int) -> Iterator[tuple[int, int]]:
        """Yield (state, length) of the longest match ending at each symbol, capped at `longest`."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = min(match_length + 1, longest)
                if length[link[state]] >= match_length:
                    state = link[state]
            yield state, match_length


class _BenchmarkIndex:
    """A suffix automaton of benchmark items, marking the states where a match is long enough."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = _TokenisedTexts(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_numpy().astype(np.int64)
        sequences = np.split(symbols, words.offsets[1:-1])
        self._vocabulary = encoded.dictionary
        self._longest = min_words
        self._pairs = pd.Index(
            np.unique(np.concatenate(list(map(self._pair_keys, sequences))))
        )
        self._automaton = SuffixAutomaton()
        for sequence in sequences:
            self._automaton.add(sequence.tolist())

        # Map each state and n-gram size to the items containing that n-gram, and each word to the
        # size of the shortest n-gram ending in it. Out-of-vocabulary words share the last slot.
        items_by_state = defaultdict(lambda: defaultdict(set))
        self._shortest = np.full(len(self._vocabulary) + 1, np.iinfo(np.int64).max)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            ngram_size = max(
                1, min(min_words, math.ceil(round(min_coverage * len(sequence), 9)))
            )
            np.minimum.at(self._shortest, sequence[ngram_size - 1 :], ngram_size)
            for state, match_length in self._automaton.matches(
                sequence.tolist(), ngram_size
            ):
                if match_length == ngram_size:
                    items_by_state[state][ngram_size].add(item_id)
        self._marks = {
            state: list(items_by_size.items())
            for state, items_by_size in items_by_state.items()
        }

    def _pair_keys(self, symbols: np.ndarray) -> np.ndarray:
        return symbols[:-1] * (len(self._vocabulary) + 1) + symbols[1:]

    def _stretches(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[Span]:
        """Return the candidate word ranges to scan with the automaton.

        A match cannot span a bigram that occurs in no item, so the input can be split there,
        and segments too short to contain an indexed n-gram can be skipped.
        """
        is_boundary = np.ones(len(symbols) + 1, bool)
        in_vocabulary = symbols < len(self._vocabulary)
        bigram_starts = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
        is_boundary[bigram_starts + 1] = (
            self._pairs.get_indexer(self._pair_keys(symbols)[bigram_starts]) < 0
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        candidate_ends = np.flatnonzero(
            arrays.positions_within_segments(np.diff(bounds)) + 1
            >= self._shortest[symbols]
        )
        segments = np.unique(np.searchsorted(bounds, candidate_ends, side="right") - 1)
        return zip(
            bounds[segments].tolist(), bounds[segments + 1].tolist(), strict=True
        )

    def hits(
        self, words: _TokenisedTexts
    ) -> Iterator[tuple[int, Span, set[str | None]]]:
        """Yield the text index, word span and item ids of each benchmark n-gram match."""
        word_ids = pc.index_in(words.values, value_set=self._vocabulary)
        symbols = word_ids.fill_null(len(self._vocabulary)).to_numpy().astype(np.int64)
        for segment_start, segment_end in self._stretches(symbols, words.offsets):
            text_index = (
                int(np.searchsorted(words.offsets, segment_start, side="right")) - 1
            )
            matches = self._automaton.matches(
                symbols[segment_start:segment_end].tolist(), self._longest
            )
            for end, (state, match_length) in enumerate(
                matches, segment_start - int(words.offsets[text_index]) + 1
            ):
                while state:
                    for ngram_size, item_ids in self._marks.get(state, ()):
                        if ngram_size <= match_length:
                            yield text_index, (end - ngram_size, end), item_ids
                    state = self._automaton.link[state]


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    texts: pa.Array, text_index: int, spans: list[Span], words: _TokenisedTexts
) -> str:
    """Remove word spans from one text, preserving the separators around each span."""
    data = texts[text_index].as_py().encode()
    retained_chunks = []
    cursor = 0
    word_slice = slice(words.offsets[text_index], words.offsets[text_index + 1])
    starts = words.starts[word_slice] - words.text_starts[text_index]
    lengths = words.lengths[word_slice]
    for start, end in spans:
        retained_chunks.append(data[cursor : starts[start]])
        cursor = starts[end - 1] + lengths[end - 1]
    return b"".join([*retained_chunks, data[cursor:]]).decode()


def _find_contamination(
    index: _BenchmarkIndex, texts: pa.Array, earlier: pa.StructArray
) -> pa.Array:
    """Merge matches from `index` with `earlier` findings. `clean_text` is null if unchanged."""
    words = _TokenisedTexts(texts)
    spans = [
        [(span["start"], span["end"]) for span in previous_spans or ()]
        for previous_spans in pc.struct_field(earlier, "hit_spans").to_pylist()
    ]
    matched_items = [
        set(previous_ids or ())
        for previous_ids in pc.struct_field(earlier, "item_ids").to_pylist()
    ]
    for text_index, span, item_ids in index.hits(words):
        spans[text_index].append(span)
        matched_items[text_index] |= item_ids
    spans = list(map(_merge_spans, spans))
    clean_texts = [
        _remove_spans(texts, i, text_spans, words) if text_spans else None
        for i, text_spans in enumerate(spans)
    ]
    columns = {
        "n_words": pa.array(np.diff(words.offsets)),
        "n_hit": pa.array(
            [sum(end - start for start, end in text_spans) for text_spans in spans],
            pa.int64(),
        ),
        "hit_spans": pa.array(spans, _SPANS_TYPE),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in matched_items], pa.list_(pa.string())
        ),
        "clean_text": pa.array(clean_texts, pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield distinct items in one or more chunks that exceed `chunk_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        text_or_empty().alias("text"),
        F.lit(0).alias("all"),
    ).distinct()
    size = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("bigint") + 1
    with_offsets = OrderedGroups(items, ["all"]).running_sum(
        items, ["item_id", "text"], size, "end"
    )
    chunked, metrics = materialize_with_metrics(
        with_offsets.select(
            "item_id", "text", F.expr(f"(end - 1) DIV {chunk_bytes} AS part")
        ),
        parts=F.collect_set("part"),
    )
    for chunk_id in sorted(metrics["parts"]) or [0]:
        yield chunked.where(F.col("part") == chunk_id).drop("part").toArrow()


def _search_benchmark(
    docs: DataFrame, items: pa.Table, min_words: int, min_coverage: float
) -> Column:
    broadcast = docs.sparkSession.sparkContext.broadcast({"items": items})

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Cache the index in the broadcast value, which a worker reuses across tasks.
        if "index" not in broadcast.value:
            broadcast.value["index"] = _BenchmarkIndex(
                broadcast.value["items"], min_words, min_coverage
            )
        search_slice = functools.partial(_find_contamination, broadcast.value["index"])
        return (arrays.map_slices(search_slice, *columns) for columns in batches)

    return search(text_or_empty("row.text"), "found")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    chunk_bytes: int = 2 << 20,
) -> DataFrame:
    """Find and remove passages of `benchmark` (`item_id`, `text`) from the texts in `docs`.

    A passage is a match of `min_words` words, or of the fraction `min_coverage` of an item's words
    if that is fewer. Adds `n_words`, `n_hit` (words in passages), `hit_spans` (their ranges, end
    exclusive), the sorted `item_ids` as strings, and `clean_text`, replacing any existing columns
    with these names.

    Texts of any length are searched in full, without a shuffle. At most about `chunk_bytes` of
    items is broadcast at a time, and the automaton needs roughly 150 times that in worker memory.
    A larger benchmark takes one pass per chunk, with the same result. A passage shared by several
    items is attributed to all of them.

    Null and empty texts have no words and are left unchanged. Rows with the same `item_id` count
    as one item; matches of an item with a null id are removed but not listed. Duplicate documents
    get identical results, an empty benchmark matches nothing, and empty input gives empty output.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        F.lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>").alias("found"),
    )
    scratch_dirs = alternating_folders(docs.sparkSession)
    for chunk_index, items in enumerate(_split_benchmark(benchmark, chunk_bytes)):
        packed = next(scratch_dirs).hold(packed) if chunk_index else packed
        packed = packed.withColumn(
            "found", _search_benchmark(docs, items, min_words, min_coverage)
        )
    results = unpack_row(packed, F.col("found"))
    return results.withColumn("clean_text", F.coalesce("clean_text", "text"))
