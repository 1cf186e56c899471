"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

Texts are tokenized into runs of letters and digits, with A-Z lowercased. Each benchmark word is
assigned a short fixed-width code, and every encoded sliding window of the benchmark items is added
to the automaton. Corpus texts are encoded the same way and scanned once. The fixed width lets a
match's end position be converted to a word index, and then to offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    try_element_at,
    when,
)

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_lists,
)
from ledgerflow.llm.rows import drop_rejected_rows
from ledgerflow.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    filter_texts,
    map_texts,
    text_hash,
)
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.ordered import RunningSum, add_window_measures
from ledgerflow.storage.scratch import checkpoint, checkpoint_and_aggregate

WINDOW_WORDS = 10
AUTOMATON_BYTES = 1 << 20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
# The automaton searches a node's children linearly, so keep the alphabet small.
_DIGIT_BITS = 6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return doc_id, text_hash, n_words, item_ids, spans and n_hit for each row of `docs`.

    `benchmark` contains `item_id` and the text columns in `fields`, such as a question and answer.
    A window is `window` consecutive words of a field, or the whole field if it is shorter. `spans`
    holds the maximal runs of words covered by matching windows, as half-open word and character
    ranges in the original text. `item_ids` lists the matched items as sorted strings.

    Null or empty texts have no words or matches, and null or empty fields produce no windows. Items
    with a null id contribute to `spans` but not to `item_ids`. Duplicate documents produce duplicate
    rows, long texts are not truncated, and other columns are ignored. An empty `docs` returns no
    rows, and an empty benchmark produces no matches.

    An automaton uses about 300 bytes of worker memory per byte of benchmark text. Benchmarks larger
    than `automaton_bytes` are matched in multiple passes, with the same result.
    """
    first_chunk, *other_chunks = _split_benchmark(benchmark, fields, automaton_bytes)
    matches_df = _scan(docs, first_chunk, window)
    if other_chunks:
        matches_df = _merge_matches(
            matches_df, _find_matches(docs, other_chunks, window)
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return matches_df.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` matches, preserving all columns.

    A single pass is a filter with no shuffle, regardless of how many rows are dropped. A join is
    only needed to remove matches from the additional passes over a larger benchmark.
    """
    first_chunk, *other_chunks = _split_benchmark(benchmark, fields, automaton_bytes)
    if other_chunks:
        docs = drop_rejected_rows(docs, _find_matches(docs, other_chunks, window))
    matcher_bc = _broadcast_matcher(first_chunk, window)
    return filter_texts(
        docs, lambda texts: _Matcher(**matcher_bc.value).is_clean(texts)
    )


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> list[DataFrame]:
    """Split the benchmark texts into chunks that exceed `max_bytes` by at most one text."""
    items_df = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    text_bytes = octet_length("text")
    items_df, total_bytes = checkpoint_and_aggregate(
        items_df.where(text_bytes > 0).distinct(), F.sum(text_bytes)
    )
    if (total_bytes or 0) <= max_bytes:
        return [items_df]
    items_df = checkpoint(
        add_window_measures(
            items_df, [], ["text", "item_id"], bytes_so_far=RunningSum(text_bytes)
        )
    )
    chunk_id = floor(col("bytes_so_far") / max_bytes)
    return [items_df.where(chunk_id == i) for i in range(total_bytes // max_bytes + 1)]


def _broadcast_matcher(items_df: DataFrame, window: int) -> Broadcast:
    """Build a `_Matcher` for one chunk from `_split_benchmark` and broadcast its fields."""
    return items_df.sparkSession.sparkContext.broadcast(
        vars(_Matcher.of(items_df.toArrow(), window))
    )


def _scan(docs: DataFrame, items_df: DataFrame, window: int) -> DataFrame:
    matcher_bc = _broadcast_matcher(items_df, window)
    texts_df = docs.select("doc_id", text_hash(), "text")
    schema = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"
    return map_texts(
        texts_df, lambda texts: _Matcher(**matcher_bc.value).scan(texts), schema
    )


def _find_matches(
    docs: DataFrame, chunks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return each chunk's matching documents. Passes run sequentially so a worker holds one automaton."""
    match_dfs = (
        _scan(docs, items_df, window).where(F.size("spans") > 0) for items_df in chunks
    )
    return union_all(checkpoint(df) for df in match_dfs)


def _merge_matches(matches_df: DataFrame, extra_df: DataFrame) -> DataFrame:
    """Merge the matches from additional passes into `matches_df`."""
    agg_exprs = (
        flatten(collect_set(name)).alias(f"more_{name}")
        for name in ("item_ids", "spans")
    )
    joined_df = Lookup.of(
        extra_df.groupBy("text_hash").agg(*agg_exprs), "text_hash"
    ).join(matches_df, "left")

    def combine(name: str) -> Column:
        return array_sort(array_union(name, coalesce(f"more_{name}", name)))

    merged_df = joined_df.withColumns(
        {"item_ids": combine("item_ids"), "spans": _merge_spans(combine("spans"))}
    )
    return merged_df.select(*matches_df.columns)


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(spans, array().cast(_SPANS_TYPE), merge_span)


def _encode(words: TokenizedTexts, vocabulary: pa.Array) -> tuple[str, int]:
    """Return the encoded words and the code width. Out-of-vocabulary words share one code."""
    word_ids = (
        pc.index_in(words.spellings(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    width = len(vocabulary).bit_length() // _DIGIT_BITS + 1
    digits = np.empty((len(word_ids), width), np.uint8)
    for i in range(width):
        digits[:, -1 - i] = (word_ids >> (i * _DIGIT_BITS)) & ((1 << _DIGIT_BITS) - 1)
    # Leading digits use a separate alphabet so that a match cannot start inside a code.
    digits[:, 0] += 1 << _DIGIT_BITS
    return digits.tobytes().decode("ascii"), width


@dataclass(frozen=True)
class _Matcher:
    """An automaton mapping patterns to window ids, plus each window's length and benchmark items."""

    automaton: ahocorasick.Automaton
    vocabulary: pa.Array
    item_ids: pa.Array
    window_words: np.ndarray
    window_items: np.ndarray
    window_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Matcher:
        words = TokenizedTexts(items["text"], ALPHANUMERIC)
        vocabulary = words.spellings().unique()
        codes, width = _encode(words, vocabulary)
        item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = pc.index_in(items["item_id"], item_ids).to_pylist()

        items_by_pattern: dict[str, set[int]] = defaultdict(set)
        for item_idx, first, end in zip(
            item_indices, words.bounds[:-1], words.bounds[1:]
        ):
            length = min(window, end - first)
            for start in range(first, end - length + 1) if length else ():
                items_by_pattern[
                    codes[start * width : (start + length) * width]
                ].update({item_idx} - {None})

        automaton = ahocorasick.Automaton()
        for window_id, pattern in enumerate(items_by_pattern):
            automaton.add_word(pattern, window_id)
        automaton.make_automaton()
        return cls(
            automaton,
            vocabulary,
            item_ids,
            window_words=np.array(
                [len(pattern) // width for pattern in items_by_pattern], np.int64
            ),
            window_items=np.fromiter(
                chain.from_iterable(items_by_pattern.values()), np.int64
            ),
            window_bounds=lengths_to_offsets(
                [len(indices) for indices in items_by_pattern.values()]
            ),
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        text_idx, window_ids, first, end = self._occurrences(words)
        return (
            words.counts,
            self._items(text_idx, window_ids, len(texts)),
            _build_spans(words, first, end),
        )

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        return (
            np.bincount(
                self._occurrences(TokenizedTexts(texts, ALPHANUMERIC))[0],
                minlength=len(texts),
            )
            == 0
        )

    def _occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return the text index, window id and half-open word range of each match."""
        codes, width = _encode(words, self.vocabulary)
        matches = self.automaton.iter(codes) if len(self.window_words) else ()
        last_digit, window_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        end = last_digit // width + 1
        first = end - self.window_words[window_ids]
        text_idx = np.searchsorted(words.bounds, end) - 1
        # Texts in a slice are scanned as one string, so discard matches that cross a text boundary.
        in_bounds = first >= words.bounds[text_idx]
        return (
            text_idx[in_bounds],
            window_ids[in_bounds],
            first[in_bounds],
            end[in_bounds],
        )

    def _items(
        self, text_idx: np.ndarray, window: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, window = _distinct_pairs(text_idx, window)
        starts = self.window_bounds[window]
        sizes = self.window_bounds[window + 1] - starts
        text_idx, item_idx = _distinct_pairs(
            np.repeat(text_idx, sizes), self.window_items[concat_ranges(starts, sizes)]
        )
        return to_lists(
            self.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
        )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major << 32 | minor), 1 << 32)


def _build_spans(words: TokenizedTexts, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """Merge the word ranges [first, end) into contiguous spans for each text."""
    size = len(words.starts) + 1
    matched = np.flatnonzero(
        np.cumsum(np.bincount(first, minlength=size) - np.bincount(end, minlength=size))
    )
    text_idx = np.searchsorted(words.bounds, matched, "right") - 1
    runs = find_run_offsets(text_idx, matched - np.arange(len(matched)))
    text_idx, first, last = (
        text_idx[runs[:-1]],
        matched[runs[:-1]],
        matched[runs[1:] - 1],
    )

    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
    text_start, start, stop = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (
            words.text_bounds[text_idx],
            words.starts[first],
            words.ends[last],
        )
    )
    spans = pa.StructArray.from_arrays(
        [first, last + 1, start - text_start, stop - text_start], _SPAN_FIELDS
    )
    return to_lists(spans, np.searchsorted(text_idx, np.arange(len(words.bounds))))
