"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspicious span is expanded into a lattice of
candidate decodings for each character run, with higher costs for less likely obfuscations. The
Viterbi algorithm finds the most likely decoding given those costs and a character language model
trained on the corpus. The unchanged span is always a candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.arrays import from_binary, find_run_offsets, to_binary
from ledgerflow.llm.texts import (
    LETTERS,
    TokenizedTexts,
    make_byte_class_table,
    map_batches,
    iter_text_slices,
)

# Candidate letters for each leetspeak symbol, and the separators inserted between letters.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " .-_*"

# Costs in nats: decoding a symbol as a letter, or keeping it at a word's edge or in its interior;
# dropping a separator; shortening a stretched or double letter; ending a word within spaced-out letters.
_LEET_COST = 1.0
_EDGE_SYMBOL_COST = 5.0
_INNER_SYMBOL_COST = 8.0
_SEPARATOR_COST = 1.0
_STRETCH_COST = 1.0
_DOUBLE_COST = 4.0
_WORD_END_COST = 2.0
_SPACED_OUT_PATTERN = re.compile(rf"(?s)(.([{re.escape(SEPARATORS)}]).(?:\2.)+)(.?)")
_MIN_SPACED_LETTERS = 3
_SPAN_CACHE_SIZE = 100_000

# The model's alphabet has 32 symbols: a word boundary, a to z, and five classes of other letters.
_SYMBOLS, _CONTEXT = 32, 3
_N_STATES = _SYMBOLS**_CONTEXT
_SYMBOL_OF_LAST_BYTE = bytes(
    27 + (byte & 0x3F) % 5 if byte >= 0x80 else byte & 0x1F if LETTERS[byte] else 0
    for byte in range(256)
)
_LEET_BYTES = make_byte_class_table("".join(LEETSPEAK).encode())
_MARK_BYTES = make_byte_class_table(SEPARATORS.strip().encode())
# At a word boundary these are far more likely to be punctuation than leetspeak.
_PUNCTUATION_BYTES = make_byte_class_table(b"!*")


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Estimate log P(symbol | previous three symbols in the word) from `text`, with Witten-Bell smoothing."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_STATES * _SYMBOLS, np.int64)
        for batch in iter_text_slices(batches):
            totals += np.bincount(
                _encode_char_ngrams(batch["text"]), minlength=len(totals)
            )
        ngram_ids = np.flatnonzero(totals)
        yield pa.record_batch({"cell": ngram_ids, "n": totals[ngram_ids]})

    ngram_counts = map_batches(
        docs.select("text"), count_ngrams, "cell bigint, n bigint"
    )
    ngram_counts = ngram_counts.groupBy("cell").sum("n").toArrow()
    counts = np.zeros(_N_STATES * _SYMBOLS)
    counts[ngram_counts[0].to_numpy()] = ngram_counts[1].to_numpy()
    return _smooth_witten_bell(counts.reshape([_SYMBOLS] * (_CONTEXT + 1)))


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    # Obfuscated words tend to be rare, so dampen the counts to stop frequent words from dominating.
    counts = np.sqrt(counts)
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_dropped in reversed(range(_CONTEXT + 1)):
        marginal_counts = counts.sum(axis=tuple(range(n_dropped)))
        n_distinct = np.maximum(
            np.count_nonzero(marginal_counts, axis=-1, keepdims=True), 1
        )
        probs = (marginal_counts + n_distinct * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return np.log(probs).astype(np.float32).ravel()


class Deobfuscator:
    """Decodes obfuscated text using a model from `train_character_model`."""

    def __init__(self, character_model: np.ndarray):
        self._log_chances = memoryview(character_model)
        self._restored = lru_cache(_SPAN_CACHE_SIZE)(self._restore_span)

    def restore(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Decode obfuscated spans to lowercase and return each text's bytes and replacement count."""
        words = TokenizedTexts(texts)
        original = from_binary(texts)[0].tobytes()
        parts = []
        edit_starts = []
        length_deltas = [0]
        cursor = 0
        for start, end in _find_suspicious_spans(words):
            if (decoded := self._restored(original[start:end].lower())) is not None:
                parts += [original[cursor:start], decoded]
                edit_starts.append(start)
                length_deltas.append(len(decoded) - (end - start))
                cursor = end
        edit_offsets = np.searchsorted(edit_starts, words.text_bounds)
        data = np.frombuffer(b"".join([*parts, original[cursor:]]), np.uint8)
        return to_binary(
            data, words.text_bounds + np.cumsum(length_deltas)[edit_offsets]
        ), np.diff(edit_offsets)

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a lowercase span."""
        # Map each model state to its best path's score and a linked list of backpointers.
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for arcs in build_lattice(span):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, cost in arcs:
                for state, (score, backpointer) in paths.items():
                    state, log_prob = self.advance(state, candidate)
                    if (
                        state not in next_paths
                        or score + log_prob - cost > next_paths[state][0]
                    ):
                        next_paths[state] = score + log_prob - cost, (
                            candidate,
                            backpointer,
                        )
            paths = next_paths
        backpointer = paths[
            max(paths, key=lambda state: paths[state][0] + self.advance(state, " ")[1])
        ][1]
        reversed_parts = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_parts.append(candidate)
        return "".join(reversed(reversed_parts))

    def advance(self, state: int, text: str) -> tuple[int, float]:
        """Return the state after `text` and the text's log probability. Words start and end in state 0."""
        log_prob = 0.0
        for code in map(ord, text):
            symbol = _SYMBOL_OF_LAST_BYTE[code if code < 0x80 else 0x80 | code & 0x3F]
            if ngram_id := state * _SYMBOLS + symbol:
                log_prob += self._log_chances[ngram_id]
            state = ngram_id % _N_STATES if symbol else 0
        return state, log_prob

    def _restore_span(self, span: bytes) -> bytes | None:
        decoded = self.decode(span.decode(errors="surrogateescape")).encode(
            errors="surrogateescape"
        )
        return None if decoded == span else decoded


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate text, cost) arcs for each step of the span's lattice."""
    separator = suffix = ""
    if spaced := _SPACED_OUT_PATTERN.fullmatch(span):
        span, separator, suffix = spaced[1][::2], spaced[2], spaced[3]
    runs = [(char, len(list(run))) for char, run in groupby(span)]
    for i, (char, run_length) in enumerate(runs):
        if separator and i:
            yield [("", 0.0), (separator, _WORD_END_COST)]
        symbol_cost = _INNER_SYMBOL_COST if 0 < i < len(runs) - 1 else _EDGE_SYMBOL_COST
        symbol_cost *= min(run_length, 2) * (char in LEETSPEAK)
        arcs = {
            char * run_length: symbol_cost,
            separator.join(char * run_length): symbol_cost,
        }
        yield [
            *arcs.items(),
            *_alternative_decodings(char, run_length, runs[i - 1][0] if i else ""),
        ]
    yield [(suffix, 0.0)]


def _candidate_letters(char: str) -> str:
    return char if char.isalpha() else LEETSPEAK.get(char, "")


def _alternative_decodings(
    char: str, run_length: int, prev_char: str
) -> Iterator[tuple[str, float]]:
    is_letter = char.isalpha()
    letters = _candidate_letters(char)
    if char in SEPARATORS:
        yield "", _SEPARATOR_COST
    elif set(letters) & set(_candidate_letters(prev_char)):
        yield "", _DOUBLE_COST
    shortening_cost = _DOUBLE_COST if run_length == 2 else _STRETCH_COST
    for letter in letters:
        for length in range(1, min(run_length - is_letter, 2) + 1):
            yield letter * length, _LEET_COST * (not is_letter) + shortening_cost * (
                length < run_length
            )


def _encode_char_ngrams(texts: pa.Array) -> np.ndarray:
    """Encode each letter and word end, with its preceding context in the word, as an n-gram id."""
    data, offsets = from_binary(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    last_bytes = data[np.append(data[1:] >> 6 != 0b10, True)]
    symbols = np.frombuffer(
        bytes(_CONTEXT) + last_bytes.tobytes().translate(_SYMBOL_OF_LAST_BYTE), np.uint8
    )
    ngram_ids = symbols[_CONTEXT:].astype(np.int32)
    in_word = True
    for lag in range(1, _CONTEXT + 1):
        prev_symbols = symbols[_CONTEXT - lag : -lag] * in_word
        ngram_ids += prev_symbols * np.int32(_SYMBOLS**lag)
        in_word = prev_symbols > 0
    return ngram_ids[ngram_ids > 0]


def _find_suspicious_spans(words: TokenizedTexts) -> list[tuple[int, int]]:
    """Return the sorted byte ranges of spans that may be obfuscated."""
    data = words.data
    is_letter, is_leet, is_separator, is_punctuation = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (LETTERS, _LEET_BYTES, _MARK_BYTES, _PUNCTUATION_BYTES)
    )
    byte_repeat = data[1:] == data[:-1]
    multibyte_repeat = (data[2:] == data[:-2]) & (data[2:] >= 0x80)
    # Obfuscation patterns as (length in bytes, match mask) pairs.
    patterns = (
        (
            2,
            is_leet[:-1] & is_letter[1:]
            | is_letter[:-1] & is_leet[1:] & ~is_punctuation[1:],
        ),
        (
            3,
            is_letter[:-2]
            & (is_separator[1:-1] & is_letter[2:] | byte_repeat[:-1] & byte_repeat[1:]),
        ),
        (
            6,
            multibyte_repeat[:-3]
            & multibyte_repeat[1:-2]
            & multibyte_repeat[2:-1]
            & multibyte_repeat[3:],
        ),
    )
    suspicious = np.zeros(len(words.starts), bool)
    for length, mask in patterns:
        positions = np.flatnonzero(mask)
        word_idx = np.searchsorted(words.starts, positions, "right") - 1
        suspicious[word_idx[positions + length <= words.ends[word_idx]]] = True

    ends = words.ends.copy()
    for first, last in _find_spaced_runs(words, is_letter, is_leet):
        suspicious[first], suspicious[first + 1 : last + 1], ends[first] = (
            True,
            False,
            ends[last],
        )
    return list(zip(words.starts[suspicious].tolist(), ends[suspicious].tolist()))


def _find_spaced_runs(
    words: TokenizedTexts, is_letter: np.ndarray, is_leet: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each run of single-character words, allowing trailing punctuation."""
    starts, ends = words.starts, words.ends
    tail_bytes = words.lengths - 1 - (words.data[starts] >= 0xC0)
    is_single = (is_letter[starts] | is_leet[starts]) & (
        (tail_bytes == 0) | (tail_bytes == 1) & ~is_letter[ends - 1]
    )
    continues_run = (
        is_single[:-1]
        & (tail_bytes[:-1] == 0)
        & is_single[1:]
        & (starts[1:] == ends[:-1] + 1)
    )
    continues_run &= words.data[ends[:-1]] == ord(" ")
    continues_run[
        words.bounds[(words.bounds > 0) & (words.bounds < len(starts))] - 1
    ] = False
    runs = find_run_offsets(continues_run)
    long_enough = continues_run[runs[:-1]] & (np.diff(runs) >= _MIN_SPACED_LETTERS - 1)
    for first, last in zip(runs[:-1][long_enough], runs[1:][long_enough]):
        if is_letter[starts[first : last + 1]].any():
            yield first, last
