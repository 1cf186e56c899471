"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts the words, assigns them ids, and counts the highest-order n-grams. The task that
aggregates a shard writes it as sorted hash arrays and emits the inputs for the next lower order: a
continuation count for each n-gram's suffix, and follower counts for its context. Every shuffle is
keyed by the full n-gram and pre-aggregated map-side, so frequent words or contexts cause no skew.
Scoring memory-maps the arrays and requires no shuffle.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    downcast_unsigned,
    concat_ranges,
    row_sums,
)
from ledgerflow.llm.hash_arrays import HashArrays, MappedArrays
from ledgerflow.llm.tallies import (
    BLOCK_SCHEMA,
    CountTable,
    report,
    collect_topic_totals,
    aggregate_shards,
)
from ledgerflow.llm.texts import (
    TokenizedTexts,
    map_batches,
    map_texts,
    iter_text_slices,
)
from ledgerflow.storage.folders import Folder
from ledgerflow.storage.scratch import create_scratch_folder

_END_HASH = np.uint64(0)
# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Discounts for counts 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TEXT_BYTES_PER_DISTINCT_WORD = 32
_MIN_SHARD_SIZE = 100_000
_SCORING_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class KneserNeyModel:
    """A picklable model holding the array locations, discounts and corpus statistics."""

    vocabulary: HashArrays
    ngrams: tuple[HashArrays, ...]
    discounts: tuple[tuple[float, float, float], ...]
    root_followers: tuple[int, int, int, int]
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs`, including duplicate ids or texts. Other columns are ignored.

        Output columns: doc_id; n_tokens; n_known, the number of tokens seen in training; `score`,
        the log10 probability of the whole text; its `perplexity`; and `base_score`, the log10
        probability under an add-one smoothed unigram model. A null or empty text is scored as just
        the end token, long texts are not truncated, and an empty input returns no rows.
        """
        for arrays in (self.vocabulary, *self.ngrams):
            arrays.share_with_workers(docs.sparkSession)
        schema = "n_tokens bigint, n_known bigint, base_score double, score double"
        scores_df = map_texts(
            docs.select("doc_id", "text"), _Scorer(self), schema, _SCORING_SLICE_BYTES
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    task_ngrams: int = 1_500_000,
    local_copies: bool = False,
) -> KneserNeyModel:
    """Train on all n-grams in `text`, including duplicate rows. An empty input gives a uniform model.

    The arrays are written to new subfolders of `folder`, which defaults to application-scoped scratch
    space. They are about the same size as the text. Executors memory-map them in place if the folder
    is mounted, unless `local_copies` is set. Each task holds about `task_ngrams` n-grams at 200 bytes
    each; larger executors can use a higher value to produce fewer files.
    """
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "ngrams").location

    def create_arrays(name: str, n_entries: float) -> HashArrays:
        parallelism = min(
            spark.sparkContext.defaultParallelism, ceil(n_entries / _MIN_SHARD_SIZE)
        )
        output_dir = Folder(spark, f"{folder}/{name}-{uuid4().hex}")
        output_dir.create()
        is_mounted = output_dir.location.startswith("file:") and not local_copies
        return HashArrays(
            output_dir.location,
            max(1, parallelism, ceil(n_entries / task_ngrams)),
            is_mounted,
        )

    texts_df = docs.select("text")
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).collect()[0][0] or 0
    vocabulary = create_arrays("words", text_bytes / _TEXT_BYTES_PER_DISTINCT_WORD)
    blocks = map_batches(
        texts_df, partial(_count_words, vocabulary, task_ngrams), BLOCK_SCHEMA
    )
    blocks = aggregate_shards(
        blocks, vocabulary, (1, 1), partial(_store_words, vocabulary)
    )
    train_tokens, distinct_tokens = collect_topic_totals(blocks)[0]
    vocabulary.share_with_workers(spark)

    ngrams = [
        create_arrays(f"{n}-grams", train_tokens if n > 1 else train_tokens / 4)
        for n in range(1, order + 1)
    ]
    blocks = map_batches(
        texts_df, partial(_count_ngrams, vocabulary, ngrams, task_ngrams), BLOCK_SCHEMA
    )
    for n in range(order, 0, -1):
        widths = (n, 1 if n == order else 5)
        blocks = aggregate_shards(
            blocks, ngrams[n - 1], widths, partial(_store_ngrams, ngrams[:n])
        )
    totals = collect_topic_totals(blocks)
    return KneserNeyModel(
        vocabulary,
        tuple(ngrams),
        discounts=tuple(estimate_discounts(totals[n]) for n in range(1, order + 1)),
        root_followers=tuple(totals[0]),
        train_tokens=train_tokens,
        distinct_tokens=distinct_tokens,
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the token count of each text."""
    words = TokenizedTexts(texts)
    return np.insert(words.hashes(), words.bounds[1:], _END_HASH), words.counts + 1


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield `_hash_tokens` output in chunks of about `size` tokens, without splitting a text."""
    buffer = []
    for batch in iter_text_slices(batches):
        buffer.append(_hash_tokens(batch["text"]))
        if sum(len(tokens) for tokens, _ in buffer) >= size:
            chunk, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield chunk
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pad_token_ids(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend `order - 1` start ids to each text. Return the padded array and the positions of `ids` in it."""
    positions = concat_ranges(np.cumsum(lengths + order - 1) - lengths, lengths)
    padded = np.full(positions[-1] + 1, _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _count_words(
    vocabulary: HashArrays, size: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for tokens, _ in _iter_token_chunks(batches, size):
        unique_tokens, counts = np.unique(tokens, return_counts=True)
        yield CountTable([unique_tokens], [downcast_unsigned(counts)]).blocks(
            vocabulary
        )


def _store_words(
    vocabulary: HashArrays, shard: int, hashes: np.ndarray, tally: CountTable
) -> Iterator:
    (counts,) = tally.counts
    # Frequent words get small ids, which compress well. Ids are interleaved across shards.
    ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
    vocabulary.write(
        shard, hashes, [counts, _FIRST_WORD_ID + ranks * vocabulary.shards + shard]
    )
    yield report(shard, 0, [counts.sum(), len(counts)])


def _count_ngrams(
    vocabulary: HashArrays, ngrams: list[HashArrays], size: int, batches: Iterator
) -> Iterator:
    vocab_lookup = MappedArrays(
        vocabulary, lambda counts, ids: [downcast_unsigned(ids)]
    )
    for tokens, lengths in _iter_token_chunks(batches, size):
        padded, positions = _pad_token_ids(
            vocab_lookup.find(hash_rows([tokens]))[0], lengths, len(ngrams)
        )
        keys = [padded[positions - lag] for lag in reversed(range(len(ngrams)))]
        yield CountTable(keys, [np.ones(len(positions), np.uint8)]).blocks(ngrams[-1])


def _store_ngrams(
    ngrams: list[HashArrays], shard: int, hashes: np.ndarray, tally: CountTable
) -> Iterator:
    """Write one shard of order `len(ngrams)` and emit its partial counts for the next lower order.

    Each stored row holds the n-gram's count. Below the highest order, it also holds its statistics
    as a context: the number of followers with count 1, 2 and 3+, and the total count of the 3+ group.
    """
    ngrams[-1].write(shard, hashes, tally.counts)
    observed = tally.counts[0] > 0
    keys = [column[observed] for column in tally.keys]
    counts = tally.counts[0][observed]
    yield report(
        shard, len(ngrams), [np.count_nonzero(counts == k) for k in (1, 2, 3, 4)]
    )

    followers = [counts == 1, counts == 2, counts > 2, counts * (counts > 2)]
    if len(ngrams) == 1:
        yield report(shard, 0, [column.sum() for column in followers])
        return
    zeros = np.zeros(len(counts), np.uint8)
    suffix_columns = [*keys[1:], zeros + 1, *[zeros] * 4]
    context_columns = [*keys[:-1], zeros, *followers]
    columns = [np.concatenate(pair) for pair in zip(suffix_columns, context_columns)]
    yield CountTable(columns[:-5], columns[-5:]).blocks(ngrams[-2])


def _compute_context_weights(
    discounts: Sequence[float], n1, n2, n3_plus, n3_plus_total
) -> list[np.ndarray]:
    """Return each context's normalization factor for discounted counts and its backoff weight."""
    total = n1 + 2 * n2 + n3_plus_total
    scale = 1 / np.maximum(total, 1)
    discount_mass = discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus
    return [scale, np.where(total > 0, discount_mass * scale, 1.0)]


def _compute_ngram_weights(
    discounts: Sequence[Sequence[float]], counts: np.ndarray, *followers
) -> list[np.ndarray]:
    """Return each stored row's discounted count and context weights. `discounts` starts at the row's order."""
    discounted = counts - np.array([0.0, *discounts[0]])[np.minimum(counts, 3)]
    return [
        discounted,
        *(_compute_context_weights(discounts[1], *followers) if followers else ()),
    ]


@dataclass
class _Scorer:
    model: KneserNeyModel

    @cached_property
    def _words(self) -> MappedArrays:
        return MappedArrays(
            self.model.vocabulary,
            lambda counts, ids: [downcast_unsigned(counts), downcast_unsigned(ids)],
        )

    @cached_property
    def _ngrams(self) -> list[MappedArrays]:
        orders = enumerate(self.model.ngrams)
        return [
            MappedArrays(
                arrays, partial(_compute_ngram_weights, self.model.discounts[n:])
            )
            for n, arrays in orders
        ]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        model = self.model
        tokens, lengths = _hash_tokens(texts)
        counts, ids = self._words.find(hash_rows([tokens]))
        base_probs = (counts + 1.0) / (model.train_tokens + model.distinct_tokens + 1)
        probs = self._chances(*_pad_token_ids(ids, lengths, len(model.ngrams)))
        offsets = lengths_to_offsets(lengths)
        log_probs = [
            row_sums(np.log10(values), offsets) for values in (base_probs, probs)
        ]
        return [lengths, row_sums(counts > 0, offsets, np.int64), *log_probs]

    def _chances(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each token's probability. Unknown words count as one type in the uniform base distribution."""
        probs = 1 / (self.model.distinct_tokens + 1)
        scale, backoff = _compute_context_weights(
            self.model.discounts[0], *self.model.root_followers
        )
        for n, ngram_lookup in enumerate(self._ngrams, 1):
            # The n-gram ending at position i is the context of the (n + 1)-gram ending at i + 1.
            ngram_hashes = hash_rows(
                [np.roll(padded, lag) for lag in reversed(range(n))]
            )
            discounted, *context_weights = ngram_lookup.find(ngram_hashes)
            probs = discounted[positions] * scale + backoff * probs
            if context_weights:
                scale, backoff = (weights[positions - 1] for weights in context_weights)
        return probs
