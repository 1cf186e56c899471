"""Score whole texts for toxicity after `deobfuscation` has restored their obfuscated words.

A toxic text is mostly ordinary words, so the scorer looks for *cues*: words and word stems that are
significantly more frequent in toxic texts. Cue weights come from a noisy-or model, so a cue is not
overweighted for co-occurring with other cues. A logistic regression maps the total weight and density
of the cues in a text's most toxic passage to a probability, so clean text elsewhere does not dilute it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    representative_indices,
    extend_hash,
    find_sorted,
    mix64,
    offsets_to_row_indices,
    to_lists,
)
from ledgerflow.llm.deobfuscation import Deobfuscator, train_character_model
from ledgerflow.llm.logistic import LogisticModel, sigmoid
from ledgerflow.llm.rows import bounded_sample, population_weights
from ledgerflow.llm.shingles import MinHashConfig
from ledgerflow.llm.texts import (
    LETTERS,
    TokenizedTexts,
    hash_spans,
    map_batches,
    map_texts,
    iter_text_slices,
)
from ledgerflow.storage.scratch import checkpoint, stage

_STEM_BYTE_LENGTHS = range(4, 13)
_MIN_RATE_RATIO = 8
_EM_ITERATIONS = 100
_PASSAGE_WORDS = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier holding a character model, sorted cue hashes, cue weights and a calibration model."""

    characters: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    calibration: LogisticModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `score` (0 to 1), `n_restored` (span count) and `restored` text for each row.

        The score depends only on the text, so duplicate texts get the same score and other columns
        are ignored. A null text is scored and restored as an empty string, which has no cues. Long
        texts are not truncated, and an empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.characters)
        scorer = partial(
            _score_texts,
            _LazyRestorer(broadcast_model),
            self.cues,
            self.weights,
            self.calibration,
        )
        schema = "score double, n_restored bigint, restored binary"
        scores = map_texts(docs.select("doc_id", "text"), scorer, schema)
        return scores.withColumn("restored", col("restored").cast("string"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 10_000,
    max_cues: int = 5_000,
) -> ToxicityModel:
    """Train the character model on all `docs` and learn the cues from the labeled ones.

    `labels` has columns doc_id and `toxic` (0 or 1). Null labels are ignored, and a document with
    both labels counts as toxic. The classifier is fitted on at most `sample_per_class` documents per
    class, with near-duplicates counted once. Without labeled documents, every score is 0.5.
    """
    character_model = train_character_model(docs)
    restorer = _LazyRestorer(docs.sparkSession.sparkContext.broadcast(character_model))
    doc_labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("is_toxic"))
    sampled_labels = bounded_sample(
        doc_labels, "is_toxic", sample_per_class, col("doc_id")
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    sample = map_texts(
        sample,
        partial(_restore_and_fingerprint, restorer),
        "text binary, family bigint",
    )
    sample = stage(
        sample.groupBy("is_toxic", "class_size", "family").agg(
            F.min("text").alias("text")
        )
    )

    def collect_features(extractor: Callable, schema: str) -> pa.Table:
        table = (
            map_texts(sample, extractor, schema).limit(2 * sample_per_class).toArrow()
        )
        return table.sort_by([("is_toxic", "ascending"), ("family", "ascending")])

    cues = _select_significant_cues(sample, max_cues)
    cue_counts = collect_features(
        partial(_count_cues, cues), "cues array<bigint>, counts array<bigint>"
    )
    weights = _fit_noisy_or_weights(cue_counts, len(cues))
    evidence = collect_features(
        partial(_max_passage_evidence, cues, weights), "amount double, density double"
    )
    features = np.column_stack([evidence["amount"], evidence["density"]])
    is_toxic = evidence["is_toxic"].to_numpy()
    calibration = LogisticModel.fit(
        features, is_toxic, population_weights(evidence, "is_toxic"), ridge=0.3
    )
    return ToxicityModel(character_model, cues, weights, calibration)


@dataclass
class _LazyRestorer:
    """Lazily builds one `Deobfuscator` per task, so that its cache is shared across slices."""

    characters: Broadcast

    @cached_property
    def restore(self) -> Callable:
        return Deobfuscator(self.characters.value).restore


def _restore_and_fingerprint(restorer: _LazyRestorer, texts: pa.Array) -> list:
    """Return the restored texts and the minimum shingle of each, which near-duplicates usually share."""
    restored = restorer.restore(texts)[0]
    shingles, offsets = MinHashConfig().sets(restored)
    return [
        restored,
        np.append(shingles, 0)[np.where(np.diff(offsets) > 0, offsets[:-1], -1)],
    ]


def _hash_features(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the selected words and their stems, returning (positions in `word_indices`, hashes)."""
    starts = words.starts[word_indices]
    lengths = words.lengths[word_indices]
    indices_by_size = [np.flatnonzero(lengths >= size) for size in _STEM_BYTE_LENGTHS]
    sizes = np.repeat(
        _STEM_BYTE_LENGTHS, [len(parent_idx) for parent_idx in indices_by_size]
    )
    parent_idx = np.concatenate(indices_by_size)
    hashes = [
        mix64(hash_spans(words.data, starts, lengths)),
        hash_spans(words.data, starts[parent_idx], sizes),
    ]
    return np.append(np.arange(len(word_indices)), parent_idx), np.concatenate(
        hashes
    ).view(np.int64)


def _extract_word_features(words: TokenizedTexts) -> pd.DataFrame:
    """Return one row per `text`, distinct word and `feature`, with the word's `count` in that text."""
    text_idx = offsets_to_row_indices(words.bounds)
    codes, _ = pd.factorize(extend_hash(words.hashes(), text_idx.view(np.uint64)))
    word_indices = representative_indices(codes)
    parent_idx, features = _hash_features(words, word_indices)
    counts = np.bincount(codes)
    return pd.DataFrame(
        {
            "text": text_idx[word_indices][parent_idx],
            "feature": features,
            "count": counts[parent_idx],
        }
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        features = _extract_word_features(TokenizedTexts(batch["text"], LETTERS))
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[features["text"]]
        is_first = ~features.duplicated(["text", "feature"])
        counts = {
            "toxic": is_toxic,
            "clean": ~is_toxic,
            "toxic_texts": is_toxic & is_first,
        }
        sums = (
            pd.DataFrame(counts)
            .astype(np.int64)
            .groupby(features["feature"], sort=False)
            .sum()
        )
        yield pa.RecordBatch.from_pandas(sums.reset_index(), preserve_index=False)


def _select_significant_cues(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the features that pass a likelihood-ratio test, corrected for multiple comparisons."""
    schema = "feature bigint, toxic bigint, clean bigint, toxic_texts bigint"
    counts = map_batches(sample, _count_features, schema)
    counts = checkpoint(
        counts.groupBy("feature").sum(*counts.columns[1:]).toDF(*counts.columns)
    )
    n_features, total_toxic, total_clean = counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).collect()[0]
    if not (total_toxic and total_clean):
        return np.empty(0, np.int64)

    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = toxic * F.log(toxic / total_toxic / pooled_rate)
    llr += clean * F.log(greatest(clean, lit(1)) / total_clean / pooled_rate)
    is_cue = (col("toxic_texts") > 1) & (
        toxic / total_toxic >= _MIN_RATE_RATIO * clean / total_clean
    )
    top_cues = (
        counts.where(is_cue & (llr > log(n_features)))
        .orderBy(llr.desc(), "feature")
        .limit(limit)
    )
    return np.sort(top_cues.toArrow()["feature"].to_numpy())


def _count_cues(cues: np.ndarray, texts: pa.Array) -> list:
    features = _extract_word_features(TokenizedTexts(texts, LETTERS))
    matches, cue_idx = find_sorted(cues, features["feature"].to_numpy())
    counts = (
        features.iloc[matches]
        .assign(cue=cue_idx)
        .groupby(["text", "cue"], as_index=False)["count"]
        .sum()
    )
    offsets = np.searchsorted(counts["text"], np.arange(len(texts) + 1))
    return [to_lists(counts[name].to_numpy(), offsets) for name in ("cue", "count")]


def _fit_noisy_or_weights(cue_counts: pa.Table, n_cues: int) -> np.ndarray:
    """Fit -log(1 - q) per cue by EM, where q is the probability that one occurrence makes a text toxic."""
    is_toxic = cue_counts["is_toxic"].to_numpy()
    text_idx = cue_counts["cues"].combine_chunks().value_parent_indices().to_numpy()
    cue_idx, counts = (
        cue_counts[name].combine_chunks().flatten().to_numpy()
        for name in ("cues", "counts")
    )
    cue_probs, leak_prob = np.full(n_cues, 0.3), 0.01
    occurrences = np.bincount(cue_idx, counts, n_cues)
    for _ in range(_EM_ITERATIONS):
        clean_prob = np.exp(
            np.bincount(text_idx, counts * np.log1p(-cue_probs[cue_idx]), len(is_toxic))
        )
        normalizer = is_toxic / (1 - (1 - leak_prob) * clean_prob)
        cue_probs = (
            cue_probs * np.bincount(cue_idx, counts * normalizer[text_idx], n_cues)
            + 0.5
        ) / (occurrences + 2)
        leak_prob = (leak_prob * normalizer.sum() + 0.5) / (len(is_toxic) + 1)
    return -np.log1p(-cue_probs)


def _max_passage_evidence(
    cues: np.ndarray, weights: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    """Return log1p of the total cue weight and of its density in each text's highest-scoring passage."""
    words = TokenizedTexts(texts, LETTERS)
    codes, unique_hashes = pd.factorize(words.hashes())
    parent_idx, features = _hash_features(words, representative_indices(codes))
    matches, cue_idx = find_sorted(cues, features)
    evidence = np.bincount(parent_idx[matches], weights[cue_idx], len(unique_hashes))[
        codes
    ]

    positions = np.flatnonzero(evidence)
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    ends = np.searchsorted(
        positions, np.minimum(positions + _PASSAGE_WORDS, words.bounds[text_idx + 1])
    )
    # Fixed-point sums (in millionths) are exact, so a text's totals do not depend on the preceding texts.
    prefix_sums = lengths_to_offsets(
        np.rint(evidence[positions] * 1e6).astype(np.int64)
    )
    max_evidence = np.zeros(len(texts))
    np.maximum.at(max_evidence, text_idx, (prefix_sums[ends] - prefix_sums[:-1]) / 1e6)
    per_hundred_words = (
        100 * max_evidence / (np.minimum(words.counts, _PASSAGE_WORDS) + 50)
    )
    return [np.log1p(max_evidence), np.log1p(per_hundred_words)]


def _score_texts(
    restorer: _LazyRestorer,
    cues: np.ndarray,
    weights: np.ndarray,
    calibration: LogisticModel,
    texts: pa.Array,
) -> list:
    restored, n_restored = restorer.restore(texts)
    logits = calibration.logits(
        np.column_stack(_max_passage_evidence(cues, weights, restored))
    )
    return [sigmoid(logits), n_restored, restored]
