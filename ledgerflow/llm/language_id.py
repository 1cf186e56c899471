"""Bayesian language identification from a document's text, URL and declared language.

The posterior is the product of three signals:

- the likelihood of the text's letter trigrams under each language;
- a hierarchical URL prior, in which a host's other texts are smoothed towards its domain, the
  domain towards its suffix, and the suffix towards the whole corpus;
- the declared language, weighted by the predicted languages of texts with the same declaration.

The last two are estimated from the input by summing the texts' votes (normalized likelihoods) per
group. The likelihood dominates for long texts; short or ambiguous ones rely on the other signals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
)

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    row_sums,
    offsets_to_row_indices,
    to_lists,
    to_matrix,
)
from ledgerflow.llm.rows import ROW_KEY, bounded_sample, drop_rejected_rows
from ledgerflow.llm.texts import (
    LETTERS,
    map_batches,
    map_texts,
    text_hash,
    iter_text_slices,
)
from ledgerflow.operators.joins import Lookup
from ledgerflow.storage.scratch import checkpoint, stage

UNDETERMINED = "und"

_BUCKET_BITS = 17
_CASE_FOLD_TABLE = bytes(
    byte if LETTERS[byte] else 0 for byte in bytes(range(256)).lower()
)
_URL_LEVELS = ("suffix", "domain", "host")
# Prior probability that a declared language is correct, before updating on the corpus.
_DECLARED_LANGUAGE_WEIGHT = 0.9

# Markup without body text: comments, boilerplate elements, any other tag, and entities.
_NON_TEXT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)"""
_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]+)"
# The registrable domain. Generic second levels such as co.uk count as part of the suffix.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams, with one row per language and `UNDETERMINED` last."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def identify(
        self, rows: DataFrame, min_confidence: float = 0.5, smoothing: float = 20.0
    ) -> DataFrame:
        """Predict the language of each input row.

        Output columns: doc_id, text_hash, language, confidence, text_language and accepted.

        `rows` must have doc_id, text, `declared` (such as "de" or "de-AT") and `host`; other columns
        are ignored. `text_language` is the prediction from the text alone. `smoothing` is the number
        of texts at which a group has the same weight as its parent level. Each text is excluded from
        its own prior, but its duplicates are not.

        A null declared language or host contributes no evidence. A text that is null, has no letters
        or matches no known language is `UNDETERMINED` and never accepted. Other predictions are
        accepted if they reach `min_confidence`. Ties are broken alphabetically by language. Long
        texts are not truncated, and empty input returns no rows.
        """
        log_probs_bc = rows.sparkSession.sparkContext.broadcast(self.log_chances)
        texts = rows.select("doc_id", text_hash(), "text", *_grouping_columns())
        schema = "n_trigrams bigint, votes array<double>"
        scored = stage(
            map_texts(texts, lambda column: _votes(log_probs_bc.value, column), schema)
        )

        vote_sums = array(*(F.sum(col("votes")[i]) for i in range(len(self.languages))))
        group_votes = checkpoint(
            scored.groupBy("declared", *_URL_LEVELS).agg(vote_sums.alias("votes"))
        )
        corpus_votes = (
            np.array(
                [votes or 0.0 for votes in group_votes.agg(vote_sums).collect()[0][0]]
            )
            + 1
        )
        for level in ("declared", *_URL_LEVELS):
            level_votes = group_votes.groupBy(level).agg(
                vote_sums.alias(f"{level}_votes")
            )
            scored = Lookup.of(level_votes, level).join(scored, "left")

        fuse_signals = partial(
            _fuse_language_signals,
            self.languages,
            corpus_votes / corpus_votes.sum(),
            smoothing,
        )
        schema = "language string, confidence double, text_language string"
        predictions = scored.mapInArrow(
            fuse_signals, f"{texts.select(*ROW_KEY).schema.toDDL()}, {schema}"
        )
        is_known = col("language") != UNDETERMINED
        return predictions.withColumn(
            "accepted", is_known & (col("confidence") >= min_confidence)
        )


def train_language_model(
    docs: DataFrame, sample_per_language: int = 2_000, max_languages: int = 250
) -> LanguageModel:
    """Train on up to `sample_per_language` texts for each of the most frequent `lang` values.

    Rows without a language or text are ignored. If none remain, the model has only `UNDETERMINED`.
    """
    labelled = docs.select(
        "doc_id", _language_code("lang").alias("lang"), "text"
    ).where(col("text") != "")
    doc_counts = labelled.where(col("lang") != UNDETERMINED).groupBy("lang").count()
    languages = sorted(
        row.lang
        for row in doc_counts.orderBy(desc("count"), "lang").take(max_languages)
    )
    labelled = labelled.where(col("lang").isin(languages))
    sample = bounded_sample(
        labelled, "lang", sample_per_language, struct("doc_id", "text")
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            trigrams, offsets = _hash_trigrams(batch["text"])
            language_ids = np.searchsorted(languages, batch["lang"].to_pylist())[
                offsets_to_row_indices(offsets)
            ]
            cells, counts = np.unique(
                language_ids << _BUCKET_BITS | trigrams, return_counts=True
            )
            yield pa.record_batch({"cell": cells, "n": counts})

    cell_counts = (
        map_batches(sample, count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages) + 1, 1 << _BUCKET_BITS), np.float32)
    counts.ravel()[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    # Witten-Bell smoothing. The last row has no counts, so it becomes uniform.
    n_distinct = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1).astype(
        np.float32
    )
    probs = (counts + n_distinct / counts.shape[1]) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )
    return LanguageModel((*languages, UNDETERMINED), np.log(probs))


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Build the input of `identify` from web pages (page_id, url, html), using page_id as `doc_id`."""
    return pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace("html", _NON_TEXT_PATTERN, " ").alias("text"),
        regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
    )


def drop_unidentified(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `identify` accepts, preserving all columns.

    The model is trained on the input's `lang` column, which also serves as the declared language.
    `source` is used as the host. If no row has a language, only texts without letters are dropped.
    """
    model = train_language_model(docs)
    if model.languages == (UNDETERMINED,):
        return docs.where(col("text").rlike(r"\p{L}"))
    signals = docs.select(
        "doc_id", "text", col("lang").alias("declared"), col("source").alias("host")
    )
    return drop_rejected_rows(
        docs, model.identify(signals, **options).where(~col("accepted"))
    )


def _language_code(column: str) -> Column:
    return nullif(regexp_extract(lower(column), "[a-z]+", 0), lit(""))


def _grouping_columns() -> list[Column]:
    host = regexp_replace(lower("host"), r"\.$", "")
    levels = (
        regexp_extract(host, r"\.([^.]*[^.\d])$", 1),
        regexp_extract(host, _DOMAIN_PATTERN, 1),
        host,
    )
    url_columns = [
        nullif(level, lit("")).alias(name) for level, name in zip(levels, _URL_LEVELS)
    ]
    return [_language_code("declared").alias("declared"), *url_columns]


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, offsets = from_binary(texts)
    casefolded = np.frombuffer(
        np.insert(data, offsets, 0).tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    codes = casefolded.astype(np.uint32)
    is_letter = casefolded[1:-1] > 0
    codes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[is_letter]
    letter_counts = row_sums(
        casefolded[1:] > 0, offsets + np.arange(len(offsets)), np.int64
    )
    buckets = (codes * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.int64), lengths_to_offsets(letter_counts)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _votes(log_probs: np.ndarray, texts: pa.Array) -> list:
    """Return each text's trigram count and normalized likelihoods (all zero if it has no letters)."""
    trigrams, offsets = _hash_trigrams(texts)
    counts = np.diff(offsets)[:, None]
    # Trigrams overlap and words repeat, so treat n trigrams as sqrt(n) independent observations.
    logits = np.column_stack(
        [row_sums(row[trigrams], offsets) for row in log_probs]
    ) / np.sqrt(counts.clip(1))
    return [
        counts[:, 0],
        to_lists(
            _normalize_rows(np.exp(logits - logits.max(axis=1, keepdims=True)))
            * (counts > 0)
        ),
    ]


def _fuse_language_signals(
    languages: tuple[str, ...],
    overall: np.ndarray,
    smoothing: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    language_codes = np.array(languages)
    for batch in batches:
        likelihood = to_matrix(batch["votes"], len(language_codes))

        def update_prior(parent_prior: np.ndarray, level: str) -> np.ndarray:
            level_votes = batch[f"{level}_votes"]
            is_valid = level_votes.is_valid().to_numpy(zero_copy_only=False)
            other_votes = np.zeros_like(likelihood)
            other_votes[is_valid] = (
                to_matrix(level_votes.drop_null(), len(language_codes))
                - likelihood[is_valid]
            ).clip(0)
            return _normalize_rows(other_votes + smoothing * parent_prior)

        prior = overall
        for level in _URL_LEVELS:
            prior = update_prior(prior, level)
        is_declared = (
            batch["declared"].to_numpy(zero_copy_only=False)[:, None] == language_codes
        )
        declared_prior = _normalize_rows(
            _DECLARED_LANGUAGE_WEIGHT * is_declared
            + (1 - _DECLARED_LANGUAGE_WEIGHT) * overall
        )
        # P(declaration | language) is proportional to P(language | declaration) / P(language).
        posterior = (
            likelihood * prior * update_prior(declared_prior, "declared") / overall
        )

        has_no_trigrams = batch["n_trigrams"].to_numpy() == 0
        posterior[has_no_trigrams, -1] = 1
        posterior = _normalize_rows(posterior)
        text_language_ids = np.where(has_no_trigrams, -1, likelihood.argmax(axis=1))
        predictions = {
            "language": language_codes[posterior.argmax(axis=1)],
            "confidence": posterior.max(axis=1),
            "text_language": language_codes[text_language_ids],
        }
        yield pa.record_batch({name: batch[name] for name in ROW_KEY} | predictions)
