"""Score document quality by co-training (Blum and Mitchell, COLT 1998).

One classifier uses only text content, the other only page metadata. In each round both score every
unlabelled document, and each is retrained with the other's confident predictions as pseudo-labels.
Both are calibrated on held-out true labels, so an uninformative view is never confident enough to
produce pseudo-labels. A view also abstains on out-of-distribution documents. The final score
combines the views as independent evidence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    exp,
    explode,
    floor,
    forall,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    signum,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerflow.llm.arrays import to_lists, to_matrix
from ledgerflow.llm.content_features import N_FEATURES, extract_content_features
from ledgerflow.llm.logistic import LogisticModel
from ledgerflow.llm.rows import (
    ROW_KEY,
    bounded_sample,
    population_weights,
    drop_rejected_rows,
)
from ledgerflow.llm.texts import map_texts, text_hash
from ledgerflow.storage.scratch import stage

_VIEWS = ("content", "metadata")
_METADATA_SLOTS = 256
_FOLDS = 3
_PSEUDO_LABEL_WEIGHT = 0.25
# How far a content feature may fall outside its training range and still count as in-distribution.
_FAMILIAR_MARGIN = 0.2


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    `sample_per_class` caps the true labels used for training. In each round, a view pseudo-labels up
    to `growth_per_class` documents per class, each with a probability of at least `confidence`.
    """

    rounds: int = 3
    confidence: float = 0.97
    sample_per_class: int = 5_000
    growth_per_class: int = 1_000


def page_metadata() -> list[Column]:
    """Return source, declared language, and log2 buckets of length, line count and mean line length."""
    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    sizes = col("n_chars"), n_lines, col("n_chars") / n_lines
    return [col("source"), col("lang"), *(floor(log2(size)) for size in sizes)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] | None = None,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score the quality of each row of `docs`.

    Output columns: doc_id, text_hash, content_score, metadata_score, score and accepted.

    Scores are probabilities of good quality, and a document is accepted at 0.5 or above. `labels` has
    doc_id and `quality` (0 or 1); null labels are ignored, and conflicting labels resolve to 0. Labels
    are only used for training, never copied into scores. `metadata` lists categorical features, by
    default `page_metadata`, with null as its own category. Other columns are ignored, and duplicate
    rows get identical scores.

    A text that is null or has no words scores 0. If either class has no labels, all other texts score
    0.5. Long texts are not truncated, and empty input returns no rows.
    """
    features_df = _with_features(
        docs, labels, page_metadata() if metadata is None else metadata
    )
    non_empty_df = features_df.where(col("n_words") > 0)
    labelled = _collect_sample(
        non_empty_df, "is_good", settings.sample_per_class, seed=0
    )
    logits = dict.fromkeys(_VIEWS, lit(0.0))
    prior_logit = 0.0
    if pc.count_distinct(labelled["is_good"]).as_py() == 2:
        logits = _co_train(labelled, non_empty_df.where(isnull("is_good")), settings)
        is_good = labelled["is_good"].to_numpy()
        weights = population_weights(labelled, "is_good")
        prior_logit = float(np.log(weights[is_good].sum() / weights[~is_good].sum()))

    def to_probability(logit: Column) -> Column:
        return when(col("n_words") > 0, 1 / (1 + exp(-logit))).otherwise(0.0)

    features_df = features_df.withColumns(logits)
    view_scores = [to_probability(col(view)).alias(f"{view}_score") for view in _VIEWS]
    score = to_probability(col("content") + col("metadata") - prior_logit)
    return features_df.select(
        *ROW_KEY, *view_scores, score.alias("score"), (score >= 0.5).alias("accepted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `score_quality` accepts, preserving all columns."""
    return drop_rejected_rows(
        docs, score_quality(docs, labels, **options).where(~col("accepted"))
    )


def _with_features(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[Column]
) -> DataFrame:
    def extract_features(texts: pa.Array) -> list:
        n_words, features = extract_content_features(texts)
        return [n_words, to_lists(features)]

    slots = (
        pmod(F.hash(lit(i), column), _METADATA_SLOTS)
        for i, column in enumerate(metadata)
    )
    df = docs.select("doc_id", text_hash(), "text", array(*slots).alias("metadata"))
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good"))
    df = map_texts(df, extract_features, "n_words bigint, content array<float>")
    return stage(df.join(doc_labels, "doc_id", "left"))


def _collect_sample(df: DataFrame, stratify_by: str, limit: int, seed: int) -> pa.Table:
    sample = bounded_sample(
        df, stratify_by, limit, struct(lit(seed), *ROW_KEY)
    ).toArrow()
    return sample.sort_by(
        [(name, "ascending") for name in ("text_hash", "doc_id", stratify_by)]
    )


class _ViewModel(NamedTuple):
    logit: Column
    is_familiar: Column


def _co_train(
    labelled: pa.Table, unlabelled: DataFrame, settings: CoTrainingConfig
) -> dict[str, Column]:
    """Run co-training and return each view's calibrated logit after the last round."""
    logit_threshold = float(np.log(settings.confidence / (1 - settings.confidence)))
    pseudo_labelled = dict.fromkeys(_VIEWS, labelled.select(["is_good", *_VIEWS])[:0])
    models = {view: _fit_view(view, labelled, pseudo_labelled[view]) for view in _VIEWS}
    for round_number in range(1, settings.rounds + 1):
        predictions = {
            f"{view}_belief": _belief(model, logit_threshold)
            for view, model in models.items()
        }
        pseudo_labels = array_compact(
            array(*map(_encode_pseudo_label, range(len(_VIEWS))))
        )
        candidates = unlabelled.withColumns(predictions).withColumn(
            "lesson", explode(pseudo_labels)
        )
        sample = _collect_sample(
            candidates, "lesson", settings.growth_per_class, seed=round_number
        )
        target_views, is_good = np.divmod(sample["lesson"].to_numpy(), 2)
        sample = sample.select(_VIEWS).add_column(0, "is_good", [is_good == 1])
        for view_idx, view in enumerate(_VIEWS):
            pseudo_labelled[view] = pa.concat_tables(
                [pseudo_labelled[view], sample.filter(target_views == view_idx)]
            )
            models[view] = _fit_view(view, labelled, pseudo_labelled[view])
    return {view: model.logit for view, model in models.items()}


def _belief(model: _ViewModel, logit_threshold: float) -> Column:
    """Return 1 for confidently good, -1 for confidently bad, or 0 if uncertain or out of distribution."""
    return when(
        model.is_familiar, signum((model.logit / logit_threshold).cast("int"))
    ).otherwise(0)


def _encode_pseudo_label(pupil: int) -> Column:
    """Encode the other view's pseudo-label for the view at index `pupil` as `2 * pupil + label`.

    The result is null if the other view abstains or the two views confidently disagree.
    """
    student, teacher = (
        col(f"{_VIEWS[view_idx]}_belief") for view_idx in (pupil, 1 - pupil)
    )
    return when(
        (teacher != 0) & (student != -teacher), 2 * pupil + (teacher > 0).cast("int")
    )


def _build_feature_matrix(view: str, table: pa.Table) -> np.ndarray:
    if view == "content":
        return to_matrix(table[view], N_FEATURES)
    slots = table[view].combine_chunks()
    matrix = np.zeros((len(table), _METADATA_SLOTS), np.float32)
    np.add.at(
        matrix, (slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()), 1
    )
    return matrix


def _fit_view(view: str, labelled: pa.Table, pseudo_labelled: pa.Table) -> _ViewModel:
    """Fit one classifier per fold, average them, and apply Platt scaling fitted on held-out logits."""
    features = np.vstack(
        [
            _build_feature_matrix(view, labelled),
            _build_feature_matrix(view, pseudo_labelled),
        ]
    )
    feature_min = features.min(axis=0)
    feature_max = features.max(axis=0)
    non_constant = np.flatnonzero(feature_min < feature_max)
    slopes = np.zeros(features.shape[1])
    features = features[:, non_constant].astype(np.float64)
    mean = features.mean(axis=0)
    scale = features[: len(labelled)].std(axis=0) + 0.01 if view == "content" else 1.0
    features = (features - mean) / scale

    is_good = labelled["is_good"].to_numpy()
    weights = population_weights(labelled, "is_good")
    targets = np.append(is_good, pseudo_labelled["is_good"].to_numpy())
    all_weights = np.append(
        weights, np.full(len(pseudo_labelled), _PSEUDO_LABEL_WEIGHT)
    )
    # Duplicate texts share a fold. Pseudo-labels belong to no fold, so they are never held out.
    folds = np.append(
        labelled["text_hash"].to_numpy() % _FOLDS, np.full(len(pseudo_labelled), -1)
    )
    models = [
        LogisticModel.fit(features, targets, all_weights * (folds != fold))
        for fold in range(_FOLDS)
    ]
    held_out_logits = np.choose(
        folds[: len(labelled)],
        [model.logits(features[: len(labelled)]) for model in models],
    )

    # Platt's smoothed targets stay strictly between 0 and 1 even if the classes are perfectly separable.
    smoothed_targets = np.where(
        is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    calibrator = LogisticModel.fit(held_out_logits[:, None], smoothed_targets, weights)
    if calibrator.slopes[0] < 0:
        calibrator = LogisticModel.fit(
            np.zeros((len(labelled), 1)), smoothed_targets, weights
        )
    slopes[non_constant] = (
        calibrator.slopes * np.mean([model.slopes for model in models], axis=0) / scale
    )
    logit_at_mean = calibrator.logits(
        np.array([np.mean([model.intercept for model in models])])
    )
    logit = _linear_predictor(
        view, slopes, float(logit_at_mean - slopes[non_constant] @ mean)
    )
    return _ViewModel(logit, _is_in_feature_range(view, feature_min, feature_max))


def _is_in_feature_range(
    view: str, feature_min: np.ndarray, feature_max: np.ndarray
) -> Column:
    """Check that content features are in or near the training range, or all metadata values were seen."""
    lower = lit(feature_min - _FAMILIAR_MARGIN)
    upper = lit(feature_max + _FAMILIAR_MARGIN)
    if view == "content":
        return (
            F.size(F.filter(view, lambda value, i: ~value.between(lower[i], upper[i])))
            == 0
        )
    return forall(view, lambda slot: lit(feature_max)[slot] > 0)


def _linear_predictor(view: str, slopes: np.ndarray, intercept: float) -> Column:
    slopes_col = lit(slopes)
    if view == "content":
        terms = zip_with(view, slopes_col, lambda value, slope: value * slope)
    else:
        terms = transform(view, lambda slot: slopes_col[slot])
    return aggregate(terms, lit(intercept), lambda acc, term: acc + term)
