import pickle
import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from ledgerflow.llm.arrays import mix64
from ledgerflow.llm.hash_arrays import HashArrays, MappedArrays
from ledgerflow.llm.kneser_ney import estimate_discounts, train_kneser_ney
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    tokenize_words,
)

START, END = "<start of text>", "<end of text>"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in [*tokenize_words(text), END]
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts([counts_of_counts[k] for k in (1, 2, 3, 4)]),
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, count) for count in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def ngrams(self, text):
        tokens = [*[START] * (self.order - 1), *tokenize_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, context, word):
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.words) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        total, discount_mass = self.totals[context]
        count = self.followers[context].get(word, 0)
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        ngrams = self.ngrams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            sum(
                log10((self.words[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
            ),
            sum(log10(self.chance(ngram[:-1], ngram[-1])) for ngram in ngrams),
        )


def generate_markov_text(seed):
    """Generate text in which each word is largely predictable from the previous word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(40):
        word_ids.append((word_ids[-1] * 7 + int(rng.paretovariate(0.9))) % 300)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def assert_scores(model, reference, docs, texts):
    scores = (
        model.score(docs).select("n_tokens", "n_known", "base_score", "score").collect()
    )
    for row, expected in zip(
        sorted(scores), sorted(map(reference.scores, texts)), strict=True
    ):
        assert tuple(row) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_sharded_model_scores_match_reference(spark, order):
    train_texts = [generate_markov_text(seed) for seed in range(150)]
    unseen_texts = [generate_markov_text("new"), "W1 unknown w8 w57", ""]
    model = train_kneser_ney(documents(spark, train_texts), order, task_ngrams=1_200)
    reference = ReferenceKneserNey(train_texts, order)
    assert (model.train_tokens, model.distinct_tokens) == (
        reference.words.total(),
        len(reference.words),
    )
    assert_scores(
        model,
        reference,
        documents(spark, train_texts[:5] + unseen_texts),
        train_texts[:5] + unseen_texts,
    )

    context = ("w0", "w1", "w8")[: order - 1]
    assert sum(
        reference.chance(context, word) for word in [*reference.words, "unknown"]
    ) == pytest.approx(1)
    _, _, base_score, score = reference.scores(unseen_texts[0])
    assert order == 1 or score > 0.7 * base_score


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        estimate_discounts([60, 0, 10, 5])
        == estimate_discounts([60, 1, 50, 5])
        == (0.5, 1.0, 1.5)
    )


def test_persisted_model_trains_on_and_scores_edge_case_rows(spark, tmp_path):
    texts = [text for _, text in make_edge_case_rows()]
    model = train_kneser_ney(
        make_edge_case_documents(spark), folder=f"{tmp_path}/my models"
    )
    assert list(tmp_path.glob("my models/3-grams-*/0.arrow"))
    assert_scores(
        pickle.loads(pickle.dumps(model)),
        ReferenceKneserNey(texts, 3),
        make_edge_case_documents(spark),
        texts,
    )


def test_workers_can_memory_map_local_array_copies(spark):
    texts = [generate_markov_text(seed) for seed in range(20)]
    model = train_kneser_ney(documents(spark, texts), local_copies=True)
    assert not model.vocabulary.is_mounted
    assert_scores(model, ReferenceKneserNey(texts, 3), documents(spark, texts), texts)


def test_empty_table(spark):
    model = train_kneser_ney(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert_scores(model, ReferenceKneserNey([], 3), documents(spark, ["a b"]), ["a b"])


@pytest.mark.parametrize("size", [0, 1, 400_000])
def test_hash_array_lookup_has_no_false_negatives_or_positives(tmp_path, size):
    arrays = HashArrays(f"file:{tmp_path}", shards=3, is_mounted=True)
    hashes = np.sort(mix64(np.arange(size + 1_000, dtype=np.uint64)))
    values = np.random.default_rng(0).permutation(
        np.append(np.arange(1, size + 1), np.zeros(1_000, int))
    )
    for shard in range(3):
        shard_mask = (arrays.shard_of(hashes) == shard) & (values > 0)
        arrays.write(shard, hashes[shard_mask], [values[shard_mask]])
    assert (
        MappedArrays(arrays, lambda column: [column]).find(hashes[::-1])[0]
        == values[::-1]
    ).all()
