"""Toxicity scoring and deobfuscation tests. All insults and obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.deobfuscation import Deobfuscator, build_lattice
from ledgerflow.llm.toxicity import train_toxicity
from tests.helpers import table
from tests.llm.corpora import (
    LABELS_SCHEMA,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
)

INSULTS = ("idiot", "loser", "worthless", "crétin")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_prose(n, rng.choice([20, 100, 900])) for n in range(400)]
    texts[::5] = [" ".join([text, *rng.choices(INSULTS, k=2)]) for text in texts[::5]]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(400)] + [
        (0, None, 0),
        (904, 1, None),
        (None, 1, 1),
    ]
    labels += [(900, 1, 1), (906, 1, 0)]
    docs = documents(spark, texts).unionByName(
        make_edge_case_documents(spark), allowMissingColumns=True
    )
    return train_toxicity(docs, table(spark, LABELS_SCHEMA, labels))


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    obfuscated_cases = {
        "You 1d10t!": "You idiot!",
        "L0$3R": "loser",
        "10ser": "loser",
        "w0rthle$$": "worthless",
        "looooseeer": "loser",
        "worthlesssss": "worthless",
        "créééétin": "crétin",
        "an i d i o t, Sir": "an idiot, Sir",
        "c r é t i n": "crétin",
        "l.o.s.e.r": "loser",
        "id*ot": "idiot",
        "1 d 1 0 t": "idiot",
        "l o o o s 3 r": "loser",
        "i d i o t l o s e r": "idiot loser",
    }
    plain_texts = [
        "Ering THE ouan.",
        "In 2024 it cost $5!",
        "1 2 3",
        "i",
        "d",
        "i",
        "o",
        "t",
        "",
        "日本語",
    ]
    restored, counts = Deobfuscator(model.characters).restore(
        pa.array([*obfuscated_cases, *plain_texts, None])
    )
    assert [text.decode() for text in restored.to_pylist()] == [
        *obfuscated_cases.values(),
        *plain_texts,
        "",
    ]
    assert counts.tolist() == [1] * len(obfuscated_cases) + [0] * (len(plain_texts) + 1)


def test_viterbi_finds_best_lattice_path(model):
    deobfuscator = Deobfuscator(model.characters)
    rng = random.Random(0)
    for _ in range(100):
        span = rng.choice(["", " "]).join(rng.choices("1105@oost .", k=5))
        scores = {}
        for path in product(*build_lattice(span)):
            text = "".join(candidate for candidate, _ in path)
            score = deobfuscator.advance(0, text + " ")[1] - sum(
                cost for _, cost in path
            )
            scores[text] = max(score, scores.get(text, -np.inf))
        assert scores[deobfuscator.decode(span)] == pytest.approx(max(scores.values()))


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(model.characters.reshape(-1, 32)).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_classifies_unseen_plain_and_obfuscated_texts(spark, model):
    insults = [
        "idiot loser",
        "1d10t l0s3r",
        "i d i o t and loooser",
        "W0RTHLE$$, c.r.é.t.i.n",
    ]
    toxic = [
        f"{generate_prose(f'new {n}')} {insult}" for n, insult in enumerate(insults)
    ]
    toxic.append(f"{generate_prose('long', 60_000)} 1d10t l0s3r")
    clean = [generate_prose(f"clean {n}") for n in range(50)]
    scores = collect_by_doc_id(model.score(documents(spark, toxic + clean)))
    assert [scores[n].score >= 0.7 for n in sorted(scores)] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_all_edge_case_rows_get_low_scores(spark, model):
    scores = model.score(make_edge_case_documents(spark)).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.1 for row in scores
    )


def test_without_labels_or_documents(spark):
    model = train_toxicity(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert model.score(documents(spark, [])).collect() == []
    assert [
        row.score for row in model.score(documents(spark, ["1d10t", None])).collect()
    ] == [0.5, 0.5]
