import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from ledgerflow.llm.rows import bounded_sample
from ledgerflow.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    TokenizedTexts,
    iter_text_slices,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import tokenize_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé日0_- \n\x00 ", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokens_and_hashes_match_regex_tokenization(texts):
    patterns = {
        NON_SPACE: r"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for alphabet, pattern in patterns.items():
        words = TokenizedTexts(
            pa.array(["left out", *texts], pa.string())[1:], alphabet
        )
        expected = [
            word.encode() for text in texts for word in tokenize_words(text, pattern)
        ]
        assert words.spellings().to_pylist() == expected
        assert words.counts.tolist() == [
            len(tokenize_words(text, pattern)) for text in texts
        ]
        assert (
            len(set(words.hashes()))
            == len(set(zip(expected, words.hashes())))
            == len(set(expected))
        )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert len(np.unique(TokenizedTexts(pa.array(variants)).hashes())) == 41


def test_batch_slicing_does_not_split_texts():
    texts = ["a" * 4, None, "b" * 25, "c" * 2, "d" * 9]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], size=10)
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


def test_bounded_sample_downsamples_large_classes_and_preserves_small_classes(spark):
    class_col = when(col("id") < 5, "rare").when(col("id") < 9_000, "common")
    df = spark.range(10_000).withColumn("kind", class_col)
    sample_df = bounded_sample(df, "kind", 30, col("id"))
    common, rare = collect_sorted_rows(sample_df.groupBy("kind", "class_size").count())
    assert (
        rare == ("rare", 5, 5)
        and common[:2] == ("common", 8_995)
        and 27 <= common[2] <= 30
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        bounded_sample(df.repartition(3), "kind", 30, col("id"))
    )
