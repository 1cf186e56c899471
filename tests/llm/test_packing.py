import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm.packing import assemble_sequences, pack_sequences
from ledgerflow.llm.tokens import BatchEncoder
from tests.llm.corpora import documents, make_edge_case_documents, make_edge_case_rows

TEXT_FRAGMENTS = [
    "a",
    "it",
    "'s",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "é",
    "日",
    "12",
    "!",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_encoders(name="byte_bpe_50k.json"):
    return BatchEncoder(
        Path(get_tokenizer_path(name)).read_text()
    ), Tokenizer.from_file(get_tokenizer_path(name))


def unpack_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_distinct_word_encoding_matches_full_text_tokenization(name, texts):
    encoder, tokenizer = both_encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_packing_fills_sequences_and_round_trips_all_documents(spark):
    segments_df = pack_sequences(
        make_edge_case_documents(spark).repartition(5),
        get_tokenizer_path(),
        end_id=1,
        sequence_length=100,
    )
    sequences = (
        assemble_sequences(segments_df, pad_id=0, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}

    unpacked_docs, doc_token_ids = Counter(), []
    for sequence in sequences:
        offset = 0
        for segment in sequence.boundaries:
            assert (segment.offset, segment.start) == (offset, len(doc_token_ids))
            doc_token_ids += unpack_token_ids(sequence.ids)[
                offset : offset + segment.length
            ]
            offset += segment.length
            if len(doc_token_ids) == segment.doc_tokens:
                unpacked_docs[segment.doc_id, *doc_token_ids] += 1
                doc_token_ids = []
    encode = both_encoders()[1].encode
    assert unpacked_docs == Counter(
        (doc_id, *encode(text or "").ids, 1) for doc_id, text in make_edge_case_rows()
    )


@pytest.mark.parametrize(
    ("n_docs", "expected"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_docs, expected):
    segments_df = pack_sequences(
        documents(spark, [None] * n_docs),
        get_tokenizer_path(),
        end_id=1,
        sequence_length=8,
    )
    assert [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(
            segments_df, pad_id=9, sequence_length=8
        ).collect()
    ] == [expected]


def test_empty_table(spark):
    assert (
        pack_sequences(documents(spark, []), get_tokenizer_path(), end_id=1).collect()
        == []
    )
