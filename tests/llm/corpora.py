"""Small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import col, lit, when

from tests.helpers import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
SYLLABLES = {
    "en": "th er ing on an re ed st ou wh".split(),
    "de": "sch ung keit ein ber ü ach tz ge lich".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "text_hash row score node group part shard slot count n_words content votes domain".split()


def generate_prose(seed, n_words=60, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([".", ",", *[""] * 10]) for word in words)


def documents(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) pairs."""
    pairs = [
        entry if isinstance(entry, tuple) else (index, entry)
        for index, entry in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in pairs
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_rows():
    """Return rows with null, empty, short and very long texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = (904, generate_prose("repeated"))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "ÉTÉ Été 日本語 😀 A\x00b"),
        duplicate_row,
        duplicate_row,
        (905, generate_prose("one")),
        (905, generate_prose("other")),
        (906, generate_prose("long", 60_000)),
        (907, "x" * 5_000),
        (None, generate_prose("no id")),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents(spark):
    docs = documents(spark, make_edge_case_rows())
    null_overrides = {
        name: when(col("doc_id") != 905, col(name))
        for name in ("lang", "source", "n_chars")
    }
    return with_conflicting_columns(docs.withColumns(null_overrides))


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
