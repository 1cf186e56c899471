"""Language-independent text features that distinguish prose from low-quality content."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerflow.llm.arrays import (
    extend_hash,
    from_binary,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
)
from ledgerflow.llm.texts import TokenizedTexts

# Byte classes that are counted separately. All other bytes fall into an extra class for symbols.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".",
    b",;:'\"()-",
    b"!?",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_BY_BYTE = {
    byte: class_id for class_id, members in enumerate(_BYTE_CLASSES) for byte in members
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, _N_BYTE_CLASSES - 1) for byte in range(256)
)
N_FEATURES = _N_BYTE_CLASSES + 9


def extract_content_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and its vector of `N_FEATURES` features.

    The features are the fraction of bytes in each class; the fractions of words that are short, are
    long, start with a non-letter, end in a symbol, repeat the previous word, or repeat an earlier
    word or bigram; and the log-scaled word count and mean word length.
    """
    words = TokenizedTexts(texts)
    byte_classes = np.frombuffer(
        from_binary(texts)[0].tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    byte_counts = [
        row_sums(byte_classes == i, words.text_bounds, np.int32)
        for i in range(_N_BYTE_CLASSES)
    ]

    hashes = words.hashes()
    text_ids = offsets_to_row_indices(words.bounds)
    prev_hashes = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
    )
    word_masks = (
        words.lengths <= 3,
        words.lengths > 20,
        byte_classes[words.starts] > 1,
        byte_classes[words.ends - 1] >= _N_BYTE_CLASSES - 2,
        hashes == prev_hashes,
    )
    word_counts = [row_sums(mask, words.bounds) for mask in word_masks]
    bigrams = extend_hash(prev_hashes, hashes)
    word_counts += [
        words.counts - _count_distinct_per_text(values, text_ids, len(texts))
        for values in (hashes, bigrams)
    ]

    n_bytes = np.diff(words.text_bounds).clip(1)
    n_words = words.counts.clip(1)
    # The square root spreads out small fractions, where most texts are concentrated.
    ratio_features = np.sqrt([*(byte_counts / n_bytes), *(word_counts / n_words)])
    length_features = np.log(
        [n_words, 1 + row_sums(words.lengths, words.bounds) / n_words]
    )
    return words.counts, np.vstack([ratio_features, length_features]).T.astype(
        np.float32
    )


def _count_distinct_per_text(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = np.sort(text_ids << 40 | (hashes >> np.uint64(24)).view(np.int64))
    return np.bincount(keys[find_run_offsets(keys)[:-1]] >> 40, minlength=n_texts)
