"""Document quality classifier: a Naive Bayes SVM over word and word-shape n-grams."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendsift.llm.nbsvm import COLUMN_BITS, NbsvmClassifier, NbsvmSettings
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.words import WordSpans, indicator_columns, ngram_hashes, mix_bits

_WORD_NGRAMS = 2
_SHAPE_NGRAMS = 3

# Word shapes use one character class each for lowercase letters (plus non-ASCII bytes), uppercase letters and digits.
_LOWER = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_SOURCE_BYTES = _LOWER + string.ascii_uppercase.encode() + string.digits.encode()
_BYTE_TO_SHAPE = np.frombuffer(
    bytes.maketrans(_SHAPE_SOURCE_BYTES, b"a" * len(_LOWER) + b"A" * 26 + b"0" * 10),
    np.uint8,
).astype(np.uint64)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, settings: NbsvmSettings = NbsvmSettings()
) -> NbsvmClassifier:
    """Fit a classifier for high (``label`` 1) versus low (0) quality on at most ``settings.sample_size`` documents.

    Null labels, labels without a matching document and other columns are ignored. A null text is treated as empty:
    it has no n-grams, so its score depends only on the bias. Identical texts get identical scores.
    """
    return NbsvmClassifier.fit(docs, labels, quality_features, settings)


def quality_features(texts: pa.Array) -> RaggedArray:
    """Return the feature indices of each text's word n-grams and shape n-grams.

    A shape encodes the character class of a word's first and last byte, and whether it repeats the previous word.
    This lets the classifier detect menus, all-caps text, symbol runs and repetition in out-of-vocabulary words.
    """
    words = WordSpans.of(texts)
    hashes, data = words.hashes(), words.text.values
    is_repeat = (hashes.values == hashes.previous(0)).astype(np.uint64)
    shapes = hashes.with_values(
        mix_bits(
            _BYTE_TO_SHAPE[data[words.starts]] << 9
            | _BYTE_TO_SHAPE[data[words.ends - 1]] << 1
            | is_repeat
        )
    )
    return indicator_columns(
        [*ngram_hashes(hashes, _WORD_NGRAMS), *ngram_hashes(shapes, _SHAPE_NGRAMS)],
        COLUMN_BITS,
    )
