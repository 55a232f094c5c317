"""A toxicity classifier that deobfuscates text before scoring it."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendsift.llm.character_model import CharacterModel
from spendsift.llm.deobfuscation import Deobfuscator
from spendsift.llm.nbsvm import COLUMN_BITS, NbsvmClassifier, NbsvmSettings
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.words import WordSpans, byte_class, hash_spans, indicator_columns
from spendsift.tasks import broadcast

_STEM_BYTES = range(3, 9)
_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)


def fit_toxicity_classifier(
    docs: DataFrame, labels: DataFrame, settings: NbsvmSettings = NbsvmSettings()
) -> NbsvmClassifier:
    """Train a binary classifier for toxic (``label`` 1) versus non-toxic (0) documents.

    The character model used for deobfuscation is fitted on all of ``docs`` and needs no labels. The classifier is
    fitted on at most ``settings.sample_size`` deobfuscated texts, and also deobfuscates its input when scoring.

    Labels that are null or have no matching document are skipped, and other columns are ignored. A null text is
    treated as empty: it has no words, so only the bias contributes to its score. Identical texts get equal scores.
    """
    deobfuscator = broadcast(docs.sparkSession, Deobfuscator(CharacterModel.fit(docs)))

    def extract_features(texts: pa.Array) -> RaggedArray:
        return stem_features(deobfuscator.value.restore(texts))

    return NbsvmClassifier.fit(docs, labels, extract_features, settings)


def stem_features(texts: pa.Array) -> RaggedArray:
    """Return feature indices for each text's words and their prefixes, which generalize to inflections and compounds."""
    words = WordSpans.of(texts, _WORD_BYTES)
    word_hashes = words.hashes()
    starts = RaggedArray(words.starts, words.offsets)
    lengths = words.lengths
    features = [word_hashes.with_values(~word_hashes.values)]
    for length in _STEM_BYTES:
        stem_starts = starts.where(lengths >= length)
        stem_hashes = hash_spans(
            words.text.values,
            stem_starts.values,
            np.full_like(stem_starts.values, length),
        )
        features.append(stem_starts.with_values(stem_hashes))
    return indicator_columns(features, COLUMN_BITS)
