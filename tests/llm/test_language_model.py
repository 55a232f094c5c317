"""Test the Bloom filter and the n-gram and unigram language models against exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spendsift.llm import language_model
from spendsift.llm.bloom import LogFrequencyFilter, build_shard, estimate_counts
from spendsift.llm.language_model import BloomLanguageModel, salt_skewed_shards
from spendsift.llm.unigrams import UnigramModel
from spendsift.workspace import local_frame
from tests.llm.corpus import (
    ODD_TEXTS,
    rows_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
)

TRAINING_TEXTS = (
    [generate_text(seed) for seed in range(60)] + [generate_text(0)] * 3 + ODD_TEXTS
)
SCORING_TEXTS = [
    generate_text(1),
    generate_text(100),
    generate_text(101, language="east"),
    *ODD_TEXTS,
]


def tokens_of(text):
    return [*split_words(text), None]


def extract_ngrams(text, n):
    padded = ["<start>"] * (n - 1) + tokens_of(text)
    return list(zip(*(padded[offset:] for offset in range(n))))


def compute_reference_scores(train_texts, eval_texts, order, backoff):
    ngram_counts = Counter(
        ngram
        for text in train_texts
        for n in range(1, order + 1)
        for ngram in extract_ngrams(text, n)
    )
    token_counts = Counter(token for text in train_texts for token in tokens_of(text))

    def quantized_count(ngram):
        return estimate_counts(
            (
                len(train_texts) if set(ngram) == {"<start>"} else ngram_counts[ngram]
            ).bit_length()
        )

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 0.5) / (
                token_counts.total() + 0.5 * (len(token_counts) + 1)
            )
        weight = backoff * math.sqrt(max(quantized_count(ngram[:-1]), 1))
        return (quantized_count(ngram) + weight * probability(ngram[1:])) / (
            quantized_count(ngram[:-1]) + weight
        )

    return [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, order))
        for text in eval_texts
    ]


def values_in_id_order(df, column="score"):
    return [row[column] for _, row in sorted(rows_by_doc_id(df).items())]


@pytest.fixture(scope="module")
def trigrams(spark):
    return BloomLanguageModel.fit(make_documents_df(spark, TRAINING_TEXTS), order=3)


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, unseen_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2, len(keys))
    bloom_filter = LogFrequencyFilter.of_shard(build_shard(keys, counts))
    level_errors = bloom_filter.levels(keys) - [
        int(count).bit_length() for count in counts
    ]
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015
    assert (bloom_filter.levels(unseen_keys) > 0).mean() < 0.015


def test_scores_approximate_reference_scores(spark, trigrams):
    expected = compute_reference_scores(
        TRAINING_TEXTS, SCORING_TEXTS, 3, trigrams.smoothing.backoff
    )
    assert values_in_id_order(
        trigrams.score(make_documents_df(spark, SCORING_TEXTS))
    ) == pytest.approx(expected, rel=0.03, abs=0.5)


def test_scores_match_with_and_without_broadcast(spark, trigrams):
    docs_df = make_documents_df(spark, SCORING_TEXTS)
    assert values_in_id_order(
        trigrams.score(docs_df, max_broadcast_bytes=0)
    ) == values_in_id_order(trigrams.score(docs_df))


def test_salting_shards_preserves_scores(spark, trigrams, monkeypatch):
    docs_df = make_documents_df(
        spark, [None, "", *(generate_text(seed, words=12) for seed in range(30))]
    )
    expected = values_in_id_order(trigrams.score(docs_df))
    monkeypatch.setattr(language_model, "BATCH_BYTES", 300)
    monkeypatch.setattr(language_model, "KEYS_PER_LANE", 2)
    assert (
        values_in_id_order(trigrams.score(docs_df, max_broadcast_bytes=0)) == expected
    )
    assert (
        trigrams.score(make_documents_df(spark, []), max_broadcast_bytes=0).count() == 0
    )


def test_only_skewed_shards_are_salted_and_replicated(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KEYS_PER_LANE", 50)
    probes = [
        (batch, shard, [7]) for batch in range(500) for shard in (0, 1 + batch % 20)
    ]
    probes_df = local_frame(spark, probes, "batch long, shard long, keys array<long>")
    shards_df = local_frame(
        spark, [(shard, b"") for shard in range(30)], "shard long, words binary"
    )
    salted_df, replicas_df = salt_skewed_shards(probes_df, shards_df, lambda df: df)
    probe_counts = Counter((row.shard, row.lane) for row in salted_df.collect())
    assert probe_counts.total() == len(probes) and max(probe_counts.values()) < 75
    assert (
        sorted((row.shard, row.lane) for row in replicas_df.collect())
        == sorted(probe_counts)
        and len(probe_counts) == 10 + 20
    )


def test_fluent_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, words=6) for seed in range(40)]
    model = BloomLanguageModel.fit(
        make_documents_df(spark, [" ".join(rng.sample(phrases, 8)) for _ in range(50)])
    )
    words = " ".join(rng.sample(phrases, 8)).split()
    fluent_score, shuffled_score = values_in_id_order(
        model.score(
            make_documents_df(spark, [" ".join(words), " ".join(rng.sample(words, 48))])
        )
    )
    assert fluent_score > shuffled_score + 30


@pytest.mark.parametrize("max_broadcast_words", [0, 20, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, max_broadcast_words):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    model = UnigramModel.fit(make_documents_df(spark, TRAINING_TEXTS))
    actual = rows_by_doc_id(
        model.score(make_documents_df(spark, SCORING_TEXTS), max_broadcast_words)
    )
    assert model.train_tokens == counts.total()
    for doc_id, tokens in enumerate(map(tokens_of, SCORING_TEXTS)):
        score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(tokens),
            in_vocab_count,
            pytest.approx(score, rel=1e-9),
        ]


def test_sums_scores_for_duplicate_doc_ids(spark, trigrams):
    docs_df = make_documents_df(
        spark, [(1, "an er"), (2, "an er"), (2, "an er"), (None, "an er")]
    )
    for model in (trigrams, UnigramModel.fit(docs_df)):
        scores = {
            doc_id: row["score"]
            for doc_id, row in rows_by_doc_id(model.score(docs_df)).items()
        }
        assert scores == pytest.approx(
            {1: scores[1], 2: 2 * scores[1], None: scores[1]}
        )


@pytest.mark.parametrize("model_type", [BloomLanguageModel, UnigramModel])
def test_empty_tables(spark, model_type):
    model = model_type.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).count() == 0
    assert values_in_id_order(
        model.score(make_documents_df(spark, ["never seen", None]))
    ) == [0, 0]
