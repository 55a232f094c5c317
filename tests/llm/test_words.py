"""Test the batch helpers against pure Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat, unhex

from spendsift.llm.batches import BATCH_BYTES, map_text_rows, map_texts
from spendsift.llm.near_duplicates import shingle_sets
from spendsift.llm.sampling import SampleSize, draw_labelled_sample
from spendsift.llm.words import word_hashes
from spendsift.workspace import local_frame
from tests.llm.corpus import make_documents_df, split_words
from tests.support import collect_rows

TEXTS = st.lists(st.text("aAb é\x00\n", max_size=60), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["sliced away", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(row) for row in shingle_sets(pa.array(texts), width).rows()]
    word_lists = [split_words(text) for text in texts]
    unhashed = [
        {tuple(row[i : i + width]) for i in range(max(len(row) - width + 1, 1)) if row}
        for row in word_lists
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_batches_respect_byte_limit(spark):
    texts_df = spark.range(0, 200, 1, 1).select(repeat(lit("x"), 100_000).alias("text"))
    size_col = map_texts(
        spark, "text", lambda batch: pa.repeat(batch.nbytes, len(batch)), "long"
    )
    sizes_df = map_text_rows(
        texts_df, lambda batch: pa.record_batch({"bytes": [batch.nbytes]}), "bytes long"
    )
    assert (
        max(size for size, in texts_df.select(size_col).union(sizes_df).collect())
        < 1.1 * BATCH_BYTES
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        malformed_df.select(
            map_texts(spark, "text", lambda batch: batch, "string")
        ).first()[0]
        == "a\ufffdb"
    )


def test_sample_respects_size_limits_and_includes_every_class(spark):
    docs_df = make_documents_df(spark, ["x" * 99] * 1_000)
    labels = [
        (doc_id, "rare" if doc_id < 5 else "common") for doc_id in range(1_000)
    ] + [(None, "a"), (3, None)]
    labels = local_frame(spark, labels, "doc_id long, label string")
    sample = draw_labelled_sample(docs_df, labels, SampleSize(rows=100))
    assert (sample.classes, sample.weights) == (["common", "rare"], [995 / 50, 1])
    assert sorted(
        row["rank"] for row in collect_rows(sample.rows) if row["label"] == 0
    ) == list(range(50))
    assert (
        draw_labelled_sample(docs_df, labels, SampleSize(text_bytes=2_000)).rows.count()
        == 10 + 5
    )
