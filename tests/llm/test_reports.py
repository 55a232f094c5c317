"""Test the report jobs on the sample tables against reference SQL, brute-force results and held-out labels."""

import pytest

from spendsift.llm import reports, reports_sql
from spendsift.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import rows_by_doc_id, sha256
from tests.llm.test_bpe import load_reference_tokenizer
from tests.llm.test_decontamination import brute_force_ngram_hits, build_ngram_index
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_secret_scan import secrets_by_full_scan
from tests.support import assert_matches_sql, assert_same_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def texts(larger_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(larger_dir, "documents")}


def test_language_model_scores(spark, larger_dir):
    scores_df = reports.language_model_scores(spark, larger_dir)
    assert_matches_sql(
        scores_df.drop("score"), reports_sql.UNIGRAM_SCORES, larger_dir, CORPUS_SCHEMAS
    )
    held_out = collect_rows(scores_df.where("held_out"))
    assert (
        0
        > sum(row["score"] for row in held_out)
        > sum(row["base_score"] for row in held_out)
    )


def test_nearest_embeddings(spark, larger_dir):
    neighbors_df = reports.nearest_embeddings(spark, larger_dir)
    assert_matches_sql(
        neighbors_df, reports_sql.TOP_INNER_PRODUCTS, larger_dir, CORPUS_SCHEMAS
    )


def test_near_duplicate_groups(spark, larger_dir, texts):
    assert_same_rows(
        collect_rows(reports.near_duplicate_groups(spark, larger_dir)),
        brute_force_duplicate_groups(texts, 4),
    )


def test_secret_findings(spark, larger_dir, texts):
    actual = rows_by_doc_id(reports.secret_findings(spark, larger_dir))
    for doc_id, text in texts.items():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in secrets_by_full_scan(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(actual[doc_id].values())[1:5] == [*counts, sha256(",".join(spans))]
        assert set(spans) <= set(actual[doc_id]["spans"].split(","))


def test_contamination_report(spark, larger_dir, texts):
    actual = rows_by_doc_id(reports.contamination_report(spark, larger_dir))
    ngram_index = build_ngram_index(
        row.values() for row in read_rows(larger_dir, "benchmark")
    )
    for doc_id, text in texts.items():
        word_count, hits, item_ids = brute_force_ngram_hits(text, ngram_index)
        expected = [
            word_count,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            len(hits) > 0 and 20 * len(hits) >= word_count,
        ]
        assert list(actual[doc_id].values())[1:] == expected


def test_token_round_trip(spark, larger_dir, texts):
    reference = load_reference_tokenizer()
    actual = rows_by_doc_id(reports.token_round_trip(spark, larger_dir))
    for doc_id, text in texts.items():
        token_ids = reference.encode(text, add_special_tokens=False).ids
        packed_ids = b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        assert list(actual[doc_id].values())[1:] == [
            len(token_ids),
            sha256(packed_ids),
            sha256(text),
        ]


@pytest.mark.parametrize(
    ("job", "table", "truth", "prediction"),
    [
        (reports.quality_scores, "labels", "quality", "predicted"),
        (reports.toxicity_scores, "labels", "toxic", "predicted"),
        (reports.language_predictions, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_accuracy(spark, larger_dir, texts, job, table, truth, prediction):
    actual = rows_by_doc_id(job(spark, larger_dir))
    held_out = [
        row for row in read_rows(larger_dir, table) if actual[row["doc_id"]]["held_out"]
    ]
    assert actual.keys() == texts.keys()
    assert (
        sum(actual[row["doc_id"]][prediction] == row[truth] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )
