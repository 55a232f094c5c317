"""Test the corpus pipeline with synthetic documents that each target one stage. The password is a dummy value."""

import corpus_pipeline
from spendsift.llm.tables import CORPUS_SCHEMAS
from spendsift.sources.tables import write_table
from spendsift.workspace import local_frame, materialize
from tests.llm.corpus import (
    ODD_TEXTS,
    SYLLABLES,
    rows_by_doc_id,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_bpe import load_reference_tokenizer
from tests.support import get_env_folder_or_skip, collect_rows

QUESTION = generate_text(1_000, 30)
CLEAN_DOCUMENTS = [
    (generate_text(seed, 150, language), language)
    for language in SYLLABLES
    for seed in range(20)
]


def make_document_rows(labeled_texts):
    return [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, (text, lang) in enumerate(labeled_texts)
    ]


def write_data_folder(spark, data_path, documents):
    get_env_folder_or_skip("TOKENIZER_DIR")
    for table_name, rows in {
        "documents": documents,
        "benchmark": [(1, QUESTION)],
    }.items():
        write_table(
            local_frame(spark, rows, CORPUS_SCHEMAS[table_name]),
            str(data_path),
            table_name,
        )
    return str(data_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    text_with_secret = f"{generate_text(50, 150)} password = madeUp12345"
    dirty_documents = [
        (text_with_secret, None),
        ("1234 5678", "north"),
        ("совсем другой язык", None),
        CLEAN_DOCUMENTS[0],
        (CLEAN_DOCUMENTS[1][0] + " thing", "north"),
        (f"{generate_text(51, 100)} {QUESTION.upper()}", "north"),
    ]
    actual = rows_by_doc_id(
        corpus_pipeline.run(
            spark,
            write_data_folder(
                spark, tmp_path, make_document_rows(CLEAN_DOCUMENTS + dirty_documents)
            ),
        )
    )
    expected = [text for text, _ in CLEAN_DOCUMENTS] + [
        text_with_secret.replace("madeUp12345", "[REDACTED]")
    ]
    decoded = load_reference_tokenizer().decode_batch(
        [row["token_ids"] for _, row in sorted(actual.items())]
    )
    assert decoded == expected and all(row["lossless"] for row in actual.values())


def test_each_stage_handles_nulls_duplicates_and_clashing_columns(spark, tmp_path):
    rows = make_document_rows(CLEAN_DOCUMENTS + [(text, None) for text in ODD_TEXTS])
    rows += [
        rows[0],
        (None, generate_text(70, 150), None, None, None),
        (None, None, None, None, None),
    ]
    docs_df = materialize(
        with_clashing_columns(local_frame(spark, rows, CORPUS_SCHEMAS["documents"])),
        "test",
    )
    data_path = write_data_folder(spark, tmp_path, [])
    stage_outputs = {
        name: stage(spark, docs_df, data_path) for name, stage in corpus_pipeline.STAGES
    }
    assert [df.dtypes == docs_df.dtypes for df in stage_outputs.values()] == [
        True
    ] * 4 + [False]
    output_ids = {
        name: [row["doc_id"] for row in collect_rows(df)]
        for name, df in stage_outputs.items()
    }
    assert {*range(60), None} <= set(output_ids["language_id"]) and not {
        60,
        61,
        62,
        65,
    } & set(output_ids["language_id"])
    assert (
        len(output_ids["near_dedup"]) == len(rows) - 2
        and 64 not in output_ids["near_dedup"]
    )
    assert (
        len(output_ids["decontamination"])
        == len(output_ids["secret_scan"])
        == len(output_ids["bpe_encoding"])
        == len(rows)
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )
