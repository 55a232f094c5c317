"""Test fitting, saving and applying feature transformers."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spendsift.features.indicators import fit_category_levels, with_indicators
from spendsift.features.preprocessor import Preprocessor
from spendsift.features.text import VocabularySettings, count_terms
from spendsift.functions.text import tokenize_batch, to_lowercase, tokenize
from spendsift.plans import features
from spendsift.plans.splitting import read_splits
from spendsift.sources.tables import read_table
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    read_report,
    read_rows,
    collect_rows,
    transaction,
)


def make_transactions(*descriptions):
    return [transaction(txn_id, text) for txn_id, text in enumerate(descriptions)]


def test_vocabulary_settings_limit_size_and_ngram_length(spark, make_tables):
    data_dir = make_tables(
        train_set=make_transactions("ab s cd ef", "ab & cd ef", "zz zz zz", None)
    )
    terms_df = features.term_vocabulary(
        spark, data_dir, max_terms=4, min_rows=1, max_words=3
    ).orderBy("slot")
    assert [row.term for row in terms_df.collect()] == ["ab", "ab cd", "ab cd ef", "zz"]


def test_tfidf_uses_sublinear_tf_and_l2_normalization(spark, make_tables):
    data_dir = make_tables(
        train_set=make_transactions("ab", "ab", "ab cd", "cd"),
        test_set=make_transactions("AB ab new cd", "new"),
    )
    ab = (1 + math.log(2)) * (1 + math.log(5 / 4))
    cd = 1 + math.log(5 / 3)
    weights = {
        (row.txn_id, row.term): row.weight
        for row in features.tfidf_weights(spark, data_dir).collect()
    }
    assert weights == pytest.approx(
        {(0, "ab"): ab / math.hypot(ab, cd), (0, "cd"): cd / math.hypot(ab, cd)}
    )


def test_constant_feature_is_centered_but_not_scaled(spark, make_tables, out_dir):
    data_dir = make_tables(
        train_set=[transaction(i, amount=0.1) for i in range(7)],
        test_set=[transaction(1)],
    )
    assert features.scale_numeric(spark, data_dir, out_dir).collect() == [
        (1, 9.9, 0.0, 0.0, 0.0, 0.0)
    ]
    assert read_report(out_dir, "scaling")[0] == {
        "feature": "amount",
        "mean": "0.1",
        "deviation": "1.0",
    }


def test_high_cardinality_join_matches_inline_one_hot_encoding(spark, data_dir):
    train_df = read_table(spark, data_dir, "train_set")
    joined_df = with_indicators(
        train_df, fit_category_levels(train_df, max_local=3), 0, "entries", max_inline=3
    )
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(
            with_indicators(train_df, fit_category_levels(train_df), 0, "entries")
        ),
    )


def test_encode_labels_saves_classes_and_reports_unseen_labels(
    spark, data_dir, out_dir
):
    features.encode_labels(spark, data_dir, out_dir)
    train_classes = sorted(
        {row["category"] for row in read_rows(data_dir, "train_set")}
    )
    assert [row["category"] for row in read_report(out_dir, "classes")] == train_classes
    assert read_report(out_dir, "unseen_classes") == [
        {"category": "Never Trained", "test_rows": "1"}
    ]


def test_only_training_rows_are_oversampled_and_preprocessor_reloads(
    spark, data_dir, out_dir
):
    features.prepare_features(spark, data_dir, out_dir, max_terms=100)
    rows_by_class = group_rows(read_rows(out_dir, "train_features"), "class_code")
    majority_class_size = max(
        map(len, group_rows(read_rows(data_dir, "train_set"), "category").values())
    )
    assert set(map(len, rows_by_class.values())) == {majority_class_size}

    preprocessor = Preprocessor.load(spark, f"{out_dir}/preprocessor")
    assert len(preprocessor.text.terms) == 100
    _, test_df = read_splits(spark, data_dir)
    assert_same_rows(
        collect_rows(preprocessor.labelled_vectors(test_df)),
        read_rows(out_dir, "test_features"),
    )


def test_prepare_features_applies_ngram_range_and_min_document_frequency(
    spark, make_tables
):
    data_dir = make_tables(train_set=make_transactions("ab cd ef gh"), test_set=[])
    features_df = features.prepare_features(
        spark, data_dir, oversample=False, min_rows=1, min_words=3, max_words=3
    )
    terms = {row.feature for row in features_df.where("feature LIKE 'text%'").collect()}
    assert terms == {"text__ab cd ef", "text__cd ef gh"}


def test_missing_split_error_includes_table_name(spark, make_tables):
    with pytest.raises(FileNotFoundError, match="test_set .build_dataset writes it"):
        features.prepare_features(spark, make_tables(train_set=[]))


def test_vectors_are_assembled_per_batch_and_ngrams_do_not_span_rows(
    spark, make_tables, capsys
):
    data_dir = make_tables(
        train_set=make_transactions("ab cd", "ab cd"),
        test_set=make_transactions("ab", "cd", None, "AB, cd"),
    )
    train_df, test_df = read_splits(spark, data_dir)
    account_col = when(col("txn_id") > 0, col("account"))
    vectors_df = Preprocessor.fit(train_df).transform(
        test_df.withColumn("account", account_col)
    )
    vectors_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan
    slots = {
        row.txn_id: [entry.slot for entry in row.entries]
        for row in vectors_df.collect()
    }
    non_text_slots = list(range(3, 11))
    assert slots == {
        0: [0, 3, *non_text_slots[2:]],
        1: [2, *non_text_slots],
        2: non_text_slots,
        3: [0, 1, 2, *non_text_slots],
    }


def test_count_terms_emits_terms_twice_only_for_rows_with_repeats(
    spark, make_tables, monkeypatch
):
    train_df = read_table(
        spark,
        make_tables(train_set=make_transactions("ab cd", "ab ef ab", None)),
        "train_set",
    )
    settings = VocabularySettings(max_words=1)
    assert sorted(map(tuple, count_terms(train_df, settings).collect())) == [
        ("ab", 2, 3),
        ("cd", 1, 1),
        ("ef", 1, 1),
    ]
    monkeypatch.setattr(F, "count_if", lambda _: count("*"))
    emitted_counts = {
        row.term: row.occurrences for row in count_terms(train_df, settings).collect()
    }
    assert emitted_counts == {"ab": 4, "cd": 1, "ef": 2}


def test_tokenize_batch_matches_spark_tokenizer(spark):
    # Synthetic Unicode edge cases, including characters that lowercase to ASCII letters.
    edge_cases = [
        "\u212aM \u0130STANBUL",
        "caf\u00e9s \U0001f600ab\x00cd\n42",
        "\uff11\uff12 x\u0301yz",
    ]
    texts = [
        "skipped",
        "AB",
        "cd",
        None,
        "",
        "a",
        " a&b c-d EF_9z ",
        "q" * 70_000,
        *edge_cases,
        "zz",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    inputs, expected = (
        column.combine_chunks()
        for column in df.select(to_lowercase("text"), tokenize("text")).toArrow()
    )
    for batch_slice in (slice(1, None), slice(3, 6), slice(0, 0)):
        assert (
            tokenize_batch(inputs[batch_slice]).to_pylist()
            == expected[batch_slice].to_pylist()
        )


def test_descriptions_are_passed_to_udf_untokenized(spark, make_tables, capsys):
    train_df = read_table(
        spark, make_tables(train_set=make_transactions("ab cd", "ab cd")), "train_set"
    )
    preprocessor = Preprocessor.fit(train_df)
    preprocessor.transform(train_df).explain()
    preprocessor.text.transform(train_df, "entries").explain()
    plans = capsys.readouterr().out
    assert plans.count("ArrowEvalPython") == 2 and "regexp_extract_all" not in plans
