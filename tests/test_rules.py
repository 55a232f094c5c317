"""Tests for merchant rule matching with the broadcast and join strategies."""

import random

import pytest

from spendsift.lookups import starter_lookups
from spendsift.operators.rules import MAX_BROADCAST_RULES, Rulebook
from spendsift.plans.rules import rule_coverage_report
from spendsift.schemas import BANK, FINANCE, TABLE_SCHEMAS
from spendsift.workspace import local_frame
from tests.support import read_report

parametrize_broadcast_and_join = pytest.mark.parametrize(
    "max_broadcast", [MAX_BROADCAST_RULES, 0], ids=["broadcast", "join"]
)


def make_descriptions_df(spark, descriptions):
    return local_frame(spark, [(text,) for text in descriptions], "description string")


@parametrize_broadcast_and_join
def test_first_declared_starter_rule_takes_precedence(spark, max_broadcast):
    expected = {
        "amazon video": "Entertainment",
        "amazon": "Shopping",
        "gas company": "Utilities",
        "gas station": "Transportation",
        "starbucks gas station": "Transportation",
        "subprime": "Transportation",
        "thai restaurant": "Food & Dining",
        "biweekly paycheck": "Income",
        "Amazon": None,
        "no such merchant": None,
        "": None,
        None: None,
    }
    rulebook = Rulebook(starter_lookups(spark)["merchant_rules"], max_broadcast)
    result_df = rulebook.with_winner(make_descriptions_df(spark, expected))
    assert dict(result_df.select("description", "rule.category").collect()) == expected


@parametrize_broadcast_and_join
def test_finds_all_matches_among_overlapping_rules(spark, max_broadcast):
    rng = random.Random(1)

    def random_text(max_length):
        return "".join(rng.choices("aab.%😀", k=rng.randint(0, max_length)))

    descriptions = [*(random_text(25) for _ in range(300)), "b" * 5_000 + "far end"]
    patterns = [*(random_text(9) for _ in range(150)), "far end"]
    rules = [
        (no, pattern, "Other", 1)
        for no, pattern in zip(rng.sample(range(1_000), len(patterns)), patterns)
    ]
    rulebook = Rulebook(
        local_frame(spark, rules, TABLE_SCHEMAS["merchant_rules"]), max_broadcast
    )
    matches = (
        rulebook.with_matches(make_descriptions_df(spark, descriptions))
        .select("description", "rules.rule_no")
        .collect()
    )
    assert len(matches) == len(descriptions)
    for description, rule_numbers in matches:
        assert rule_numbers == sorted(
            no for no, pattern, *_ in rules if description and pattern in description
        )


@pytest.mark.parametrize(
    ("source", "labels"),
    [
        (BANK, ["Entertainment", "Travel", "Travel"]),
        (FINANCE, ["Travel", "Entertainment", "Travel"]),
    ],
)
def test_relabel_updates_only_matched_rows_from_given_source(spark, source, labels):
    rows = [
        ("netflix", "Travel", BANK),
        ("netflix", "Travel", FINANCE),
        ("nobody", "Travel", BANK),
    ]
    df = local_frame(
        spark, rows, "description string, category string, source_name string"
    )
    relabelled_df = Rulebook(starter_lookups(spark)["merchant_rules"]).relabel(
        df, source
    )
    assert [row.category for row in relabelled_df.collect()] == labels


def test_coverage_report_is_sorted_by_row_count_descending(spark, data_dir, out_dir):
    report_df = rule_coverage_report(spark, data_dir, out_dir)
    counts = [int(line["row_count"]) for line in read_report(out_dir, "rule_coverage")]
    assert counts == sorted(
        (row.row_count for row in report_df.collect()), reverse=True
    )
