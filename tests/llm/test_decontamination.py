"""Test benchmark decontamination against brute-force sliding-window n-gram matching."""

import random
import re

import pytest

from spendsift.llm.decontamination import drop_contaminated, find_contamination
from spendsift.workspace import local_frame
from tests.llm.corpus import (
    ODD_TEXTS,
    ascii_lower,
    rows_by_doc_id,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows


def split_on_punctuation(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def build_ngram_index(items, ngram_size=13):
    ngram_index = {}
    for item_id, text in items:
        words = split_on_punctuation(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    return ngram_index


def brute_force_ngram_hits(text, ngram_index):
    words, hit_positions, matched_ids = split_on_punctuation(text), set(), set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return with_clashing_columns(local_frame(spark, items, "item_id long, text string"))


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 4_000])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, max_pattern_bytes
):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, rng.choice([3, 12, 13, 14, 40])))
        for item_id in range(2, 14)
    ]
    items += [
        (20, items[0][1]),
        items[1],
        (21, None),
        (22, "?!"),
        (None, "İSTANBUL straße"),
        (23, "and again and"),
    ]
    texts = list(ODD_TEXTS)
    for seed in range(100, 250):
        excerpts = [
            rng.choice(items[:12])[1].split()[rng.choice([0, 0, 1, 5]) :]
            for _ in range(rng.randint(0, 3))
        ]
        words = [
            *generate_text(seed, rng.choice([0, 5, 300])).split(),
            *(word for excerpt in excerpts for word in excerpt),
        ]
        texts.append(
            "".join(
                rng.choice([word, word.upper()]) + rng.choice([" ", ", ", "\n_"])
                for word in words
            )
        )
    docs_df = make_documents_df(spark, texts)
    actual = rows_by_doc_id(
        find_contamination(
            docs_df,
            make_benchmark_df(spark, items),
            max_pattern_bytes=max_pattern_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row, (word_count, hit_positions, item_ids) = actual[
            doc_id
        ], brute_force_ngram_hits(text, build_ngram_index(items))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            word_count,
            len(hit_positions),
            item_ids,
        )
        assert row["contaminated"] == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= word_count
        )
        excerpts = [
            word
            for span in row["spans"]
            for word in split_on_punctuation(text[span["start"] : span["end"]])
        ]
        assert excerpts == [
            word
            for pos, word in enumerate(split_on_punctuation(text))
            if pos in hit_positions
        ]


def test_flags_contamination_at_five_percent_and_ignores_partial_words(spark):
    texts = [
        (1, "needle " + "hay " * 19),
        (2, "needle " + "hay " * 20),
        (3, "needles"),
        (None, "needle"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, texts + texts[:2])
    findings_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, "Needle.")])
    )
    assert findings_df.count() == 5
    assert sorted(
        row["doc_id"] for row in collect_rows(drop_contaminated(docs_df, findings_df))
    ) == [2, 2, 3, 4]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
    [row] = collect_rows(
        find_contamination(
            make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
        )
    )
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)


def test_returns_all_spans_for_long_text_with_many_disjoint_hits(spark):
    benchmark_df = local_frame(
        spark, [("short", "needle")], "item_id string, text string"
    )
    hit_count = 50_000
    [row] = find_contamination(
        make_documents_df(spark, ["needle hay " * hit_count]), benchmark_df
    ).collect()
    assert (row.n_words, row.n_hit) == (2 * hit_count, hit_count)
    assert row.spans == [
        (2 * i, 2 * i + 1, 11 * i, 11 * i + 6) for i in range(hit_count)
    ]
