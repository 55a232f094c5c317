"""Ordered merchant rules that override unreliable labels.

A rule matches when its text is a literal substring of the description, regardless of word boundaries.
If several rules match, the one with the lowest ``rule_no`` takes precedence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate, chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from spendsift.functions.numbers import safe_divide
from spendsift.operators.filtering import where_computed
from spendsift.operators.lookup import join_lookup_table
from spendsift.schemas import BANK
from spendsift.tasks import broadcast, map_column

MAX_BROADCAST_RULES = 50_000

_RULE_FIELDS = ["rule_no", "priority", "category"]
_RULE_TYPE = "struct<rule_no:bigint,priority:int,category:string>"
_ANCHOR_LENGTH = 6


class Rulebook:
    """Matches a rule table against the ``description`` column of any DataFrame.

    Tables of up to ``max_broadcast`` rules are broadcast and matched in a single pass over each
    description, without a shuffle. Even with fewer than 200 rules, this is about ten times faster than chained
    ``contains`` calls or a regular expression. Larger tables fall back to a join, with the same result.
    """

    def __init__(self, rules_df: DataFrame, max_broadcast: int = MAX_BROADCAST_RULES):
        self._rules = rules_df
        head = rules_df.limit(max_broadcast + 1).toArrow()
        self._matcher = (
            broadcast(rules_df.sparkSession, _Matcher(head))
            if len(head) <= max_broadcast
            else None
        )

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Add ``rules``: all matching rules as ``(rule_no, priority, category)``, sorted by ``rule_no``."""
        if self._matcher is not None:
            return df.withColumn(
                "rules", self._search(_Matcher.all_rules, f"array<{_RULE_TYPE}>")
            )
        matched_df = join_lookup_table(
            df, _join_by_anchor(df, self._rules), "description"
        )
        return matched_df.select(
            *df.columns, coalesce(sort_array("rules"), array()).alias("rules")
        )

    def with_winner(self, df: DataFrame) -> DataFrame:
        """Add ``rule``: the matching rule with the lowest ``rule_no``, or null if none matches."""
        if self._matcher is not None:
            return df.withColumn("rule", self._search(_Matcher.first_rule, _RULE_TYPE))
        return self.with_matches(df).withColumn("rule", get("rules", 0)).drop("rules")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no rule."""
        return where_computed(self.with_winner(df), col("rule").isNull()).drop("rule")

    def relabel(self, df: DataFrame, source: str = BANK) -> DataFrame:
        """Override ``category`` on ``source`` rows that match a rule; add ``old_category`` and ``rule_no``."""
        # Null out descriptions from other sources so that matching skips them.
        masked_description = when(col("source_name") == source, col("description"))
        masked_df = df.withColumns(
            {"shown": col("description"), "description": masked_description}
        )
        output_cols = {
            "description": col("shown"),
            "old_category": col("category"),
            "category": coalesce("rule.category", "category"),
            "rule_no": col("rule.rule_no"),
        }
        return (
            self.with_winner(masked_df).withColumns(output_cols).drop("rule", "shown")
        )

    def _search(
        self, match_fn: Callable[[_Matcher, list[str]], pa.Array], result_type: str
    ) -> Column:
        matcher = self._matcher

        def match_rules(descriptions: pa.Array) -> pa.Array:
            encoded = descriptions.dictionary_encode(null_encoding="encode")
            return match_fn(matcher.value, encoded.dictionary.to_pylist()).take(
                encoded.indices
            )

        return map_column(
            self._rules.sparkSession, col("description"), match_rules, result_type
        )


class _Matcher:
    """Aho-Corasick matcher over the rule texts. Rules are indexed in ``rule_no`` order."""

    def __init__(self, rules: pa.Table):
        rules = rules.sort_by("rule_no")
        columns = [rules[field].combine_chunks() for field in _RULE_FIELDS]
        self._rules = pa.StructArray.from_arrays(columns, _RULE_FIELDS)
        indices_by_text = defaultdict(list)
        for index, text in enumerate(rules["match_text"].to_pylist()):
            indices_by_text[text].append(index)
        self._catch_all = indices_by_text.pop("", [])
        self._automaton = ahocorasick.Automaton()
        for text, indices in indices_by_text.items():
            self._automaton.add_word(text, indices)
        self._automaton.make_automaton()

    def _places(self, description: str | None) -> set[int]:
        if not description:
            return set()
        matches = self._automaton.iter(description) if len(self._automaton) else ()
        return set(self._catch_all).union(*[indices for _, indices in matches])

    def first_rule(self, descriptions: list[str]) -> pa.Array:
        return self._rules.take(
            pa.array(
                [min(self._places(text), default=None) for text in descriptions],
                pa.int32(),
            )
        )

    def all_rules(self, descriptions: list[str]) -> pa.Array:
        rule_indices = [sorted(self._places(text)) for text in descriptions]
        rules = self._rules.take(
            pa.array(list(chain.from_iterable(rule_indices)), pa.int32())
        )
        return pa.ListArray.from_arrays(
            list(accumulate(map(len, rule_indices), initial=0)), rules
        )


def _join_by_anchor(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return ``description, rules`` by equi-joining each rule's prefix (its anchor) to description n-grams.

    The join only generates candidates, which are then verified with a full substring match.
    """
    anchored_rules_df = rules_df.withColumn(
        "anchor", substring("match_text", 1, _ANCHOR_LENGTH)
    )
    anchor_lengths = anchored_rules_df.agg(collect_set(F.length("anchor"))).first()[0]
    text = col("description")
    ngrams = transform(
        sequence(lit(1), F.length(text)),
        lambda start: array(
            *(text.substr(start, lit(length)) for length in anchor_lengths)
        ),
    )
    return (
        df.select(text)
        .where(text != "")
        .distinct()
        .withColumn("anchor", explode(array_distinct(flatten(ngrams))))
        .join(anchored_rules_df, "anchor")
        .where(text.contains(col("match_text")))
        .groupBy(text)
        .agg(collect_list(struct(*_RULE_FIELDS)).alias("rules"))
    )


def is_changed() -> Column:
    """Return whether :meth:`Rulebook.relabel` changed a row's label or filled in a null one."""
    return ~col("category").eqNullSafe(col("old_category"))


def relabel_counts(weight: Column | int = 1) -> list[Column]:
    """Return ``evaluated``, ``matched`` and ``changed`` aggregates, counting each relabelled row ``weight`` times."""
    conditions = {
        "evaluated": lit(True),
        "matched": col("rule_no").isNotNull(),
        "changed": is_changed(),
    }
    return [
        coalesce(F.sum(when(cond, weight)), lit(0)).alias(name)
        for name, cond in conditions.items()
    ]


def with_relabel_rates(counts: DataFrame) -> DataFrame:
    """Add ``coverage`` and ``change_rate`` to a DataFrame aggregated with :func:`relabel_counts`."""
    return counts.withColumns(
        {
            "coverage": safe_divide("matched", "evaluated"),
            "change_rate": safe_divide("changed", "matched"),
        }
    )
