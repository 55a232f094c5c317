"""Test the character model and the Viterbi decoder. All obfuscated texts are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from spendsift.llm.character_model import GAP, CharacterModel
from spendsift.llm.deobfuscation import Deobfuscator, build_lattice
from tests.llm.corpus import ODD_TEXTS, column_values, make_documents_df

SENTENCE = (
    "a silly little fool lost his list of 15 tools in 2019 and it is still missing"
)


@pytest.fixture(scope="module")
def deobfuscator(spark):
    return Deobfuscator(
        CharacterModel.fit(make_documents_df(spark, [SENTENCE] * 30 + [None, "é"]))
    )


def test_probabilities_sum_to_one_for_every_context(deobfuscator):
    assert np.exp(-deobfuscator.model.costs.reshape(-1, 29)).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_viterbi_finds_minimum_cost_path(deobfuscator):
    rng = random.Random(0)
    for _ in range(200):
        obfuscated = "".join(rng.choices("sil1!0o$7 .é", k=6)).encode()
        costs = {}
        for path in product(*build_lattice(obfuscated)):
            candidate = b"".join(text for text, _ in path)
            cost = (
                sum(cost for _, cost in path)
                + deobfuscator.model.advance(GAP, candidate + b" ")[1]
            )
            costs[candidate] = min(cost, costs.get(candidate, cost))
        assert costs[deobfuscator.decode(obfuscated)] == pytest.approx(
            min(costs.values())
        )


def test_restores_obfuscated_words_and_preserves_other_text(spark, deobfuscator):
    cases = {
        "a $1lly l1tt1e F00L!": "a silly little fool!",
        "é s i l l y, f.o.o.l": "é silly, fool",
        "siiiillllly foooool": "silly fool",
        "l 0 s 7": "lost",
        "15 tools in 2019, 1 2 3!!": "15 tools in 2019, 1 2 3!!",
    }
    actual = column_values(
        spark, [*cases, *ODD_TEXTS, "a1" * 5_000], deobfuscator.restored(spark, "text")
    )
    assert actual[: len(cases) + 3] == [*cases.values(), "", "", ODD_TEXTS[2]]
