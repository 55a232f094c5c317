"""Test the BPE token automaton against naive pairwise merging and the tokenizers library."""

import random
import sys
from itertools import product
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from spendsift.llm.bpe import DEFAULT_VOCABULARY, BpeTokenizer
from spendsift.llm.bpe_automaton import TokenAutomaton
from spendsift.llm.bpe_words import WordSplitter
from spendsift.workspace import local_frame
from tests.llm.corpus import ODD_TEXTS, SYLLABLES, column_values, generate_text
from tests.support import get_env_folder_or_skip

BYTE_IDS = {bytes([byte]): byte for byte in range(256)}


def load_reference_tokenizer():
    return Tokenizer.from_file(
        str(get_env_folder_or_skip("TOKENIZER_DIR") / DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer(
        spark, str(get_env_folder_or_skip("TOKENIZER_DIR") / DEFAULT_VOCABULARY)
    )


def apply_merges_naively(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [left + right]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_naive_merging_on_all_short_words(seed):
    rng = random.Random(seed)
    vocabulary = dict(BYTE_IDS)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in vocabulary:
            merges.append((left, right))
            tokens.append(left + right)
            vocabulary[left + right] = len(vocabulary)
    automaton = TokenAutomaton.compile(vocabulary, merges)
    for word in (
        bytes(letters)
        for length in range(10)
        for letters in product(b"ab", repeat=length)
    ):
        assert automaton.encode(word) == [
            vocabulary[token] for token in apply_merges_naively(word, merges)
        ]


def test_encode_matches_reference_and_round_trips(spark, tokenizer):
    rng = random.Random(0)
    reference = load_reference_tokenizer()
    fragments = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u180e",
        "<|endoftext|>",
        "<|",
        "²",
        "Ⅷ",
    ]
    fragments += [
        "the",
        "ing",
        "é",
        "e\u0301",
        "中",
        "😀",
        "0",
        "2024",
        "....",
        "=" * 70,
        "\x00",
        "\U0010ffff",
    ]
    texts = [
        *ODD_TEXTS * 2,
        *(generate_text(1, 2_000, language) for language in SYLLABLES),
        Path(__file__).read_text("utf-8"),
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        reference.decode(rng.choices(range(50_257), k=50), skip_special_tokens=False)
        for _ in range(500)
    ]
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert column_values(spark, texts, tokenizer.encode("text")) == expected
    assert column_values(spark, texts, tokenizer.decode(tokenizer.encode("text"))) == [
        text or "" for text in texts
    ]


def test_word_splitting_matches_reference_for_all_code_points():
    splitter = WordSplitter.as_in_tokenizers()
    reference = load_reference_tokenizer().pre_tokenizer
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for offset in range(0, len(characters), 2_048):
        text = "".join(
            f"a{character}1{character}!"
            for character in characters[offset : offset + 2_048]
        )
        assert splitter.split(text) == [
            text[start:end] for _, (start, end) in reference.pre_tokenize_str(text)
        ]


def test_encode_matches_reference_for_recent_unicode_letters_and_digits(
    spark, tokenizer
):
    texts = [
        f"word{character}'s {character}'ll 7"
        for character in "\u0558\u1c89\U00011de0\U00010d40\U000323b0"
    ]
    expected = [
        load_reference_tokenizer().encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert column_values(spark, texts, tokenizer.encode("text")) == expected


def test_decode_matches_reference_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(0)
    reference = load_reference_tokenizer()
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=12) for _ in range(300)
    ]
    ids_df = local_frame(
        spark,
        [(ids,) for ids in [*id_sequences, None, [], [None, -1, 64]]],
        "ids array<int>",
    )
    expected = [
        reference.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert [text for text, in ids_df.select(tokenizer.decode("ids")).collect()] == [
        *expected,
        "",
        "",
        "a",
    ]


def test_empty_table(spark, tokenizer):
    assert column_values(spark, [], tokenizer.encode("text")) == []


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(
            spark, str(get_env_folder_or_skip("TOKENIZER_DIR") / "word_bpe_49k.json")
        )
    with pytest.raises(ValueError, match="before its parts"):
        TokenAutomaton.compile(BYTE_IDS, [(b"ab", b"c")])
