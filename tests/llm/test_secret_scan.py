"""Test the secret scanner against a full-text regex scan with every pattern. All credentials here are fake."""

import random
import re
import string
import zlib

from spendsift.llm.secret_rules import SECRET_RULES, has_bech32_checksum
from spendsift.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import ODD_TEXTS, column_values

BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

# Fake credentials: an age key of 32 identical bytes and a JWT with placeholder segments.
AGE_KEY = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
WEB_TOKEN = "eyJhbGciOiJub25lIn0.e30e30e30e30.madeupmadeupmadeup"


def secrets_by_full_scan(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def make_fake_token(prefix, body="madeUp" * 5):
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return (
        prefix
        + body
        + "".join(
            alphabet[zlib.crc32(body.encode()) // 62**power % 62]
            for power in range(5, -1, -1)
        )
    )


def spans(spark, texts, rules=SECRET_RULES):
    results = column_values(spark, texts, find_secrets(spark, "text", rules))
    return [
        [(span["kind"], span["start"], span["end"]) for span in row] for row in results
    ]


def test_generic_rules_match_full_scan(spark):
    rng = random.Random(0)
    parts = [
        "PassWord",
        "passwd",
        "secret",
        "ſecret",
        "token",
        "toKen",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
        "=",
        ":",
    ]
    parts += [
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "abcdef0123456789",
        "ABCDEF0123",
        "deadbeef",
        "x",
        "=",
        "ZZZZZZ",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(2_000)]
    texts += ODD_TEXTS + ["f" * 100_000, "A" * 40 + "b" * 32]
    expected = list(map(secrets_by_full_scan, texts))
    assert spans(spark, texts, SECRET_RULES[:3]) == expected
    assert {kind for row in expected for kind, _, _ in row} == set(BASE_PATTERNS)


def test_match_below_min_length_still_consumes_input(spark):
    assert spans(spark, ["secret=token :longenough"]) == [[]]


def test_checksums_reject_false_positives(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    valid_secrets = {
        "github": make_fake_token("ghp_"),
        "npm": make_fake_token("npm_"),
        "age": AGE_KEY,
        "card": "4111 1111 1111 1111",
        "jwt": WEB_TOKEN,
        "private_key": pem_block,
    }
    actual = spans(spark, [f"é😀 {secret} end" for secret in valid_secrets.values()])
    assert actual == [
        [(kind, 3, 3 + len(secret))] for kind, secret in valid_secrets.items()
    ]
    corrupted_secrets = [
        f"{secret[:17]}7{secret[18:]}" for secret in valid_secrets.values()
    ]
    assert spans(spark, corrupted_secrets) == [[]] * len(valid_secrets)


def test_bech32_accepts_published_test_vectors():
    assert has_bech32_checksum("A12UEL5L") and has_bech32_checksum(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not has_bech32_checksum("A12UEL5M")


def test_redaction_masks_values_once_and_returns_null_for_clean_text(spark):
    texts = [
        f'é token = "{"ab12" * 10}" and AKIA{"X" * 16}.',
        "nothing secret here",
        None,
    ]
    assert column_values(spark, texts, redact_secrets(spark, "text", mask="#")) == [
        'é token = "#" and #.',
        None,
        None,
    ]


def test_empty_table(spark):
    assert spans(spark, []) == []
