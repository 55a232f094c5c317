"""Secret detection rules: keyword prefixes, regular expressions and checksum validators."""

from __future__ import annotations

import base64
import json
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# The alphabet and the checksum generator of Bech32 (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    To be reported, a match of ``pattern`` must start with one of ``keywords``. Keywords are case-insensitive and
    treat all hexadecimal digits as equivalent. The secret is the ``value`` capture group if there is one, otherwise
    the whole match. It is reported if it has at least ``min_length`` characters and passes ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    is_valid: Callable[[str], bool] = bool


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the base62-encoded CRC-32 of the random part after the prefix."""
    body, checksum = token.partition("_")[2], 0
    for character in body[-6:]:
        checksum = 62 * checksum + _BASE62.index(character)
    return checksum == zlib.crc32(body[:-6].encode())


def has_bech32_checksum(key: str) -> bool:
    """Return whether the last six characters are a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits = [ord(char) >> 5 for char in prefix]
    low_bits = [ord(char) & 31 for char in prefix]
    remainder = 1
    for value in [*high_bits, 0, *low_bits, *map(_BECH32.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 2**30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_luhn_digit(number: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_token_header(token: str) -> bool:
    """Return whether the JSON Web Token header decodes to an object with an ``alg`` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except ValueError:
        return False


# Prefixes and lengths follow the credential formats published by the issuers.
SECRET_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", min_length=32),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        is_valid=has_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", is_valid=has_crc32_suffix),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        is_valid=has_bech32_checksum,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<![\w.-])(?:3[47]\d{13}|(?:4\d|5[1-5])\d\d([ -]?)\d{4}\1\d{4}\1\d{4})(?!\w)",
        is_valid=has_luhn_digit,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]{8,1024}\.[\w-]{8,}\.[\w-]{16,}",
        is_valid=has_token_header,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))++-----END \1-----",
    ),
)
