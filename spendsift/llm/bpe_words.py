"""Pre-tokenization for byte-level BPE: split text into words before merges are applied."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np

# The byte-level BPE pre-tokenization regex, with placeholders for its three character classes.
_WORD_PATTERN_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_BASIC_PLANE = 0x10000
_SURROGATES = range(0xD800, 0xE000)
_BEYOND_BASIC_PLANE = re.compile(f"[{chr(_BASIC_PLANE)}-{chr(sys.maxunicode)}]")


@dataclass(frozen=True)
class WordSplitter:
    """A regex pre-tokenizer whose character classes are expanded to explicit ranges.

    ``basic`` covers the Basic Multilingual Plane, where classes compile to bitmaps. ``full`` covers all of Unicode.
    """

    basic: re.Pattern
    full: re.Pattern

    @classmethod
    def as_in_tokenizers(cls) -> WordSplitter:
        """Build a splitter using the letter, digit and whitespace classes of the ``tokenizers`` library.

        Regex engines support different Unicode versions, and a letter recognised by only one would shift a word
        boundary. The library is queried once, only for these classes, and is not required on the executors.
        """
        from tokenizers import Regex, normalizers

        all_code_points = np.delete(
            np.arange(sys.maxunicode + 1, dtype="<i4"), _SURROGATES
        )
        chunks = [
            codes.tobytes().decode("utf-32-le")
            for codes in np.array_split(all_code_points, 64)
        ]

        def get_code_points(character_class: str) -> np.ndarray:
            drop_non_matching = normalizers.Replace(
                Regex(f"[^{character_class}]+"), ""
            ).normalize_str
            return np.frombuffer(
                "".join(map(drop_non_matching, chunks)).encode("utf-32-le"), "<i4"
            )

        classes = {
            name: get_code_points(character_class)
            for name, character_class in _CHARACTER_CLASSES.items()
        }

        def compile_pattern(limit: int) -> re.Pattern:
            class_ranges = {
                name: _format_character_ranges(codes[codes < limit])
                for name, codes in classes.items()
            }
            return re.compile(_WORD_PATTERN_TEMPLATE.format_map(class_ranges))

        return cls(compile_pattern(_BASIC_PLANE), compile_pattern(sys.maxunicode + 1))

    def split(self, text: str) -> list[str]:
        """Split ``text`` into words. Concatenating them reproduces the input."""
        return (
            self.basic
            if text.isascii() or not _BEYOND_BASIC_PLANE.search(text)
            else self.full
        ).findall(text)


def _format_character_ranges(code_points: np.ndarray) -> str:
    """Format ascending code points as the body of a regex character class."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(
        f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs
    )
