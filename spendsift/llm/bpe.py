"""Shuffle-free byte-level BPE encoding and decoding of text columns, using a compiled token automaton."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from spendsift.llm.batches import limit_arrow_batch_size, map_texts
from spendsift.llm.bpe_automaton import TokenAutomaton
from spendsift.llm.bpe_words import WordSplitter
from spendsift.llm.ragged import RaggedArray
from spendsift.tasks import broadcast, distribute_package

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Vocabulary files store these bytes unchanged and map the rest, in order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_MAX_CACHE_BYTES = 2**25
_BYTES_PER_CACHED_WORD = 150


class BpeTokenizer:
    """A BPE tokenizer compiled once from a Hugging Face ``tokenizers`` JSON file and broadcast to the executors.

    ``path`` is a local file on the driver and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a vocabulary file, or set TOKENIZER_DIR."
            )
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        self._spark = spark
        self._codec = broadcast(spark, _compile_codec(definition))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids. Null or empty text gives an empty array.

        Special tokens in the text map to their ids. No special tokens are added, and there is no truncation or padding.
        """
        codec = self._codec

        def encode_texts(texts: pa.Array) -> pa.Array:
            return codec.value.encode(texts)

        return map_texts(self._spark, text, encode_texts, "array<int>")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the ``ids`` from :meth:`encode` and the text ``decoded`` from them.

        Both are computed in one UDF to avoid streaming the ids through a second Python worker.
        """
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            self._spark,
            text,
            encode_and_decode,
            "struct<ids array<int>, decoded string>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        codec = self._codec

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        distribute_package(self._spark)
        limit_arrow_batch_size(self._spark)
        return arrow_udf(decode_ids, "string")(ids)


class _WordCache(dict):
    """A lazily populated cache of packed token ids by word, cleared when it exceeds ``_MAX_CACHE_BYTES``."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        self.encode, self.size = encode, 0

    def __missing__(self, word: str) -> bytes:
        if self.size > _MAX_CACHE_BYTES:
            self.clear()
            self.size = 0
        ids = self.encode(word.encode())
        self[word] = packed = struct.pack(f"={len(ids)}i", *ids)
        self.size += _BYTES_PER_CACHED_WORD + len(word) + len(packed)
        return packed


@dataclass
class _Codec:
    splitter: WordSplitter
    automaton: TokenAutomaton
    special_ids: dict[str, int]
    arc_labels: pa.Array

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self.automaton.encode)

    @cached_property
    def _special_tokens(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = RaggedArray.of_bytes(
            pa.array(map(self._packed_ids, texts.to_pylist()), pa.large_binary())
        )
        return RaggedArray(packed.values.view(np.int32), packed.offsets // 4).to_arrow()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        empty_label_id = len(self.arc_labels) - 1
        labels = self.arc_labels.take(
            np.where((ids >= 0) & (ids < empty_label_id), ids, empty_label_id)
        )
        offsets = np.append(
            0, np.cumsum(pc.fill_null(id_lists.value_lengths(), 0))
        ).astype(np.int32)
        text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, labels), b"")
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _packed_ids(self, text: str) -> bytes:
        packed = []
        for index, segment in enumerate(self._special_tokens.split(text)):
            if index % 2:
                packed.append(struct.pack("=i", self.special_ids[segment]))
            else:
                packed += map(self._words.__getitem__, self.splitter.split(segment))
        return b"".join(packed)


@lru_cache(maxsize=1)
def _compile_codec(definition: str) -> _Codec:
    config = json.loads(definition)
    _require_plain_byte_level(config)
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable_bytes, 256))

    def to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    vocabulary = {
        to_bytes(token): token_id
        for token, token_id in config["model"]["vocab"].items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    automaton = TokenAutomaton.compile(
        vocabulary, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    )
    special_ids = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    labels = {token_id: token for token, token_id in vocabulary.items()}
    labels |= {token_id: token.encode() for token, token_id in special_ids.items()}
    arc_labels = pa.array(
        [labels.get(token_id, b"") for token_id in range(max(labels) + 2)]
    )
    return _Codec(WordSplitter.as_in_tokenizers(), automaton, special_ids, arc_labels)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_supported = (
        (model.get("type"), splitter.get("type"), splitter.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (config.get("normalizer") or splitter.get("add_prefix_space"))
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and not any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE vocabularies without a normaliser or further options are supported."
        )
