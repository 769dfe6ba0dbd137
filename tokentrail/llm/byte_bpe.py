"""Byte-level BPE encoding and decoding, compatible with the ``tokenizers`` library.

Texts are split into segments, and each worker encodes only those missing from its cache. The
library's pre-tokenizer splits these into words, so letters and digits are classified exactly as
in the library. The words are then batch-encoded by :mod:`tokentrail.llm.bpe_trie`.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tokentrail.functions.columns import ColumnOrName
from tokentrail.llm import arrays, segments, tasks
from tokentrail.llm.bpe_trie import TrieEncoder

# Bytes that a vocabulary file stores unchanged. The rest map to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 256))

_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Possible leading bytes of a UTF-8 encoded whitespace character.
_SPACE_STARTS = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"


class ByteBpe:
    """A byte-level BPE vocabulary, with token bytes represented as Latin-1 strings.

    Lookup tables and caches are built lazily, in the process that first uses them.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        special_tokens: Mapping[str, int],
    ) -> None:
        self._ids = ids
        self._merges = merges
        self._special = dict(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache = segments.SegmentCache(pa.list_(pa.int32()))

    def __reduce__(self) -> tuple:
        return type(self), (self._ids, self._merges, self._special)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        vocab_items = spec["model"]["vocab"].items()
        ids = {
            token.translate(_CODE_POINT_TO_BYTE): n
            for token, n in vocab_items
            if token not in special_tokens
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            (left.translate(_CODE_POINT_TO_BYTE), right.translate(_CODE_POINT_TO_BYTE))
            for left, right in pairs
        ]
        if len(ids) != 256 + len(merges):
            raise ValueError(
                f"in {path}, not every token is a byte or the result of one merge"
            )
        return cls(ids, merges, special_tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        data, offsets = arrays.to_bytes(texts)
        flags = self._cut_marks[segments.byte_pairs(data)]
        flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = (
            0  # These pairs span two texts.
        )
        is_boundary = flags & 1
        is_boundary[:-1] |= flags[1:] >> 1
        # A newline at the start of a segment is a separate word.
        is_boundary[1:] |= (flags[1:] >> 1) & (data[1:-1] == ord("\n"))
        text_segments, offsets = segments.split_segments(data, offsets, is_boundary)
        encoded = self._cache.lookup(text_segments, self._encode_each)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets]

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        data, token_offsets = arrays.to_bytes(token_bytes)
        offsets = arrays.sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        texts = arrays.from_bytes(data, token_offsets[offsets])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_each(self, text_segments: pa.Array) -> pa.Array:
        """Encode each segment. Most are a single Latin word and can skip the pre-tokenizer."""
        is_word = pc.match_substring_regex(text_segments, _LATIN_WORD)
        for token in self._special:
            is_word = pc.and_not(is_word, pc.match_substring(text_segments, token))
        latin_words = segments.to_strings(text_segments.filter(is_word))
        plain_words = [word.encode().decode("latin-1") for word in latin_words]
        pre_tokenized = list(
            map(
                self._words_of,
                segments.to_strings(text_segments.filter(pc.invert(is_word))),
            )
        )
        words = {*plain_words, *chain.from_iterable(pre_tokenized)} - set(
            self._special.values()
        )
        encodings = self._encoder.encode(words) | {
            n: (n,) for n in self._special.values()
        }
        encoded = [encodings[word] for word in plain_words]
        encoded += [
            [token for word in segment for token in encodings[word]]
            for segment in pre_tokenized
        ]
        encoded_order = pc.array_sort_indices(is_word, order="descending")
        return pa.array(encoded, pa.list_(pa.int32())).take(
            pc.sort_indices(encoded_order)
        )

    def _words_of(self, segment: str) -> list[str | int]:
        """Split a segment into words (bytes as Latin-1 strings) and special token ids."""
        words = []
        for chunk in self._special_pattern.split(segment):
            if chunk in self._special:
                words.append(self._special[chunk])
            else:
                words += [
                    word.translate(_CODE_POINT_TO_BYTE)
                    for word, _ in _PRE_TOKENIZER.pre_tokenize_str(chunk)
                ]
        return words

    @cached_property
    def _encoder(self) -> TrieEncoder:
        return TrieEncoder(self._ids, self._merges)

    @cached_property
    def _cut_marks(self) -> np.ndarray:
        """Flags per byte pair for a guaranteed word boundary between (bit 0) or before (bit 1) them.

        Such boundaries occur between a letter and punctuation, and before the last character of
        a whitespace run.
        """
        between, before = np.zeros((2, 256, 256), np.uint8)
        between[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = 1
        before[list(b" \n")] = 2
        before[:, list(_SPACE_STARTS)] = 0
        between[segments.build_adjacency_table(self._special)] = 0
        for token in map(str.encode, self._special):
            before[:, token[0]] = before[list(token)] = 0
        return (between | before).ravel()

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        bytes_by_id = {
            token_id: token.encode("latin-1") for token, token_id in self._ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        return pa.array(
            [bytes_by_id.get(n, b"") for n in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )


class BpeColumns:
    """Column functions that encode and decode with a broadcast vocabulary.

    Spark runs chained Arrow UDFs in one worker, so ids that are only passed to another Arrow
    UDF are never serialized back to the JVM.
    """

    def __init__(self, spark: SparkSession, vocabulary: ByteBpe) -> None:
        tasks.prepare_session(spark)
        self._shared = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode each full text as token ids. Null is treated as empty and yields no tokens.

        No special tokens are added, but any that appear in the text are encoded as their ids.
        """
        broadcast_vocab = self._shared

        def encode(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[text_slice]
                for text_slice in tasks.iter_slices(texts, segments.SLICE_BYTES)
            )
            return pa.concat_arrays(
                [
                    arrays.to_lists(*broadcast_vocab.value.encode(chunk))
                    for chunk in chunks
                ]
            )

        return arrow_udf(encode, "array<int>")(tasks.sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode each list of ids to text, including special tokens.

        A null list yields an empty string, and null or unknown ids are skipped.
        """
        broadcast_vocab = self._shared

        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(broadcast_vocab.value.decode(id_lists), pa.string())

        return arrow_udf(decode, "string")(ids)


def encode_texts(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add or replace ``ids`` by encoding ``text``. All rows and other columns are preserved."""
    return df.withColumn("ids", BpeColumns(df.sparkSession, vocabulary).encode("text"))


def decode_ids(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``. All rows and other columns are preserved."""
    return df.withColumn(
        "decoded", BpeColumns(df.sparkSession, vocabulary).decode("ids")
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )
