"""Byte-level BPE encoding and decoding of full texts, using the vocabulary from a ``tokenizer.json`` file."""

import json
import sys
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from martforge.llm.support.arrays import (
    get_bytes_and_offsets,
    lists,
    to_struct_array,
    to_numpy,
)
from martforge.llm.support.columns import map_slices, text_or_empty, expand_struct
from martforge.llm.training.merges import Merges

# Pre-tokenization pattern that byte-level tokenizers use to split text into independently encoded words.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _unrecognised_characters() -> list[tuple[int, int]]:
    """Return the code point ranges of letters and digits newer than the ``tokenizers`` library's Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    pre_tokenizer, code_points = ByteLevel(add_prefix_space=False), set()
    for pattern, separator in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        # A character placed between two of the same class is split off only if the library does not recognise it.
        probe = separator.join(["", *regex.findall(pattern, all_chars), ""])
        code_points |= {
            ord(probe[start])
            for _, (start, _) in pre_tokenizer.pre_tokenize_str(probe)
            if start % 2
        }
    return list(
        zip(
            sorted(p for p in code_points if p - 1 not in code_points),
            sorted(p for p in code_points if p + 1 not in code_points),
        )
    )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer.

    Holds the token id of each byte, the merge rules, the added tokens (matched without splitting), and the bytes of
    each token id. ``unrecognised`` lists the code point ranges of letters and digits that must be treated as symbols
    during pre-tokenization.
    """

    byte_ids: np.ndarray
    merges: Merges
    added_ids: dict[str, int]
    spellings: pa.Array
    unrecognised: list[tuple[int, int]]

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a local tokenizer file. Raise ``ValueError`` if it normalises text or is not plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        char_to_byte = _char_to_byte_map()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - added_ids.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_ids.items()
        }
        return cls(
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            merges=Merges(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merges
                ]
            ),
            added_ids=added_ids,
            spellings=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            unrecognised=_unrecognised_characters(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, applying merges only once per distinct word in the batch."""
        words = pa.array(
            map(self._splitter(texts), texts.to_pylist()),
            pa.list_(pa.string()),
            size=len(texts),
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
            ),
            flat_ids,
            None,
        )
        tokens = lists(
            to_numpy(ids.value_lengths().fill_null(0)),
            self.spellings.take(valid_ids).fill_null(b""),
        )
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )

    def _splitter(self, texts: pa.Array) -> Callable[[str], list[str]]:
        pattern = _WORD_PATTERN
        excluded_ranges = "".join(
            f"{chr(first)}-{chr(last)}" for first, last in self.unrecognised
        )
        if (
            excluded_ranges
            and pc.any(pc.match_substring_regex(texts, f"[{excluded_ranges}]")).as_py()
        ):
            pattern = regex.sub(
                r"\\p\{[LN]\}", rf"[\g<0>--[{excluded_ranges}]]", pattern
            )
        find_words = regex.compile(pattern, regex.VERSION1).findall
        added_pattern = "|".join(
            map(regex.escape, sorted(self.added_ids, key=len, reverse=True))
        )
        split_on_added_tokens = regex.compile(f"({added_pattern or '(?!)'})").split

        def pre_tokenize(text: str) -> list[str]:
            words = []
            for part in split_on_added_tokens(text):
                words += [part] if part in self.added_ids else find_words(part)
            return words

        return pre_tokenize

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = self.byte_ids[data]
        for word_idx in np.flatnonzero(
            to_numpy(pc.is_in(words, pa.array(list(self.added_ids), pa.string())))
        ):
            ids[starts[word_idx]], lengths[word_idx] = (
                self.added_ids[words[word_idx].as_py()],
                1,
            )
        return self.merges.apply(ids, starts, lengths)


def encode_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, matching the ``tokenizers`` library with no extra tokens or truncation.

    Added tokens in the text, such as ``<|endoftext|>``, map to their own ids. Null or empty text yields an empty
    array. Merges of equal rank apply leftmost first. Rows are processed independently without a shuffle, so duplicates
    are kept and empty input gives empty output. Other columns pass through; an existing ``token_ids`` is replaced.
    """
    return docs_df.withColumn(
        "token_ids", map_slices(text_or_empty(), tokenizer.encode, "array<int>")
    )


def decode_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into ``text``. Null arrays are treated as empty, and null or unknown ids are skipped."""
    return docs_df.withColumn(
        "text", map_slices(col("token_ids"), tokenizer.decode, "string")
    )


def round_trip_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Run the equivalent of ``encode_documents`` followed by ``decode_documents`` in a single pass."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return to_struct_array(token_ids=ids, text=tokenizer.decode(ids))

    return expand_struct(
        docs_df,
        map_slices(text_or_empty(), round_trip, "token_ids array<int>, text string"),
    )
