"""Tokenization into runs of same-script letters, based on the code point ranges of Unicode scripts."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from martforge.llm.support.arrays import (
    lengths_to_offsets,
    ranges,
    find_run_starts,
    to_numpy,
)

# Unicode scripts identified individually. Letters from all other scripts share one fallback script.
_SCRIPTS = """
    Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada
    Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han
""".split()
_CHARACTER_CLASSES = [
    r"\p{M}",
    r"\p{L}",
    *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in _SCRIPTS),
]
_NO_LETTER, _MARK = 0, 1
SCRIPT_COUNT = len(_CHARACTER_CLASSES) + 1

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ScriptWords:
    """The words of a batch, each with its row index, code point span, script and space-padded lowercase letters."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray

    def n_grams(self, max_length: int, hash_bits: int) -> Iterator[np.ndarray]:
        """Yield one array per n-gram length, holding the hash of the n-gram at each position in ``letters``.

        N-grams that extend past their padded word get the sentinel value ``2 ** hash_bits``.
        """
        hashes = np.zeros(len(self.letters), np.uint32)
        ends = lengths_to_offsets(self.lengths + 2)[1:]
        crosses_boundary = np.zeros(len(self.letters), bool)
        for shift in range(max_length):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ np.roll(self.letters, -shift)
            ) * _HASH_MULTIPLIER
            yield np.where(
                crosses_boundary, 1 << hash_bits, hashes >> np.uint32(32 - hash_bits)
            ).astype(np.intp)
            crosses_boundary[ends - np.minimum(shift + 1, self.lengths + 2)] = True


@dataclass(frozen=True)
class ScriptRanges:
    """A run-length encoded mapping from every code point to its script."""

    scripts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_unicode(cls) -> Self:
        characters = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        scripts = np.full(len(characters), _NO_LETTER, np.uint8)
        for script, pattern in enumerate(_CHARACTER_CLASSES, _MARK):
            for match in regex.finditer(f"{pattern}+", characters, regex.VERSION1):
                scripts[match.start() : match.end()] = script
        starts = find_run_starts(scripts)
        return cls(scripts[starts], np.diff(starts, append=len(scripts)))

    def words(self, texts: pa.Array) -> ScriptWords:
        """Split texts into single-script words. A combining mark attaches to the preceding word, if there is one."""
        joined_text = "".join(f" {text}" for text in pc.utf8_lower(texts).to_pylist())
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        scripts = np.repeat(self.scripts, self.lengths)[code_points]
        starts = find_run_starts(scripts)
        starts = starts[scripts[starts] != _MARK]
        starts = starts[find_run_starts(scripts[starts])]
        is_word = scripts[starts] != _NO_LETTER
        starts, lengths = (
            starts[is_word],
            np.diff(starts, append=len(code_points))[is_word],
        )

        letters = np.full((lengths + 2).sum(), ord(" "), np.uint32)
        letters[ranges(lengths_to_offsets(lengths + 2)[:-1] + 1, lengths)] = (
            code_points[ranges(starts, lengths)]
        )
        text_starts = lengths_to_offsets(to_numpy(pc.utf8_length(texts)) + 1) + 1
        row_indices = np.searchsorted(text_starts, starts, side="right") - 1
        return ScriptWords(
            row_indices,
            starts - text_starts[row_indices],
            lengths,
            scripts[starts],
            letters,
        )
