"""Named binary features for toxicity detection. The classifier uses all of them, and a subset also act as voters."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martforge.llm.filters.toxic_lexicons import (
    extract_letter_words,
    iter_words_and_stems,
)
from martforge.llm.support.arrays import lists, sum_by_row, to_numpy

# Patterns for hostile phrases and spellings, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |just |so )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|stupid|joke)",
    "dismissal": r"(?i)\b(?:shut (?:the \w+ )?up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will| am going to) (?:kill|hurt|beat|destroy) you|kill yourself|hope you die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)",
    "shouting": r"(?:\p{Lu}{2,}[,!]* ){3}\p{Lu}{2,}!",
}
_HIT_COUNT_THRESHOLDS = (1, 2, 3, 5, 9)
_WORDS_PER_HIT_THRESHOLDS = (25, 50, 100, 200, 400, 1000)
_VOTING_WORDS_PER_HIT = 100


def _count_feature_name(lexicon: str, min_hits: int) -> str:
    return f"{lexicon}: {min_hits} or more"


def _density_feature_name(lexicon: str, words_per_hit: int) -> str:
    return f"{lexicon}: every {words_per_hit} words"


@dataclass(frozen=True)
class ToxicityFeaturizer:
    """Extracts features for each lexicon term, each pattern, and each lexicon's hit count and hit density."""

    lexicons: Mapping[str, Sequence[str]]

    @property
    def voters(self) -> list[str]:
        """The features used as voters: one per pattern and two per lexicon (any hit, and high hit density)."""
        presence_features = [_count_feature_name(name, 1) for name in self.lexicons]
        return [
            *presence_features,
            *(
                _density_feature_name(name, _VOTING_WORDS_PER_HIT)
                for name in self.lexicons
            ),
            *PATTERNS,
        ]

    def cues(self, texts: pa.Array) -> pa.ListArray:
        """Return the names of each text's active features, in a deterministic order."""
        words = extract_letter_words(texts)
        all_terms = pa.array(
            sorted({term for terms in self.lexicons.values() for term in terms}),
            pa.string(),
        )
        term_indices = np.stack(
            [
                to_numpy(pc.index_in(terms, all_terms).fill_null(-1))
                for terms in iter_words_and_stems(words.vocabulary)
            ]
        )
        hits = np.flatnonzero((term_indices >= 0).any(0)[words.ids])
        hit_rows, term_indices = words.owners[hits], term_indices[:, words.ids[hits]]

        def iter_indicators() -> Iterator[tuple[str, np.ndarray]]:
            for name, terms in self.lexicons.items():
                in_lexicon = np.append(
                    to_numpy(pc.is_in(all_terms, pa.array(terms, pa.string()))), False
                )
                hit_counts = sum_by_row(
                    hit_rows, in_lexicon[term_indices].any(0), len(texts)
                )
                for threshold in _HIT_COUNT_THRESHOLDS:
                    yield _count_feature_name(name, threshold), hit_counts >= threshold
                for threshold in _WORDS_PER_HIT_THRESHOLDS:
                    yield _density_feature_name(name, threshold), (hit_counts > 1) & (
                        hit_counts * threshold >= words.per_text
                    )
            for name, pattern in PATTERNS.items():
                yield name, to_numpy(pc.match_substring_regex(texts, pattern))

        indicator_names, indicator_masks = zip(*iter_indicators())
        feature_names = pa.concat_arrays(
            [
                pa.array(indicator_names),
                pc.binary_join_element_wise("term", all_terms, ": "),
            ]
        )
        indicator_indices, indicator_rows = np.nonzero(np.stack(indicator_masks))
        term_keys = (
            hit_rows * len(feature_names) + len(indicator_names) + term_indices
        )[term_indices >= 0]
        active_keys = np.unique(
            np.r_[indicator_rows * len(feature_names) + indicator_indices, term_keys]
        )
        return lists(
            np.bincount(active_keys // len(feature_names), minlength=len(texts)),
            feature_names.take(active_keys % len(feature_names)),
        )
