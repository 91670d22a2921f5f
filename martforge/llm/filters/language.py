"""Language identification that also labels the spans of mixed-language text.

A word's script narrows the candidates to the languages written in that script. Each candidate scores the word by its
character n-grams, and Viterbi decoding assigns the labels, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, lit, struct

from martforge.llm.filters.scripts import SCRIPT_COUNT, ScriptRanges, ScriptWords
from martforge.llm.filters.viterbi import viterbi_decode
from martforge.llm.support.arrays import (
    lists,
    lengths_to_offsets,
    to_struct_array,
    find_run_starts,
    to_numpy,
)
from martforge.llm.support.columns import (
    map_slices,
    iter_slices,
    text_or_empty,
    expand_struct,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 16
_NGRAM_BUCKETS = 1 << _HASH_BITS
# Weight of the uniform distribution interpolated with each language's n-gram frequencies.
_SMOOTHING = 0.01
# A language is a candidate for a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_RATIO = 0.02
_SLICE_BYTES = 512 << 10
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start int, end int, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Each language's hashed n-gram log-probabilities and the scripts for which it is a candidate."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray
    script_ranges: ScriptRanges

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return log-likelihood scores with shape (words, languages).

        Each letter appears in n-grams of every length, so scores are averaged over the lengths rather than summed.
        """
        is_candidate = self.candidates.T[words.scripts]
        starts = lengths_to_offsets(words.lengths + 2)[:-1]
        scores = np.where(is_candidate, 0, -np.inf)
        candidate_languages = np.flatnonzero(is_candidate.any(0))
        ngrams_by_length = list(words.n_grams(_MAX_NGRAM_LENGTH, _HASH_BITS))
        for language in candidate_languages:
            position_scores = sum(
                self.log_probabilities[language].take(ngrams)
                for ngrams in ngrams_by_length
            )
            scores[:, language] += (
                np.add.reduceat(position_scores, starts) / _MAX_NGRAM_LENGTH
            )
        return scores


def _count_features(
    script_ranges: ScriptRanges, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language. N-gram buckets are indexed first, then letter counts per script."""
    counts = defaultdict(lambda: np.zeros(_NGRAM_BUCKETS + SCRIPT_COUNT, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _SLICE_BYTES
            ):
                words = script_ranges.words(texts)
                lang_counts = counts[lang.as_py()]
                np.add.at(lang_counts[_NGRAM_BUCKETS:], words.scripts, words.lengths)
                for ngrams in words.n_grams(_MAX_NGRAM_LENGTH, _HASH_BITS):
                    lang_counts[:_NGRAM_BUCKETS] += np.bincount(
                        ngrams, minlength=_NGRAM_BUCKETS
                    )[:_NGRAM_BUCKETS]
    for lang, lang_counts in counts.items():
        feature_indices = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_indices)),
                "feature": feature_indices,
                "count": lang_counts[feature_indices],
            }
        )


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit on n-gram and script counts from the full ``text`` of every row with a ``lang``, including duplicates.

    The model has a fixed size per language. Raises ``ValueError`` if ``lang`` has more than ``max_languages`` values,
    since it is then unlikely to be a language column. Languages whose texts contain no letters are omitted.
    """
    script_ranges = ScriptRanges.from_unicode()
    labelled_docs = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    partial_counts = labelled_docs.mapInArrow(
        partial(_count_features, script_ranges), "lang string, feature long, count long"
    )
    total_counts = partial_counts.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    counts_by_language = total_counts.groupBy("lang").agg(
        collect_list(struct("feature", "count")).alias("counts")
    )
    counts_table = counts_by_language.limit(max_languages + 1).toArrow().sort_by("lang")
    if len(counts_table) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    counts = np.zeros((len(counts_table), _NGRAM_BUCKETS + SCRIPT_COUNT))
    for lang_counts, features in zip(counts, counts_table["counts"]):
        lang_counts[to_numpy(features.values.field("feature"))] = to_numpy(
            features.values.field("count")
        )
    ngram_counts = counts[:, :_NGRAM_BUCKETS]
    letter_counts = counts[:, _NGRAM_BUCKETS:]
    probabilities = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
        1, keepdims=True
    ) + _SMOOTHING / _NGRAM_BUCKETS
    candidates = letter_counts >= _MIN_SCRIPT_RATIO * letter_counts.sum(
        1, keepdims=True
    )
    # The padding column covers positions where no n-gram starts. A script with no candidates allows every language.
    log_probabilities = np.pad(
        np.log(probabilities).astype(np.float32), ((0, 0), (0, 1))
    )
    return LanguageModel(
        counts_table["lang"].to_pylist(),
        log_probabilities,
        candidates | ~candidates.any(0),
        script_ranges,
    )


def _identify_batch(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> pa.StructArray:
    words = model.script_ranges.words(texts)
    language_names = pa.array([*model.languages, UNDETERMINED])
    scores = model.word_scores(words)
    labels = viterbi_decode(scores, words.owners, switch_penalty)
    first_words = find_run_starts(words.owners, labels)
    last_words = first_words + np.diff(first_words, append=len(labels)) - 1
    row_indices = words.owners[first_words]
    span_languages = labels[first_words]
    span_letter_counts = np.add.reduceat(words.lengths, first_words)
    span_scores = np.add.reduceat(scores, first_words, axis=0)
    posteriors = np.exp(
        span_scores[np.arange(len(first_words)), span_languages]
        - np.logaddexp.reduce(span_scores, axis=1)
    )

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (row_indices, span_languages), span_letter_counts)
    np.add.at(
        weighted_counts, (row_indices, span_languages), span_letter_counts * posteriors
    )
    dominant_languages = letter_counts.argmax(1)
    total_letters = letter_counts.sum(1)
    starts = words.starts[first_words].astype(np.int32)
    ends = (words.starts + words.lengths)[last_words].astype(np.int32)
    return to_struct_array(
        lang_pred=language_names.take(
            np.where(total_letters > 0, dominant_languages, len(model.languages))
        ),
        score=weighted_counts[np.arange(len(texts)), dominant_languages]
        / np.maximum(total_letters, 1),
        lang_spans=lists(
            np.bincount(row_indices, minlength=len(texts)),
            to_struct_array(
                start=starts, end=ends, lang=language_names.take(span_languages)
            ),
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Identify the language of each word in ``text``. Switching language costs ``switch_penalty`` in log-likelihood.

    Adds ``lang_spans`` (``start, end, lang``, in code points), ``lang_pred`` (the language with the most letters, ties
    broken by name) and ``score`` (its fraction of the letters, with each span weighted by its posterior probability).

    A text that is null or has no letters gets ``und``, a score of 0 and no spans, as does every text if the model has
    no languages. Rows are processed independently without a shuffle, so duplicates are preserved and empty input gives
    empty output. Other columns pass through unless they share a name with an added column.
    """
    if not model.languages:
        return expand_struct(
            docs,
            struct(lit(UNDETERMINED), lit(0.0), array()).cast(
                f"struct<{_RESULT_SCHEMA}>"
            ),
        )
    identify = partial(_identify_batch, model, switch_penalty)
    slice_bytes = _SLICE_BYTES // (1 + len(model.languages) // 32)
    return expand_struct(
        docs, map_slices(text_or_empty(), identify, _RESULT_SCHEMA, slice_bytes)
    )
