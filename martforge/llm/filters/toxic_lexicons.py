"""Lexicons of toxic terms: hand-curated seed lexicons and lexicons mined from labelled documents.

A term is either a lowercase word or a stem such as ``idio*``, which matches every word with that prefix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, lit, sqrt

from martforge.llm.support.arrays import sum_by_row, to_numpy
from martforge.llm.support.columns import iter_slices, text_or_empty
from martforge.llm.support.words import (
    EncodedWords,
    first_occurrence_indices,
    factorize_pairs,
    encode_words,
)
from martforge.workspace import Stage

# Common abusive English terms, by category.
SEED_LEXICONS = {
    "insults": """
        clown clowns cretin* dimwit* dumb dumbass* fool fools idiot* imbecil* jerk jerks loser* moron* stupid*
    """.split(),
    "contempt": """
        despicable disgusting filth* garbage pathetic repulsive scum* subhuman trash vermin vile worthless
    """.split(),
    "profanity": "asshole* bastard* bitch* bullshit crap dickhead fuck* motherfucker shit* wanker*".split(),
}

_STEM_LENGTHS = range(3, 8)
_WILDCARD = "*"
_MIN_TOXIC_OCCURRENCES = 3
# Minimum lift (relative frequency in toxic versus clean documents) for a term to enter each mined lexicon.
_SUSPECT_LIFT, _TELLING_LIFT = 4, 10


def extract_letter_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase runs of letters."""
    return encode_words(pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+"))


def iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems for each stem length, with null where a word is too short."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for stem_length in _STEM_LENGTHS:
        eligible_words = pc.if_else(
            pc.greater_equal(lengths, stem_length), vocabulary, None
        )
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible_words, 0, stem_length), "*", ""
        )


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count term occurrences by label. Words are deduplicated per document so repetition cannot inflate the counts."""
    for docs in (
        batch_slice for batch in batches for batch_slice in iter_slices(batch)
    ):
        words = extract_letter_words(docs["text"])
        distinct_indices = first_occurrence_indices(
            factorize_pairs(words.owners, words.ids)
        )
        doc_counts = np.bincount(
            words.ids[distinct_indices], minlength=len(words.vocabulary)
        )
        toxic_counts = sum_by_row(
            words.ids[distinct_indices],
            to_numpy(docs["label"])[words.owners[distinct_indices]],
            len(words.vocabulary),
        )
        for terms in (
            *iter_words_and_stems(words.vocabulary),
            pa.repeat(_WILDCARD, len(toxic_counts)),
        ):
            counts = pa.table(
                {
                    "term": terms,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            ).drop_null()
            term_totals = counts.group_by("term", use_threads=False).aggregate(
                [("toxic", "sum"), ("clean", "sum")]
            )
            yield from term_totals.rename_columns(
                {"toxic_sum": "toxic", "clean_sum": "clean"}
            ).to_batches()


def _conservative_toxic_odds() -> Column:
    """Return a lower confidence bound on the toxic-to-clean odds, to discount sampling noise in rare terms."""
    toxic, clean = col("toxic"), col("clean") + 1
    return toxic / clean * exp(-sqrt(1 / toxic + 1 / clean))


def mine_lexicons(
    labelled_docs: DataFrame, max_terms: int, stage: Stage
) -> dict[str, list[str]]:
    """Mine up to ``max_terms`` terms that best predict a toxic ``label``, counted over all ``text, label`` rows."""
    docs = labelled_docs.select(text_or_empty().alias("text"), "label")
    partial_counts = docs.mapInArrow(
        _count_term_occurrences, "term string, toxic long, clean long"
    )
    total_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    frequent_terms = stage(total_counts.where(col("toxic") >= _MIN_TOXIC_OCCURRENCES))
    baseline_odds = (
        frequent_terms.where(col("term") == _WILDCARD)
        .agg(F.max(col("toxic") / (col("clean") + 1)))
        .first()[0]
    )
    term_lifts = frequent_terms.select(
        "term", (_conservative_toxic_odds() / lit(baseline_odds)).alias("lift")
    )
    top_terms = (
        term_lifts.where(col("lift") >= _SUSPECT_LIFT)
        .orderBy(desc("lift"), "term")
        .limit(max_terms)
        .collect()
    )
    high_lift_terms = [term for term, lift in top_terms if lift >= _TELLING_LIFT]
    return {
        "mined_words": [term for term in high_lift_terms if not term.endswith("*")],
        "mined_stems": [term for term in high_lift_terms if term.endswith("*")],
        "mined_suspects": [term for term, _ in top_terms],
    }
