"""PII detection and redaction."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from martforge.llm.privacy.kinds import PII_TYPES
from martforge.llm.privacy.proposals import propose_spans
from martforge.llm.privacy.span_model import SpanModel, fit_span_model
from martforge.llm.support.columns import bind_once, text_or_empty
from martforge.llm.support.spans import gaps_around

_UTF_32_BYTES = 4


def find_personal_data(proposals_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the ``proposals`` from ``propose_spans`` with the ``spans`` the model accepts: ``kind, start, end``.

    Validated email addresses, IP addresses, card numbers and international phone numbers are always accepted. Spans
    are sorted by start, then PII type, and spans of different types may overlap. Null or empty text has no spans.
    Detection is row-wise with no shuffle: duplicates are kept and empty input gives empty output. Other columns pass
    through; an existing ``spans`` is replaced.
    """
    type_names = lit([pii_type.name for pii_type in PII_TYPES])

    def to_span(proposal: Column) -> Column:
        return struct(
            type_names[proposal["rank"]].alias("kind"),
            proposal["start"].alias("start"),
            proposal["end"].alias("end"),
        )

    return proposals_df.withColumn(
        "spans", transform(F.filter("proposals", model.accepts), to_span)
    ).drop("proposals")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` in ``text`` with type placeholders such as ``[EMAIL]``, merging overlapping spans."""

    def apply_redactions(inputs: Column) -> Column:
        def render_segment(gap: Column, next_span: Column) -> Column:
            gap_length = gap["end"] - gap["start"]
            gap_bytes = substring(
                inputs["points"],
                _UTF_32_BYTES * gap["start"] + 1,
                _UTF_32_BYTES * gap_length,
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            gap_text = decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")
            placeholder = concat(lit("["), upper(next_span["kind"]), lit("]"))
            return when(gap_length >= 0, concat_ws("", gap_text, placeholder))

        gaps = gaps_around(
            inputs["spans"], (length(inputs["points"]) / _UTF_32_BYTES).cast("int")
        )
        return array_join(zip_with(gaps, inputs["spans"], render_segment), "")

    def redact_if_needed(pii_spans: Column) -> Column:
        # Use UTF-32: slicing UTF-8 by code point scans from the start of the text, which is quadratic over many spans.
        inputs = struct(
            encode(text, "UTF-32").alias("points"), pii_spans.alias("spans")
        )
        return when(size(pii_spans) > 0, bind_once(inputs, apply_redactions)).otherwise(
            text
        )

    return bind_once(spans, redact_if_needed)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Fit a span model on ``docs`` and redact the PII it detects in ``text``, keeping all rows and adding no columns.

    Null text stays null, and empty input gives empty output.
    """
    proposals_df = propose_spans(docs.select("text", struct("*").alias("doc")))
    spans_df = find_personal_data(proposals_df, fit_span_model(proposals_df))
    redacted_text = when(
        col("text").isNotNull(), redact_spans(text_or_empty(), col("spans"))
    )
    return spans_df.select(
        col("doc").withField("text", redacted_text).alias("doc")
    ).select("doc.*")
