"""Checksums for verifying that formatted windows contain each turn and each training target exactly once."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from martforge.llm.support.columns import map_partition_slices
from martforge.llm.training.chat_template import parse_turns, unescape

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for window in windows:
        formatted_chars += len(window["text"])
        for role, text in parse_turns(window["text"])[window["n_repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _iter_conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, windows in groupby(rows, itemgetter("conv_id")):
        yield {"conv_id": conv_id, **_compute_digest(windows)}


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 and size of each conversation's turns and loss-span text, both unescaped.

    Hashing is sequential, so a single task streams each conversation, holding only a few windows in memory at a time.
    """
    sorted_df = windows_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    return map_partition_slices(
        sorted_df.select("conv_id", "text", "loss_spans", "n_repeated_turns"),
        _iter_conversation_digests,
        _DIGEST_SCHEMA,
    )
