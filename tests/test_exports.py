"""Tests for exports and delimited file reads, verified against the raw file contents."""

import csv
import gzip
import itertools
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from martforge.queries import exports
from tests.support import assert_rows, connect_duckdb

SALES_SCHEMA = "id int, sold timestamp_ntz"
MONDAY = datetime(2023, 10, 2, 23, 59, 59, 999999)
TUESDAY = datetime(2023, 10, 3)


def read_export_lines(export):
    return [
        line
        for file in export.files
        for line in Path(file.path).read_text().splitlines()
    ]


def test_split_export_manifest_accounts_for_every_row(spark, sample_dir):
    files = exports.export_split(spark, sample_dir).collect()
    [(row_count,)] = (
        connect_duckdb(sample_dir)
        .sql("SELECT count(*) FROM transaction_detail")
        .fetchall()
    )
    assert [file.file_no for file in files] == list(range(len(files))) and len(
        files
    ) > 1
    assert sum(file.file_row_count for file in files) == row_count
    assert {(file.total_files, file.total_row_count) for file in files} == {
        (len(files), row_count)
    }
    assert all(0 < file.file_bytes <= 5_000_000 for file in files)


def test_exported_schemas_match_source_types(spark, sample_dir):
    fields_df = exports.export_schema(spark, sample_dir)
    assert_rows(fields_df.where("mode = 'REQUIRED'").select("position"), [(1,)] * 3)
    assert_rows(
        fields_df.where("name IN ('flags', 'icon', 'serve_from', 'valid_from')").select(
            "name", "position", "type"
        ),
        [
            ("flags", 12, "INTEGER"),
            ("serve_from", 13, "TIME"),
            ("valid_from", 14, "TIMESTAMP"),
        ],
    )
