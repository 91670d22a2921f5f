"""Tests for parsing and loading documents. The malformed JSON is synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    map_entries,
    map_values,
    struct,
    to_json,
)

from martforge.functions.strict_json import get_field_text, is_object
from martforge.operators.merge import LoadMode
from martforge.operators.projection import project_fields
from martforge.periods import TimeWindow
from martforge.plans.documents import (
    DocumentExtract,
    bulk_load_documents,
    load_document_items,
    upsert_documents,
)
from martforge.plans.undeclared import get_field_mapping, load_dump_folder
from martforge.sources.documents import (
    MARKED_TIMESTAMP_PATTERN,
    discover_schema,
    parse_dump,
    profile_fields,
    read_dump_files,
)
from martforge.sources.schemas import SCHEMAS, select_product_fields
from tests.shop_tables import DAY
from tests.support import assert_rows

ID = '"_id":{"$oid":"a"}'


@pytest.fixture
def dump(frame):
    """``dump(*lines)`` builds a DataFrame of lines numbered from 1. Dicts become JSON documents with default ID 'a'."""

    def serialize(line):
        return (
            json.dumps({"_id": {"$oid": "a"}, **line})
            if isinstance(line, dict)
            else line
        )

    return lambda *lines: frame(
        SCHEMAS["product_documents"], *enumerate(map(serialize, lines), 1)
    )


@pytest.fixture
def target(warehouse):
    return warehouse.plain_table("products")


@pytest.fixture
def quarantine(warehouse):
    return warehouse.plain_table("quarantine")


def read_documents(lines):
    return parse_dump(lines).documents()


def generate_corrupted_lines(valid_line, count):
    rng = random.Random(5)
    for _ in range(count):
        text = valid_line
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]\",:\\' \t0x"])
                + text[pos + rng.randint(0, 2) :]
            )
        yield text


def has_id_per_stdlib_json(text):
    try:
        return isinstance(json.loads(text)["_id"]["$oid"], str)
    except (ValueError, TypeError, KeyError):
        return False


def test_parse_dump_accepts_same_lines_as_stdlib_json(dump):
    valid = (
        "{"
        + ID
        + r',"name":"a\"b","qty":1.5,"tags":[1,true,"x"],"items":[{"sku":null}],"attrs":{"k":[2]},"z":[]}'
    )
    texts = [
        valid,
        valid + "]",
        valid + ',{"end":1}]}',
        valid + "],[" + valid,
        valid + "," + valid,
        f"[{valid}]",
    ]
    texts += generate_corrupted_lines(valid, 4000)
    readable = {
        line_no for line_no, text in enumerate(texts, 1) if has_id_per_stdlib_json(text)
    }

    parsed = parse_dump(dump(*texts))
    assert {row.line_no for row in parsed.documents().collect()} == readable
    assert {row.line_no for row in parsed.unreadable_lines().collect()} == set(
        range(1, len(texts) + 1)
    ) - readable


def test_flat_object_fast_path_matches_stdlib_json(frame):
    def get_expected_row(text):
        try:
            value = json.loads(text).get("k")
        except (ValueError, AttributeError):
            return text, False, ""
        return (
            text,
            True,
            (
                value
                if isinstance(value, str)
                else "" if value is None else json.dumps(value)
            ),
        )

    valid_lines = [
        '{"k":10,"z":true}',
        '{"k": "x y", "kk": 0}',
        '{"k":1,"z":"k","k":null}',
        '{"z":"","k":false}',
    ]
    texts = [
        *valid_lines,
        *(
            text
            for original in valid_lines
            for text in generate_corrupted_lines(original, 1000)
        ),
    ]
    text = col("text")
    result_df = frame("text string", *zip(texts)).select(
        text, is_object(text), get_field_text(text, "k")
    )
    assert_rows(result_df, map(get_expected_row, texts))


def test_line_numbers_preserve_order_across_files_and_partitions(spark, tmp_path):
    texts = [f"line {line_no}" if line_no % 7 else "" for line_no in range(300)]
    (tmp_path / "dump b.json").write_text("\n".join(texts[40:]))
    (tmp_path / "dump a.json").write_text("\n".join(texts[:40]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = dict(
        read_dump_files(session, str(tmp_path)).select("line_no", "doc").collect()
    )
    assert [lines[line_no] for line_no in sorted(lines)] == texts


def test_discovered_schema_is_union_of_all_fields(dump):
    lines = dump({"n": 1, "mixed": 1}, {"n": None, "mixed": "a", "a.b": True})
    documents = parse_dump(
        lines, discover_schema(lines, select_product_fields("name"))
    ).documents()
    assert documents.columns == ["line_no", "_id", "name", "a.b", "mixed", "n"]
    assert_rows(
        documents, [(1, "a", None, None, "1", 1.0), (2, "a", None, True, "a", None)]
    )


def test_unreadable_lines_include_rejection_reason(dump):
    rejected = parse_dump(
        dump(None, " ", "[]", '{"_id":', '{"_id":null}', '{"_id":{"$oid":5}}', {})
    ).unreadable_lines()
    expected = ["empty_line"] * 2 + ["not_a_json_object"] * 2 + ["no_id"] * 2
    assert_rows(rejected.drop("doc"), enumerate(expected, 1))


def test_type_mismatch_nulls_only_affected_field(dump):
    document = {
        "name": 5,
        "has_active_status": "true",
        "qty": "1",
        "created_at": {"$date": "2023-10-02T09:15:00Z", "zone": "UTC"},
        "updated_at": {"$date": "2024-03-10T02:30:00Z"},
        "tags": ["5", 2.0, None, {"b": "x", "a": [1]}],
        "items": ['{"sku":"text"}', {"sku": "s", "qty": 1.0}, None],
        "attrs": ["no", "object"],
    }
    tags = ["5", "2.0", None, '{"b":"x","a":[1]}']
    items = [None, ("s", None, None), None]
    expected = (
        1,
        "a",
        None,
        None,
        None,
        None,
        datetime(2024, 3, 10, 2, 30),
        tags,
        items,
        None,
    )
    assert_rows(read_documents(dump(document)), [expected])


def test_preserves_numeric_literals_in_arrays_and_maps(dump):
    numbers = [
        "12345678901234567.25",
        "1e400",
        "12500000.5",
        "0.0001",
        "-0",
        "2.50",
        '[1.10,{"2.0":"3.0 🌶"}]',
    ]
    attrs = ", ".join(f'"{index}": {number} ' for index, number in enumerate(numbers))
    lines = dump(
        f'{{{ID}, "tags": [{", ".join(numbers)}], "attrs": {{{attrs}}}, "qty": 1E2}}'
    )
    assert_rows(
        read_documents(lines).select("tags", map_values("attrs"), "qty"),
        [(numbers, numbers, 100)],
    )


def test_only_valid_calendar_dates_parse_as_timestamps(dump):
    years = (1900, 2000, 2023, 2024)
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    lines = dump(
        *({"name": day, "created_at": {"$date": f"{day}T23:59:59Z"}} for day in days)
    )
    assert (
        read_documents(lines)
        .where("to_date(created_at) = try_cast(name AS DATE)")
        .count()
        == 2 * 365 + 2 * 366
    )
    marked = format_string('{"s$date":"s%sT00:00:00Z"}', "name")
    assert (
        read_documents(lines)
        .where(marked.rlike(MARKED_TIMESTAMP_PATTERN) != col("created_at").isNotNull())
        .isEmpty()
    )


def test_successive_dumps_evolve_schema_and_quarantine_malformed_lines(
    warehouse, quarantine, break_writes, tmp_path
):
    target = warehouse.revised_table("collection", ["_id"])

    def load_dump(name, *lines):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "dump.json").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        return load_dump_folder(str(tmp_path / name), target, quarantine)

    nested = '{"t": {"$date": "2023-10-02T09:15:00Z"}, "nan": [true, 1.50, "nan", "true", null]}'
    second_dump = ["{", f'{{{ID}, "Name": "None", "Name": "B", "a.b": {nested}}}']
    load_dump(
        "first", "{", f'{{{ID}, "name": "A"}}', '{"_id": {"$oid": "b"}, "name": 1e400}'
    )
    break_writes("collection_revisions")
    with pytest.raises(OSError):
        load_dump("second", *second_dump)
    assert target.read().columns == ["_id", "name"]

    converted = (
        '{"t":"2023-10-02T09:15:00 +0700","nan":["true","1.50",null,"true",null]}'
    )
    assert_rows(
        load_dump("second", *second_dump),
        [("a", None, converted, "B"), ("b", "1e400", None, None)],
    )
    assert get_field_mapping(target) == {
        "_id": "_id",
        "name": "name",
        "a.b": "a_b",
        "Name": "Name_",
    }
    malformed_lines = [
        (1, "{", "not_a_json_object", str(tmp_path / name))
        for name in ("first", "second")
    ]
    assert_rows(quarantine.read(), malformed_lines)
    versions = target.revisions.version(), quarantine.version()
    load_dump("second", *second_dump)
    load_dump("empty")
    assert (target.revisions.version(), quarantine.version()) == versions


def test_duplicate_json_keys_keep_last_value(dump):
    lines = dump(f'{{{ID},"name":1,"attrs":{{"z":1,"a":2,"z":3}},"n\\u0061me":"last"}}')
    assert_rows(
        read_documents(lines).select("name", map_entries("attrs")),
        [("last", [("z", "3"), ("a", "2")])],
    )
    assert_rows(
        profile_fields(lines).where("field_name = 'name'"),
        [("name", "string", 1, 1, 1)],
    )


@pytest.mark.parametrize(
    ("projection", "expected"),
    [
        ({"items.sku": 1}, '{"_id":"a","items":[{"sku":"s"},null]}'),
        ({"name": 1, "attrs.k": 1, "_id": 0}, '{"name":"n","attrs":{"k":"1"}}'),
        ({"_id": 1}, '{"_id":"a"}'),
        (
            {"items.sku": 0, "attrs.k": 0, "name": 0},
            '{"_id":"a","items":[{"qty":2},null],"attrs":{"l":"2"}}',
        ),
    ],
)
def test_projection_applies_to_nested_arrays_and_maps(dump, projection, expected):
    documents = read_documents(
        dump(
            {
                "name": "n",
                "items": [{"sku": "s", "qty": 2}, None],
                "attrs": {"k": 1, "l": 2},
            }
        )
    )
    projected = project_fields(documents.drop("line_no"), projection)
    assert_rows(projected.select(to_json(struct("*"))), [(expected,)])


def test_projection_cannot_mix_included_and_excluded_fields(dump):
    with pytest.raises(ValueError, match="cannot mix"):
        project_fields(read_documents(dump()), {"name": True, "tags": False})


def test_full_upsert_handles_undeclared_and_missing_fields_and_is_idempotent(
    dump, target, quarantine
):
    latest = {
        "name": "O'Neil",
        "code": 7,
        "items": [{"at": {"$date": "2023-10-02T09:15:00Z"}}],
    }
    lines = dump({"name": "old"}, latest, "{")
    extract = DocumentExtract(
        renames={
            "_id": "id",
            "name": "label",
            "code": "code",
            "never": "no",
            "items": "items",
        }
    )
    for _ in range(2):
        result_df = upsert_documents(
            lines, extract, target, quarantine, "id", zone_label="+08"
        )
    assert_rows(
        result_df,
        [
            (
                "a",
                "O'Neil",
                "7",
                None,
                '[{"sku":null,"qty":null,"at":"2023-10-02T09:15:00+08"}]',
            )
        ],
    )
    assert quarantine.read().count() == 1


def test_upsert_selects_documents_with_any_change_timestamp_in_window(
    dump, target, quarantine
):
    extract = DocumentExtract(["created_at", "updated_at"], projection={"name": True})
    at_window_end = {
        "created_at": {"$date": "2020-01-01T00:00:00Z"},
        "updated_at": {"$date": "2023-10-03T00:00:00Z"},
    }
    lines = dump({"name": "changed", **at_window_end}, {"name": "undated"})
    result_df = upsert_documents(
        lines, extract, target, quarantine, "_id", TimeWindow.of_days(DAY)
    )
    assert_rows(result_df, [("a", "changed")])
    version = target.version()
    upsert_documents(
        lines,
        extract,
        target,
        quarantine,
        "_id",
        TimeWindow(start=datetime(2030, 1, 1)),
    )
    assert target.version() == version


def test_key_is_required_for_upsert_but_not_append(dump, target, quarantine):
    with pytest.raises(ValueError, match="key is required"):
        upsert_documents(dump({}), DocumentExtract(), target, quarantine, None)
    appended = upsert_documents(
        dump({}, {}), DocumentExtract(), target, quarantine, None, mode=LoadMode.APPEND
    )
    assert appended.count() == 2


@pytest.mark.parametrize(
    ("mode", "tags"), [(LoadMode.IGNORE, "a, , 5"), (LoadMode.REPLACE, None)]
)
def test_bulk_load_matches_columns_by_name(dump, target, quarantine, mode, tags):
    target.create("tags string, unloaded int, id string")
    extract = DocumentExtract(renames={"_id": "id", "tags": "tags"})
    lines = dump({"tags": ["a", None, "", 5]}, {"tags": []})
    result_df = bulk_load_documents(
        lines, extract, target, quarantine, "id", list_columns=["tags"], mode=mode
    )
    assert_rows(result_df, [(tags, None, "a")])


def test_reloading_document_replaces_all_its_items(dump, warehouse, quarantine):
    items = warehouse.revised_table("items", ["document_id"])
    other = {"_id": {"$oid": "b"}, "items": [{"sku": "kept"}]}
    assert (
        load_document_items(
            dump({"items": [{"sku": "x"}, None]}, other), items, quarantine
        ).count()
        == 3
    )
    assert_rows(
        load_document_items(dump({"items": []}), items, quarantine),
        [("b", 1, "kept", None, None)],
    )
