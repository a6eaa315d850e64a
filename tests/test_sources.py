"""Tests for readers and writers. The malformed lines are synthetic."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetlake import queries
from fleetlake.schemas import BIGINT, INT, MESSAGES_SCHEMA, STRING, build_schema
from fleetlake.sources import csv_files
from fleetlake.sources.documents import JsonIndexStore, document_id
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import from_kafka_records
from fleetlake.sources.scratch import (
    CHECKPOINT_SETTING,
    cleanup_scratch,
    materialize,
    new_scratch_path,
)
from tests.rows import NOON, at, count_row_occurrences, frame

SCHEMA = build_schema(id=INT, text=STRING, count=INT)
PADDED_DIALECT = csv_files.Dialect(escape="-", trim=True, null_word="na", max_chars=10)
EXPECTED_ROWS_BY_LINE = {
    ' 1 , "a, b" ,2': (1, "a, b", 2, None),
    '1,"a-"b--c",na': (1, 'a"b--c', None, None),
    "1,\ttab,": (1, "\ttab", None, None),
    "   ": (None, None, None, "blank"),
    "1,a": (1, "a", None, "field_count"),
    '1,"open,2': (1, "open,2", None, "field_count"),
    "1,a,2,": (1, "a", 2, "field_count"),
    "x,12345678901,2": (None, "12345678901", 2, "too_long"),
    "1,a,2.0": (1, "a", None, "bad_value"),
}


def test_parse_lines_returns_values_and_first_error(spark):
    parsed_df = csv_files.parse_lines(
        frame(spark, "line string", list(zip(EXPECTED_ROWS_BY_LINE))),
        SCHEMA,
        PADDED_DIALECT,
    )
    assert {
        row[0]: row[1:] for row in count_row_occurrences(parsed_df)
    } == EXPECTED_ROWS_BY_LINE


def test_raw_reader_keeps_malformed_lines_and_clean_reader_drops_them(spark, tmp_path):
    (tmp_path / "part.csv").write_text("\r\n".join(EXPECTED_ROWS_BY_LINE))
    raw_df = csv_files.read_raw_csv(spark, str(tmp_path), SCHEMA, PADDED_DIALECT)
    clean_df = csv_files.read_clean_csv(spark, str(tmp_path), SCHEMA, PADDED_DIALECT)
    assert count_row_occurrences(raw_df) == Counter(
        row[:3] for row in EXPECTED_ROWS_BY_LINE.values() if row[3] != "blank"
    )
    assert count_row_occurrences(clean_df) == Counter(
        row[:3] for row in EXPECTED_ROWS_BY_LINE.values() if row[3] is None
    )
    assert clean_df.count() == 3


def test_oversized_lines_are_rejected_without_raising(spark):
    lines = ["1,a,2" + "," * 50_000, '1,"' + "x" * 2_000_000 + '",2']
    parsed_df = csv_files.parse_lines(
        frame(spark, "line string", list(zip(lines))), SCHEMA, PADDED_DIALECT
    )
    assert count_row_occurrences(parsed_df, "fault") == Counter(
        ["field_count", "too_long"]
    )


@pytest.mark.parametrize("padding", [0, 10, 21_000])
def test_padding_does_not_affect_parse_results(spark, padding):
    expected_by_template = {
        '1,"a-"b,c,d"{},2': (1, 'a"b,c,d', 2, None),
        '1,{}"a-"bcdefghijk",2': (1, 'a"bcdefghijk', 2, "too_long"),
        '1,a"b,{}c"d': (1, 'a"b', None, "bad_value"),
        '1,a"b' + "," * 30_000 + 'c"d{}': (1, 'a"b', None, "field_count"),
    }
    padded_df = frame(
        spark,
        "line string",
        [(template.format(" " * padding),) for template in expected_by_template],
    )
    parsed_df = csv_files.parse_lines(padded_df, SCHEMA, PADDED_DIALECT)
    assert count_row_occurrences(parsed_df.drop("line")) == Counter(
        expected_by_template.values()
    )


def test_quoted_fields_preserve_spaces(spark, tmp_path):
    (tmp_path / "part.csv").write_text('1, "Elm, ""Old"" Road" ,2')
    raw_df = csv_files.read_raw_csv(spark, str(tmp_path), SCHEMA)
    assert count_row_occurrences(raw_df) == Counter([(1, 'Elm, "Old" Road', 2)])


def test_inferred_columns_are_conformed_to_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("579,1\nText,ID\n389,x\n12,3000000000\n7,\n")
    inferred_df = csv_files.read_inferred_csv(spark, str(tmp_path), known=SCHEMA.names)
    assert inferred_df.dtypes == [("text", "int"), ("id", "string")]
    assert count_row_occurrences(csv_files.conform_to_schema(inferred_df, SCHEMA)) == {
        (1, "579", None): 1,
        (None, "7", None): 1,
    }


def test_infers_column_names_from_header_and_types_from_data(spark, tmp_path):
    header = "TruckId,small,large,share,code,name\n"
    (tmp_path / "a.csv").write_text(f"{header}1,5,5000000000,0.5,007,a\nT2,x,x,x,x,x\n")
    (tmp_path / "b.csv").write_text(f'{header}3,,6,1.25,8,"b, c"\n4,x\n')
    df = csv_files.read_inferred_csv(
        spark, str(tmp_path), required={"truck_id": BIGINT}
    )
    assert df.schema.simpleString() == (
        "struct<truck_id:bigint,small:int,large:bigint,share:double,code:string,name:string>"
    )
    assert set(count_row_occurrences(df)) == {
        (1, 5, 5 * 10**9, 0.5, "007", "a"),
        (3, None, 6, 1.25, "8", "b, c"),
    }


def test_delimited_tables_round_trip_arbitrary_text(spark, lake):
    rng = random.Random(0)
    tokens = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "é",
        "🚚",
        "\\N",
        "#",
        "\0",
        chr(0xFEFF),
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)),
    ]
    rows = list(zip(range(len(texts)), texts, reversed(texts)))
    for batch in (rows[:1000], rows[1000:]):
        lake.append_delimited(
            frame(spark, "id int, middle string, last string", batch), "export"
        )
    assert count_row_occurrences(lake.read_table("export")) == Counter(rows)


def test_append_preserves_existing_rows_when_table_is_not_in_catalog(spark, lake):
    lake.write_table(
        frame(spark, "week int, id int", [(1, 10), (2, 20)]), "weeks", ["week"]
    )
    reopened_lake = Lake(spark, lake.root, f"{lake.database}_again")
    reopened_lake.append_table(
        frame(spark, "week int, id int", [(2, 21)]), "weeks", ["week"]
    )
    assert count_row_occurrences(
        reopened_lake.read_table("weeks"), "week", "id"
    ) == Counter([(1, 10), (2, 20), (2, 21)])


def test_republishing_overwrites_only_the_target_partition(spark, tmp_path):
    store = JsonIndexStore(str(tmp_path))
    rows = [(1, "", at(0.0001)), (2, None, None), (3, 'a\n"b"', NOON)]
    batches = [
        frame(spark, "id int, text string, time timestamp", [row]) for row in rows
    ]
    assert store.read(spark, "counts", batches[0].schema).isEmpty()
    for documents, partition in zip(batches, ["one", "two", "two"]):
        store.publish(documents, "counts", partition)
    assert count_row_occurrences(
        store.read(spark, "counts", batches[0].schema)
    ) == Counter([rows[0], rows[2]])


def test_document_ids_do_not_collide_for_similar_keys(spark):
    keys = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("a,", "b"), ("a", ",b")]
    ids = frame(spark, "x string, y string", keys * 2).select(document_id(["x", "y"]))
    assert list(count_row_occurrences(ids).values()) == [2] * len(keys)


def test_kafka_records_get_unique_ids(spark):
    records = [
        (None, b"1,2", topic, partition, offset, NOON)
        for topic in ("north", "south")
        for partition in range(3)
        for offset in (0, 1, 2**40)
    ]
    ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = from_kafka_records(frame(spark, ddl, records), ["south", "north"])
    assert len(count_row_occurrences(messages, "message_id")) == len(records)
    assert count_row_occurrences(messages, "received_at", "payload") == {
        (NOON, "1,2"): len(records)
    }


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    file_path = (
        materialize(spark.range(3), "numbers").inputFiles()[0].removeprefix("file://")
    )
    assert Path(file_path).is_relative_to(spark.conf.get(CHECKPOINT_SETTING))


def test_cleanup_scratch_preserves_unrelated_files(spark):
    scratch_file = Path(
        materialize(spark.range(3), "numbers").inputFiles()[0].removeprefix("file://")
    )
    unrelated_file = scratch_file.parents[1] / "foreign.txt"
    unrelated_file.write_text("kept")
    cleanup_scratch(spark)
    assert unrelated_file.exists() and not scratch_file.parent.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")


def test_multi_file_table_can_be_streamed(spark, tmp_path):
    messages = frame(
        spark, MESSAGES_SCHEMA, [(n, NOON, None, "7,3,x,1,1,A,,2") for n in range(9)]
    )
    messages.repartition(3).write.parquet(f"{tmp_path}/event_messages.parquet")
    events = queries.stream_parse_messages(spark, str(tmp_path))
    assert count_row_occurrences(events, "message_id") == Counter(range(9))
