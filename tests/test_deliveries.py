"""Tests for reading delivered CSV files. The malformed files are synthetic."""

import bz2
import gzip
from collections import Counter

import pytest

from tests.support import (
    CSV_HEADER,
    VALID_RECORD,
    collect_multiset,
    to_csv_text,
    collect_dicts,
    get_final_plan,
    make_record,
    uploads,
    write_files,
)
from vigilake.schema import FIELDS
from vigilake.sources.deliveries import from_folder, from_uploads
from vigilake.sources.tables import read_table

VALID_ROW = tuple(VALID_RECORD.values())
VALID_LINE = ",".join(VALID_ROW)


@pytest.fixture(params=["table", "whole files", "in sections"])
def read(request, spark, tmp_path):
    """Return a function that loads file contents as deliveries, parametrized over the three read modes."""

    def read_deliveries(*contents: str):
        if request.param == "table":
            return from_uploads(uploads(spark, *contents))
        raw_dir = write_files(
            tmp_path / "raw",
            {f"site {i}/a+b%.csv": content for i, content in enumerate(contents)},
        )
        num_splits = 1 if request.param == "whole files" else 40
        return from_folder(
            spark, raw_dir, section_bytes=max(map(len, contents)) // num_splits + 1
        )

    return read_deliveries


def test_parses_each_file_with_its_own_header(read):
    reversed_columns_csv = (
        f"note,{','.join(reversed(FIELDS)).upper()}\nx,{','.join(reversed(VALID_ROW))}"
    )
    leading_blanks_csv = f"\ufeff\r\n  \r{CSV_HEADER}\r{VALID_LINE}\r\n"
    assert collect_multiset(
        read(
            f"{CSV_HEADER}\n{VALID_LINE}\n", reversed_columns_csv, leading_blanks_csv
        ).records(),
        *FIELDS,
    ) == {VALID_ROW: 3}


def test_ragged_and_quoted_lines_match_spark_csv_reader(spark, read, tmp_path):
    expected_by_line = {
        "a,b": ("a", "b", None, None, None, None),
        "a,b,c,d,e,f,g,h": ("a", "b", "c", "d", "e", "f"),
        ' a ,"",,NULL," ",0047': (" a ", None, None, "NULL", " ", "0047"),
        'a,"b,c","d \\"e\\"",5" cut,e,f': ("a", "b,c", 'd "e"', '5" cut', "e", "f"),
        'a,"never closed,c': ("a", "never closed,c", None, None, None, None),
        ",": (None,) * 6,
    }
    csv_text = "\n".join([CSV_HEADER, "", *expected_by_line, "   "])
    spark_csv_df = spark.read.csv(
        write_files(tmp_path / "single", {"a.csv": csv_text}), header=True
    )
    assert (
        collect_multiset(read(csv_text).records(), *FIELDS)
        == Counter(expected_by_line.values())
        == collect_multiset(spark_csv_df)
    )


def test_repeated_header_is_parsed_as_record(read):
    assert collect_multiset(
        read(f"{CSV_HEADER}\n{VALID_LINE}\n{CSV_HEADER}\n{CSV_HEADER}").records(),
        *FIELDS,
    ) == {VALID_ROW: 1, FIELDS: 2}


def test_unusable_files_report_reason_and_yield_no_records(read):
    duplicate_column_csv = f"{CSV_HEADER.replace('study_id', 'SEVERITY')}\n{VALID_LINE}"
    deliveries = read(
        f"{CSV_HEADER}\n \n",
        "memo",
        duplicate_column_csv,
        f"{CSV_HEADER} \n{VALID_LINE}",
        f"memo\n{CSV_HEADER}\n{VALID_LINE}",
    )
    assert deliveries.records().count() == 0
    assert collect_multiset(
        deliveries.files, "status", "missing_columns", "repeated_columns"
    ) == {
        ("empty", None, None): 2,
        ("bad_header", "study_id", "severity"): 1,
        ("bad_header", "report_date", None): 1,
        ("bad_header", CSV_HEADER, None): 1,
    }


def test_keeps_only_approved_extra_columns(read):
    records_df = read(
        f"patient_name,{CSV_HEADER},Outcome\nMade Up,{VALID_LINE},ONGOING",
        f"{CSV_HEADER}\n{VALID_LINE},x",
    ).records(["outcome"])
    assert records_df.columns == ["file_id", "landed_at", *FIELDS, "outcome"]
    assert collect_multiset(records_df, "outcome") == {("ONGOING",): 1, (None,): 1}


@pytest.mark.parametrize("read", ["table", "in sections"], indirect=True)
def test_large_file_is_split_across_partitions_without_data_loss(read, like_a_cluster):
    narrative = "very long, " * 20_000
    events = [f"Term {i} 😷" for i in range(10_000)]
    csv_text = to_csv_text(
        *(make_record(adverse_event=event) for event in [*events, f'"{narrative}"'])
    ).replace("\n", "\r\n")
    rows = collect_dicts(
        read(csv_text)
        .records()
        .selectExpr("adverse_event", "report_date", "spark_partition_id() AS task")
    )
    assert sorted(row["adverse_event"] for row in rows) == sorted([*events, narrative])
    assert {row["report_date"] for row in rows} == {VALID_RECORD["report_date"]}
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 2


@pytest.mark.parametrize("section_bytes", [1, 2, 7])
def test_reads_each_line_once_regardless_of_split_boundaries(
    spark, tmp_path, section_bytes
):
    csv_text = f"{CSV_HEADER}\r\na\r\n\r\nb\r\rcé\n\n\r\n d\r"
    raw_dir = write_files(tmp_path, {"plain.csv": csv_text})
    (tmp_path / "packed").write_bytes(gzip.compress(csv_text.encode()))
    expected = collect_multiset(
        from_uploads(uploads(spark, csv_text, csv_text)).lines, "line"
    )
    assert (
        collect_multiset(
            from_folder(spark, raw_dir, section_bytes=section_bytes).lines, "line"
        )
        == expected
    )


def test_reads_or_reports_every_file_regardless_of_name_or_content(spark, tmp_path):
    csv_text = to_csv_text(VALID_RECORD)
    gzip_bytes = gzip.compress(to_csv_text(*[VALID_RECORD] * 100).encode())
    uncompressed_names = [
        "ok.csv",
        "_export.csv",
        ".x.csv",
        "_site/a.csv",
        "12:30 [1].csv",
        "not_packed.csv.gz",
    ]
    raw_dir = write_files(
        tmp_path,
        dict.fromkeys(uncompressed_names, csv_text)
        | {"zero.csv": "", "blank.csv": "\n \n"},
    )
    compressed_files = {
        "packed.csv": gzip_bytes,
        "a.bz2": bz2.compress(csv_text.encode()),
        "cut_off.csv.gz": gzip_bytes[:-12],
    }
    for name, content in compressed_files.items():
        (tmp_path / name).write_bytes(content)

    deliveries = from_folder(spark, raw_dir)
    assert collect_multiset(deliveries.records(), *FIELDS) == {VALID_ROW: 107}
    assert {
        row["object_key"].removeprefix(f"file:{raw_dir}/"): row["status"]
        for row in collect_dicts(deliveries.files)
    } == {
        **dict.fromkeys([*uncompressed_names, "packed.csv", "a.bz2"], "usable"),
        **{"zero.csv": "empty", "blank.csv": "empty", "cut_off.csv.gz": "unreadable"},
    }


def test_spark_output_directory_has_no_rejected_files(spark, tmp_path):
    df = spark.range(20_000).selectExpr(*(f"string(id) AS {name}" for name in FIELDS))
    df.write.csv(str(tmp_path / "raw"), header=True)
    deliveries = from_folder(spark, str(tmp_path / "raw"))
    assert deliveries.records().count() == 20_000
    assert set(collect_multiset(deliveries.files, "status")) == {
        ("usable",),
        ("empty",),
    }


def test_lists_many_subdirectories_and_expands_globs(spark, tmp_path):
    raw_dir = write_files(
        tmp_path, {f"site{i}/_day/a.csv": to_csv_text(VALID_RECORD) for i in range(40)}
    )
    assert from_folder(spark, raw_dir).records().count() == 40
    assert from_folder(spark, f"{raw_dir}/site1?").records().count() == 10
    with pytest.raises(FileNotFoundError):
        from_folder(spark, f"{raw_dir}/nowhere")


def test_raw_text_is_not_shuffled_before_parsing(spark, tmp_path):
    records_df = from_folder(
        spark,
        write_files(
            tmp_path,
            {"a.csv": to_csv_text(VALID_RECORD), "b.csv": to_csv_text(VALID_RECORD)},
        ),
    ).records()
    plan_after_read, _, _ = get_final_plan(records_df).partition("MapInArrow")
    assert "Exchange" not in plan_after_read and "Join" not in plan_after_read


def test_read_modes_agree_on_edge_case_files(spark, read, odd_tables):
    raw_files_df = read_table(spark, odd_tables, "raw_files")
    expected = collect_multiset(
        from_uploads(raw_files_df, prefix="").records(), *FIELDS
    )
    assert (
        collect_multiset(
            read(*(row["content"] for row in collect_dicts(raw_files_df))).records(),
            *FIELDS,
        )
        == expected
    )
