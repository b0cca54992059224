"""Tests for reading and writing CSV and JSON. All file contents are synthetic."""

import csv
import json
import random
from pathlib import Path

import pytest

from feira.plans.documents import build_review_documents
from feira.plans.profiling import table_profile
from feira.sources import exports as export_files
from feira.sources import schemas
from feira.sources.exports import Exports, csv_columns
from feira.sources.report_folder import ReportFolder
from feira.sources.tables import Tables
from tests.support import assert_same_rows, collect_dicts, settings, collect_tuples

REVIEW_HEADER = ",".join(schemas.exported_columns("order_reviews"))


@pytest.mark.parametrize("table", schemas.EXPORTS)
def test_csv_round_trip_only_converts_empty_strings_to_null(
    spark, odd_dir, odd_exports, table
):
    original = collect_dicts(Tables(spark, odd_dir)[table].select(*csv_columns(table)))
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in original
    ]
    assert_same_rows(odd_exports[table], expected)


def test_queries_return_same_results_on_exports_and_tables(spark, odd_dir, odd_exports):
    assert_same_rows(
        table_profile(spark, odd_exports.export_dir),
        collect_dicts(table_profile(spark, odd_dir)),
    )
    category_dfs = [
        Tables(spark, data_dir)["categories"]
        for data_dir in (odd_exports.export_dir, odd_dir)
    ]
    assert collect_tuples(category_dfs[0], "specifications") == collect_tuples(
        category_dfs[1], "specifications"
    )


def test_reads_spreadsheet_csv_with_custom_filename(spark, tmp_path):
    text = '\ufeff"product_category_name",product_category_name_english\r\ncama,"bed, ""bath"""\r\n'
    (tmp_path / "translations.csv").write_bytes(text.encode())
    exports = Exports(spark, tmp_path, {"categories": "translations.csv"})
    assert collect_tuples(exports["categories"]) == [("cama", 'bed, "bath"')]


def test_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "categories.csv").write_text(
        "product_category_name_english,product_category_name\nbed,cama\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        Exports(spark, tmp_path)["categories"].collect()


@pytest.mark.parametrize(
    "message", ["bom", '"bom\nmesmo"'], ids=["split", "line breaks"]
)
def test_deduplicates_by_file_order_without_line_numbers(
    spark, tmp_path, monkeypatch, message
):
    monkeypatch.setattr(export_files, "SPLIT_ABOVE_BYTES", 0)
    (tmp_path / "order_reviews.csv").mkdir()
    for filename, row_indices in {"a.csv": range(60), "b.csv": range(60, 400)}.items():
        lines = [f"r{i // 7},o{i},5,,{message},," for i in row_indices]
        (tmp_path / "order_reviews.csv" / filename).write_text(
            "\n".join([REVIEW_HEADER, *lines])
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        reviews_df = Exports(spark, tmp_path)["order_reviews"]
        assert reviews_df.rdd.getNumPartitions() > 2
        deduplicated_rows = collect_tuples(
            build_review_documents(reviews_df), "review_id", "order_id"
        )
    assert deduplicated_rows == sorted(
        (f"r{i // 7}", f"o{i}") for i in range(0, 400, 7)
    )


def test_reads_specifications_from_single_json_object(spark, tmp_path):
    (tmp_path / "specifications.json").write_text(
        json.dumps({"cama": {"sizes": ["P", "G"]}}, indent=2)
    )
    ((category, specs_json),) = collect_tuples(
        Exports(spark, tmp_path).specifications()
    )
    assert (category, json.loads(specs_json)) == ("cama", {"sizes": ["P", "G"]})


def test_reports_are_rounded_and_never_overwritten(spark, tmp_path):
    df = spark.sql("SELECT 1.23456D AS share, array(1, 2) AS parts")
    folders = [ReportFolder(spark, tmp_path, "report") for _ in range(2)]
    for folder in folders:
        folder.write_csv("rows", df, decimals=2)
        (file,) = Path(folder.path, "rows.csv").glob("*.csv")
        assert file.read_text() == 'share,parts\n1.23,"[1,2]"\n'
    assert folders[0].path != folders[1].path


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_with_lf_and_crlf_endings(spark, tmp_path, line_end):
    lines = [REVIEW_HEADER, 'r1,o1,5,"a\nb","c\r\nd",,x', "r2,o2,4,,e,,", ""]
    (tmp_path / "order_reviews.csv").write_bytes(line_end.join(lines).encode())
    text_columns = (
        "review_comment_message",
        "review_comment_title",
        "review_answer_timestamp",
    )
    assert collect_tuples(Exports(spark, tmp_path)["order_reviews"], *text_columns) == [
        ("c\r\nd", "a\nb", "x"),
        ("e", None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_large_multiline_csv_alongside_small_files(
    spark, tmp_path, monkeypatch, tiny_tasks, line_end
):
    rng = random.Random(0)
    fragments = ["bom", " ", ",", '"', "\n", "\n\n", "\r\n", "\r", "\\", "😀"]
    texts = ["".join(["é,", *rng.choices(fragments, k=4)]) for _ in range(400)]
    rows = [
        (f"r{i:03d}", "o", 5, *texts[2 * i : 2 * i + 2], "x", "y") for i in range(200)
    ]
    (tmp_path / "order_reviews.csv").mkdir()
    for i, file_rows in enumerate([rows[:196], *([row] for row in rows[196:])]):
        with (tmp_path / "order_reviews.csv" / f"{i}.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [REVIEW_HEADER.split(","), *file_rows, []]
            )
    monkeypatch.setattr(export_files, "SPLIT_ABOVE_BYTES", 4_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        reviews_df = Exports(spark, tmp_path)["order_reviews"]
    assert not any(file.endswith(".csv") for file in reviews_df.inputFiles())
    assert [
        tuple(row.values())[1:] for row in collect_dicts(reviews_df.orderBy("line_no"))
    ] == rows


def test_unescaped_quotes_in_large_csv_do_not_merge_rows(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(export_files, "SPLIT_ABOVE_BYTES", 0)
    lines = [
        REVIEW_HEADER,
        'r1,o1,5,,tela de 5" boa,,',
        "r2,o2,4,,bom,,",
        'r3,o3,1,,tela de 7" ruim,,',
    ]
    (tmp_path / "order_reviews.csv").write_text("\n".join(lines))
    assert collect_tuples(Exports(spark, tmp_path)["order_reviews"], "review_id") == [
        ("r1",),
        ("r2",),
        ("r3",),
    ]
    assert "quotes out of place" in caplog.text


def test_rejects_mismatched_header_in_large_multiline_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export_files, "SPLIT_ABOVE_BYTES", 0)
    (tmp_path / "categories.csv").write_text(
        'product_category_name_english,product_category_name\n"b\ned",cama\n'
    )
    with pytest.raises(ValueError, match="header"):
        Exports(spark, tmp_path)["categories"]
