"""Tests for file readers and writers. All lines and records are synthetic."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leaksieve.session import get_checkpoint_root, new_scratch_dir
from leaksieve.sources import filesystem, json_lines, lines, merged_table
from leaksieve.sources.page_files import read_page_files
from leaksieve.sources.tables import Tables, spread
from tests import made_up
from tests.brute_force.leaks import digest
from tests.made_up import LINE_SEPARATOR, IDEOGRAPHIC_SPACE, ZERO_WIDTH_SPACE


def test_lines_end_at_line_feed_or_carriage_return_only(spark, tmp_path):
    (tmp_path / "day=7").mkdir()
    content = f" a \r\n\n{IDEOGRAPHIC_SPACE}\rb{LINE_SEPARATOR}c\n{ZERO_WIDTH_SPACE}\na"
    (tmp_path / "day=7" / "one.txt").write_bytes(content.encode())
    (tmp_path / "day=7" / "blank.txt").write_text("\n \n")
    inventory_df = lines.build_line_inventory(
        lines.read_lines(spark, str(tmp_path), "day bigint")
    )
    texts = ["a", f"b{LINE_SEPARATOR}c", ZERO_WIDTH_SPACE, "a"]
    expected = [(7, pos, len(text), digest(text)) for pos, text in enumerate(texts, 1)]
    assert (
        sorted(inventory_df.select("day", "pos", "n_chars", "digest").collect())
        == expected
    )


def test_byte_order_mark_is_preserved_as_text_by_default(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    contents = [f"{bom} a\r\nb\r\n", f"{bom}\nc", "d\r\n\r\n\r\n", f"\n{bom}e"]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.txt").write_bytes(content.encode())
    rows = (
        lines.read_lines(spark, str(tmp_path))
        .orderBy("file", "pos")
        .select("pos", "text")
        .collect()
    )
    assert rows == [
        (1, f"{bom} a"),
        (2, "b"),
        (1, bom),
        (2, "c"),
        (1, "d"),
        (1, f"{bom}e"),
    ]
    assert (
        lines.read_lines(spark, str(tmp_path / "1.txt"), keep_mark=False).first().text
        == "c"
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    for name, count in (("b b.txt", 3), ("a.txt", 3000)):
        (tmp_path / name).write_text("".join(f"{n}\n\n" for n in range(1, count + 1)))
    samples = (
        lines.samples_from_lines(session, str(tmp_path)).orderBy("sample_id").collect()
    )
    expected = [
        (batch, n, str(n))
        for batch, count in ((1, 3000), (2, 3))
        for n in range(1, count + 1)
    ]
    assert [(row.batch_id, row.line_no, row.text) for row in samples] == expected


@pytest.mark.parametrize("read", [lines.read_lines, lines.samples_from_lines])
def test_files_are_listed_once_and_scanned_once_per_use(
    spark, tmp_path, monkeypatch, read
):
    (tmp_path / "a.txt").write_bytes("\N{ZERO WIDTH NO-BREAK SPACE}\rb\r\nc".encode())
    listing_calls = []
    original_text_files = lines._text_files
    monkeypatch.setattr(
        lines,
        "_text_files",
        lambda *args, **kwargs: listing_calls.append(1)
        or original_text_files(*args, **kwargs),
    )
    lines_df = read(spark, str(tmp_path))
    assert (
        len(listing_calls)
        == lines_df._jdf.queryExecution().sparkPlan().toString().count("FileScan text")
        == 1
    )
    assert sorted(row.text for row in lines_df.collect()) == [
        "b",
        "c",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]


def test_partition_column_missing_from_paths_is_null(spark, tmp_path):
    (tmp_path / "day=7").mkdir()
    (tmp_path / "day=7" / "day=8.txt").write_text("a")
    assert lines.read_lines(spark, str(tmp_path / "day=7"), "day bigint").select(
        "day", "text"
    ).first() == (None, "a")


def test_empty_directory_returns_no_lines(spark, tmp_path):
    assert lines.read_lines(spark, str(tmp_path), "day bigint").select("day").isEmpty()


def test_recorded_responses_may_be_objects_or_raw_text(spark, tmp_path):
    file = tmp_path / "responses.jsonl"
    file.write_text(
        '{"id": "a", "response": {"x": 1}}\n\n{"golden_id": "b", "model": "m", "response": "no"}'
    )
    rows = sorted(json_lines.read_recorded_responses(spark, str(file)).collect())
    assert rows == [(1, "recorded", "a", '{"x":1}'), (2, "m", "b", "no")]


@pytest.mark.parametrize(
    "line", ['{"text": "private"', '{"text": "private"} x', '["private"]']
)
def test_malformed_line_fails_job_without_leaking_its_content(spark, tmp_path, line):
    file = tmp_path / "golden.jsonl"
    file.write_text('{"id": "a"}\n' + line)
    with pytest.raises(
        PySparkException, match="record 2 of .*golden.jsonl"
    ) as exc_info:
        json_lines.read_golden_set(spark, str(file)).select("line_no").collect()
    assert '"private"' not in str(exc_info.value)


def test_parses_feed_id_and_page_number_from_file_path(spark, tmp_path):
    (tmp_path / "feed-17").mkdir()
    body = json.dumps({"name": "Ñandú"}, ensure_ascii=False, indent=1)
    (tmp_path / "feed-17" / "page-012.retry2.json").write_text(body, encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a page")
    (fetch,) = read_page_files(spark, str(tmp_path)).collect()
    assert (fetch.feed_id, fetch.page_no, fetch.body) == (17, 12, body)


def test_small_table_is_repartitioned_when_path_has_special_characters(spark, tmp_path):
    (data_dir := tmp_path / "100% odd + más").mkdir()
    made_up.write_tables(
        data_dir, text_samples=[made_up.sample(n, "x") for n in range(20)]
    )
    assert Tables(spark, str(data_dir)).samples().rdd.getNumPartitions() == 4


def test_table_with_enough_row_groups_is_not_repartitioned(spark, tmp_path):
    pq.write_table(pa.table({"n": range(8)}), tmp_path / "t.parquet", row_group_size=2)
    df = spark.read.parquet(str(tmp_path / "t.parquet"))
    assert spread(df) is df


def test_merge_does_not_list_old_versions(spark, output, monkeypatch):
    for version_number in range(1, 41):
        with output.new_version("rows", f"load.{version_number}"):
            assert output.last_number("rows") == version_number - 1
    listed_names = []
    original_children = filesystem.children

    def spy_children(*args):
        listed_names.extend(names := original_children(*args))
        return names

    monkeypatch.setattr(filesystem, "children", spy_children)
    table = merged_table.MergedTable(
        output, "rows", "id bigint", merged_table.appending
    )
    assert not table.merge(spark.range(1), 7) and table.merge(spark.range(1), 41)
    assert len(listed_names) < 20


def test_lookup_prunes_buckets_by_key(spark, output):
    table = merged_table.MergedTable(
        output, "rows", "id bigint", merged_table.appending, bucket_by="id"
    )
    for load_df in (spark.range(200), spark.range(0), spark.range(5, 200)):
        table.merge(load_df)
    matched_df = table.lookup(spark.range(7, 8))
    assert matched_df.collect() == [(7,), (7,)]
    assert len(matched_df.inputFiles()) * merged_table.BUCKETS == len(
        table.read().inputFiles()
    )


def test_failed_write_never_becomes_current_version(spark, output):
    with pytest.raises(FileNotFoundError):
        output.current("numbers")
    first_version_dir = output.write("numbers", spark.range(3))
    with pytest.raises(InterruptedError), output.new_version(
        "numbers"
    ) as failed_version_dir:
        spark.range(5).write.parquet(f"{failed_version_dir}/half")
        raise InterruptedError
    assert output.current("numbers") == first_version_dir
    assert output.write("numbers", spark.range(1)) == output.current("numbers")


def test_merge_is_idempotent_across_compactions(spark, output, monkeypatch):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(merged_table, "FAN_IN", 3)
    table = merged_table.MergedTable(output, "counts", "id bigint, n bigint", sum_by_id)
    assert table.read().isEmpty()
    stored_row_counts = []
    for load_index in range(13):
        assert table.merge(
            spark.range(1).withColumn("n", F.lit(2**load_index).cast("bigint")),
            f"day.{load_index}",
        )
        assert not table.merge(spark.range(1), f"day.{load_index // 2}")
        assert table.read().collect() == [(0, 2 ** (load_index + 1) - 1)]
        stored_row_counts.append(table.uncombined().count())
    assert stored_row_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    superseded_dirs = merged_table.list_superseded_folders(output, "counts")
    assert [
        version.number
        for version in output.versions("counts")
        if version.path not in superseded_dirs
    ] == [13, 12, 9]
    with pytest.raises(ValueError):
        table.merge(spark.range(1), "../elsewhere")


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_dir(spark)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
