"""Tests for reading and publishing export files. Malformed lines are synthetic."""

import gzip
import json
import logging
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from starmill.errors import MissingInputError, ConfigurationError
from starmill.operators import exports
from starmill.plans.publish import PublishResult, publish_exports
from starmill.queries.exports import TOPIC_SETTING, publish_to_broker
from starmill.session import create_local_df, temporary_settings
from starmill.sources.exports import read_export_lines
from starmill.sources.tables import table_path
from starmill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    open_topic,
    to_producer_records,
)
from tests.samples import (
    HEADER,
    NOON,
    add_parquet_file,
    fields,
    make_line_records,
    create_table_df,
    line,
    write_export,
)


def sent(spark, topic) -> list[dict]:
    return [
        json.loads(row.msg_value)
        for row in topic.read(spark).orderBy("msg_offset").collect()
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, scratch, tmp_path):
    files = {
        "long.tsv": [f"line {i} " + "x" * (i % 50) for i in range(3000)],
        "a b+%.tsv": ["one", "", "three"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        rows = read_export_lines(spark, str(tmp_path), scratch).collect()
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert sorted(
        (row.file_name.rsplit("/", 1)[1], *row[1:3]) for row in rows
    ) == sorted(expected)


def test_line_endings_and_compression(spark, scratch, tmp_path):
    (tmp_path / "export.tsv.gz").write_bytes(gzip.compress(b"a\r\nb\rc\nd"))

    def read_lines(**options):
        lines_df = read_export_lines(spark, str(tmp_path / "*.gz"), scratch, **options)
        return [row.line_text for row in lines_df.orderBy("line_no").collect()]

    assert read_lines() == ["a", "b", "c", "d"]
    assert read_lines(line_end="\n") == ["a\r", "b\rc", "d"]


def test_each_file_is_parsed_with_its_own_header(spark, scratch):
    rows = make_line_records(
        "first",
        " a\tb\tc\r",
        "1\t\t3",
        '"1\t2\t3',
        "\t2\t3",
        "1\t2\t",
        "",
        "a\tb\tc",
        first=5,
    )
    rows += make_line_records("second", "b\ta\tb", "1\t2\t3", "1\t2\t3\t4")
    parsed_df = exports.split_lines(
        create_table_df(spark, "review_lines", rows), scratch
    )
    messages = exports.to_messages(parsed_df).collect()
    assert {
        (row.file_name, row.line_no): json.loads(row.msg_value) for row in messages
    } == {
        ("first", 6): {"a": "1", "b": "", "c": "3"},
        ("first", 7): {"a": '"1', "b": "2", "c": "3"},
        ("first", 11): {"a": "a", "b": "b", "c": "c"},
        ("second", 2): {"a": "2", "b": "3"},
    }
    assert sorted(exports.malformed_lines(parsed_df).collect()) == [
        ("first", 8, 2, 3, "\t2\t3"),
        ("first", 9, 2, 3, "1\t2\t"),
        ("first", 10, 1, 3, ""),
        ("second", 3, 4, 3, "1\t2\t3\t4"),
    ]


def test_publish_sends_or_quarantines_every_data_line(spark, tmp_path, caplog):
    source = tmp_path / "export.tsv"
    body = 'caf\xe9 "\\ \N{GRINNING FACE}'
    source.write_text(
        "\n".join([HEADER, line(review_body=body), "cut\tshort", line(), line()]),
        encoding="utf-8",
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine = str(tmp_path / "quarantine")
    with caplog.at_level(logging.INFO, "starmill"):
        assert publish_exports(spark, str(source), topic, quarantine) == PublishResult(
            4, 3, 1
        )
    assert sent(spark, topic) == [fields(review_body=body), fields(), fields()]
    assert spark.read.parquet(quarantine).select("line_no", "line_text").collect() == [
        (3, "cut\tshort")
    ]
    assert "Skipped 1 lines" in caplog.text and "Sent 3 messages" in caplog.text


def test_republish_assigns_new_partition_offset_pairs(spark, tmp_path):
    source = tmp_path / "export.tsv"
    source.write_text("\n".join([HEADER, line(), line()]))
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        publish_exports(spark, str(source), topic)
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 4
    )


@pytest.mark.parametrize("content", ["", HEADER])
def test_empty_or_header_only_file_sends_no_messages(spark, tmp_path, content):
    (tmp_path / "export.tsv").write_text(content)
    topic = FolderTopic(str(tmp_path / "topic"))
    assert publish_exports(spark, str(tmp_path / "export.tsv"), topic) == PublishResult(
        0, 0, 0
    )
    assert sent(spark, topic) == []


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.tsv"):
        publish_exports(
            spark, str(tmp_path / "absent.tsv"), FolderTopic(str(tmp_path / "topic"))
        )


def test_open_topic_parses_uris():
    assert open_topic("kafka://one:9092,two:9092/reviews") == KafkaTopic(
        "one:9092,two:9092", "reviews"
    )
    assert open_topic("kafka://one:9092/reviews?partitions=12").partitions == 12
    assert open_topic("hdfs://names/topics/reviews") == FolderTopic(
        "hdfs://names/topics/reviews"
    )
    with pytest.raises(ConfigurationError):
        open_topic("kafka://one:9092")


def create_outgoing_messages(spark, count):
    rows = [(f"file {i % 2}", i // 2, b"{}") for i in reversed(range(count))]
    return create_local_df(
        spark, rows, "file_name string, line_no bigint, msg_value binary"
    )


def test_kafka_records_have_no_key_and_one_partition_per_file(spark):
    rows = [(f"file {i % 20}", i, b"{}") for i in range(200)]
    records = to_producer_records(
        create_local_df(
            spark, rows, "file_name string, line_no bigint, msg_value binary"
        ),
        3,
    )
    file_partitions = {
        (bytes(record.headers[0].value), record.partition)
        for record in records.collect()
    }
    assert "key" not in records.columns
    assert len(file_partitions) == 20 and {
        partition for _, partition in file_partitions
    } == {0, 1, 2}


def write_numbered_lines(output_dir, lengths) -> str:
    rows = [
        row
        for length in lengths
        for row in make_line_records(
            f"of {length}", "n", *map(str, range(length)), "cut\tx"
        )
    ]
    return add_parquet_file(output_dir / "lines.parquet", "review_lines", rows[::-1])


def read_numbers_by_partition(spark, topic) -> list[list[int]]:
    partitions = {}
    for row in topic.read(spark).orderBy("msg_offset").collect():
        partitions.setdefault(row.msg_partition, []).append(
            int(json.loads(row.msg_value)["n"])
        )
    return sorted(partitions.values())


def test_multi_chunk_files_are_published_completely_and_in_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), wants_file_order=True)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = publish_exports(
            spark, write_numbered_lines(tmp_path, [3, 60, 130]), topic, stretch_lines=50
        )
    assert result == PublishResult(196, 193, 3)
    assert read_numbers_by_partition(spark, topic) == [
        list(range(length)) for length in (3, 60, 130)
    ]


def test_interrupted_publish_resumes_from_ledger(spark, tmp_path):
    source = write_numbered_lines(tmp_path, [3, 130])
    topic = FolderTopic(str(tmp_path / "topic"), wants_file_order=True)
    paths = {name: str(tmp_path / name) for name in ("quarantine", "ledger")}
    send_fns = iter([topic.send, mock.Mock(side_effect=OSError)])
    failing_topic = mock.Mock(
        wants_file_order=True, send=lambda messages: next(send_fns)(messages)
    )
    with pytest.raises(OSError):
        publish_exports(spark, source, failing_topic, **paths, stretch_lines=50)
    for sent_lines in (130 - 48, 0):
        assert (
            publish_exports(spark, source, topic, **paths, stretch_lines=50).sent_lines
            == sent_lines
        )
    assert read_numbers_by_partition(spark, topic) == [list(range(3)), list(range(130))]
    assert spark.read.parquet(paths["quarantine"]).count() == 2


@pytest.mark.parametrize("cut_lines, reads_only_odd_lines", [(3, True), (4000, False)])
def test_partition_pruning_for_headers_and_quarantine(
    spark, scratch, tmp_path, cut_lines, reads_only_odd_lines
):
    def get_partition_filter_values(df: DataFrame) -> set[str]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        return set(re.findall(r"PartitionFilters: \[[^]]*?kind#\d+ = (\w+)", plan))

    source = write_export(
        tmp_path / "a.tsv",
        HEADER,
        *[line()] * 300,
        *["cut\tshort"] * cut_lines,
        *[line()] * 300,
    )
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_export_lines(spark, source, scratch)
    parsed_df = exports.split_lines(lines_df, scratch)
    observed_df, counts = exports.observe_line_counts(parsed_df)
    assert len(exports.to_messages(observed_df).collect()) == 600
    skipped_df = exports.skipped_lines(parsed_df, counts)
    assert sorted(row.line_no for row in skipped_df.collect()) == list(
        range(302, 302 + cut_lines)
    )
    assert get_partition_filter_values(exports.parse_file_headers(lines_df)) == {
        "header"
    }
    assert (get_partition_filter_values(skipped_df) == {"odd"}) == reads_only_odd_lines


def test_ordered_topic_receives_shuffled_lines_in_file_order(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(
        str(tmp_path / "topic"), wants_file_order=True, compression="gzip"
    )
    result = publish_exports(spark, table_path(awkward_dir, "review_lines"), topic)
    messages_pdf = spark.read.parquet(topic.path).orderBy("msg_offset").toPandas()
    assert len(messages_pdf) == result.sent_lines > 100
    for _, file_messages in messages_pdf.query("line_no >= 0").groupby("file_name"):
        assert (
            file_messages["msg_partition"].nunique() == 1
            and file_messages["line_no"].is_monotonic_increasing
        )
    assert {path.suffixes[-2] for path in (tmp_path / "topic").glob("*.parquet")} == {
        ".gz"
    }


def test_publish_uses_topic_from_session_config(spark, tiny_dir, tmp_path):
    topic_path = str(tmp_path / "topic")
    with temporary_settings(spark, {TOPIC_SETTING: topic_path}):
        result = publish_to_broker(spark, tiny_dir).first()
    assert (result.destination, result.sent_lines) == (
        topic_path,
        FolderTopic(topic_path).read(spark).count(),
    )


def test_kafka_writer_is_configured_for_reliable_delivery(spark):
    messages = create_outgoing_messages(spark, 1)
    with mock.patch.object(type(messages), "write") as mock_write:
        KafkaTopic("one:9092", "reviews").send(messages)
    mock_write.format.assert_called_once_with("kafka")
    assert mock_write.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "reviews",
        "kafka.compression.type": "gzip",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }


def test_kafka_stream_matches_folder_topic_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    mock_spark = mock.Mock()
    mock_options = mock_spark.readStream.format("kafka").options
    mock_options().load.return_value = create_local_df(
        spark, [(None, b"{}", "reviews", 3, 17, NOON)], schema
    )
    topic = KafkaTopic("one:9092", "reviews")

    stream: DataFrame = topic.stream_from(mock_spark, None, "unused")
    assert stream.select("msg_partition", "msg_offset", "msg_value").collect() == [
        (3, 17, b"{}")
    ]
    assert (
        mock_options.call_args.kwargs.items()
        >= {"subscribe": "reviews", "startingOffsets": "latest"}.items()
    )
    topic.stream_from(mock_spark, NOON, "unused")
    assert mock_options.call_args.kwargs["startingTimestamp"] == 1_740_830_400_000
