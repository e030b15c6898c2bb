"""Tests for validating many small export files. All are synthetic and some deliberately malformed."""

from __future__ import annotations

from mazorca.sources.landing import EXPORT_LAYOUT
from mazorca.sources.semicolon_files import Layout, SemicolonFiles

HEADER = "a;b;c;d;e\r\n"
PLAIN = "1;2;;4,5;n/d\r\n"


def write_files(folder, contents):
    for i, content in enumerate(contents):
        (folder / f"{i:03}.csv").write_bytes(content.encode())
    return [str(folder)]


def verdicts(spark, paths, layout):
    verdicts_df = SemicolonFiles(spark, paths, layout).verdicts.orderBy("file_id")
    return verdicts_df.select("status", "n_records").collect()


def test_small_files_are_compacted_and_read_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    paths = write_files(tmp_path, [HEADER + PLAIN * 3] * 400)
    records = SemicolonFiles(session, paths, EXPORT_LAYOUT).records()
    assert records.count() == 1200
    assert len(records.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert (
        "hashpartitioning"
        not in records._jdf.queryExecution().executedPlan().toString()
    )


def test_detects_malformed_rows_among_valid_records(spark, tmp_path):
    cases = {
        PLAIN * 3: ("ok", 2),
        "\r\n\n" + PLAIN * 2 + "\r\n" + PLAIN * 2 + "1;2;3;4;5": ("ok", 4),
        HEADER + PLAIN + '1;2;3;4;"5\r\n' + PLAIN * 2 + '"\r\n' + PLAIN: ("ok", 3),
        HEADER + PLAIN + "1;2;3;4;5;\r\n" + PLAIN: ("wide_row", None),
        HEADER + PLAIN + f"{2**63};2;3;4;5\r\n" + PLAIN: ("bad_id", None),
        "a;b\r\n" + PLAIN * 2: ("bad_header", None),
    }
    assert verdicts(spark, write_files(tmp_path, cases), EXPORT_LAYOUT) == list(
        cases.values()
    )


def test_flags_otherwise_valid_record_wider_than_header(spark, tmp_path):
    cases = {
        "a;b\n1;Mayo;2030\n": ("wide_row", None),
        "a;b;c\n1;Mayo;2030\n2;Mayo\n": ("ok", 2),
    }
    layout = Layout(("id_periodo", "mes", "anio"), at_least=2)
    assert verdicts(spark, write_files(tmp_path, cases), layout) == list(cases.values())
