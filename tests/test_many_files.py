"""Test reading many small synthetic files."""

from __future__ import annotations

import gzip
import os
from unittest.mock import patch

import pytest

from mazorca.sources import files
from tests.comparison import collect_sorted_rows


@pytest.fixture
def paths(tmp_path):
    file_paths = [tmp_path / f"año {n * 7 % 600}%.csv" for n in range(600)]
    for n, path in enumerate(file_paths):
        path.write_bytes(b"%d" % n if n else b"")
    return [str(path) for path in file_paths]


def test_jvm_call_count_does_not_scale_with_path_count(spark, paths):
    def count_jvm_calls(input_paths):
        client = spark.sparkContext._gateway._gateway_client
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            files.require_paths(spark, input_paths)
            assert files.read_whole_files(spark, input_paths).count() == len(
                input_paths
            )
        # Exclude Py4J memory commands (prefix "m"), which depend on when Python's GC runs.
        return sum(not call.args[0].startswith("m") for call in send_spy.call_args_list)

    baseline_calls = count_jvm_calls(paths[:50])
    assert count_jvm_calls(paths) < baseline_calls + 100


def test_batching_preserves_order_and_duplicate_paths(spark, paths, monkeypatch):
    monkeypatch.setattr(files, "BATCH_PATHS", 40)
    indices = [*range(120), *range(40), 120, 5, 120]
    formatters = [str, os.path.relpath, "file://{}".format, str, str]
    input_paths = [
        formatters[position // 40](paths[n]) for position, n in enumerate(indices)
    ]
    assert collect_sorted_rows(
        files.read_whole_files(spark, input_paths).select("file_id", "file_bytes")
    ) == [
        (file_id, b"%d" % n if n else b"") for file_id, n in enumerate(indices, start=1)
    ]


@pytest.mark.parametrize("read", [files.require_paths, files.read_whole_files])
def test_missing_file_among_many_is_reported(spark, paths, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read(spark, [*paths[:40], str(tmp_path / "absent.csv"), *paths[40:]])


def test_whole_file_and_split_reads_return_same_lines(spark, tmp_path, monkeypatch):
    # Deliberate edge cases: byte order marks, invalid UTF-8 and mixed line endings.
    bom = b"\xef\xbb\xbf"
    contents = [
        b"",
        bom,
        bom + b"\n",
        bom * 2 + b"a",
        b"\n\n",
        b"a\r",
        b"\xf1\r\r\n\xc3\n\0",
    ]
    for n, content in enumerate(contents):
        (tmp_path / f"{n}.txt").write_bytes(content)
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"a\r\nb\r\n"))

    def read_lines():
        numbered = files.read_numbered_lines(spark, [str(tmp_path)])
        return collect_sorted_rows(numbered.select("file_id", "line_no", "line_bytes"))

    whole_file_lines = read_lines()
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", 0)
    assert whole_file_lines == read_lines()
    assert whole_file_lines[-2:] == [(8, 1, b"a"), (8, 2, b"b")]
