"""Read source files by path. A path may be a file, a directory or a glob pattern.

The Spark driver tracks every file in a scan, so long path lists are read in batches. Each file is
opened once and its bytes are staged for downstream steps. A file listing is joined to the staged
data to supply the file order and the zero-byte files, which Spark scans skip.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
)

from mazorca.filesystem import FileSystem, list_input_files, load_paths
from mazorca.operators.columns import create_literal_table
from mazorca.scratch import stage_parts
from mazorca.session import tune_session
from mazorca.sources.decoding import LATIN_1

# Maximum number of paths per lookup or scan.
BATCH_PATHS = 16_384

# Spark assumes an open cost of 4 MB per file, so each task would get only a few small files.
SMALL_FILE_BYTES = 128 * 1024
_SMALL_FILES_PER_TASK = 1024

# Up to this many paths are resolved individually, which avoids listing directory contents.
_FEW_PATHS_THRESHOLD = 32

_FILE_SYSTEM_PREFIX = re.compile(r"(?:[\w+.-]+:(?://[^/]*)?/|/)?")
_WILDCARD = re.compile(r"[\\*?\[\]{}]")

# File extensions that Spark's text reader decompresses.
_COMPRESSED_SUFFIX = (
    r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)\z"
)

_LINES, _WHOLE_FILES = "lines", "whole files"
_LISTING_SCHEMA = "file_id bigint, file_path string, file_name string"

# Source file metadata that every scan returns alongside ``value``.
_FILE_METADATA_COLUMNS = {
    "file_path string": "_metadata.file_path",
    "split_start bigint": "_metadata.file_block_start",
    "received_at timestamp_ntz": "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
    "edition bigint": "xxhash64(_metadata.file_modification_time, _metadata.file_size)",
}


@dataclass(frozen=True)
class FileScan:
    """Scanned ``rows`` and their file ``listing`` (``file_id``, ``file_path``, ``file_name``).

    Ids are assigned in input path order, then by file path. A file that is matched twice gets two
    ids, but its rows appear only once.
    """

    rows: DataFrame
    listing: DataFrame


def require_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise ``FileNotFoundError`` for the first path with no matches."""
    for batch in _batch_paths(paths).values():
        _resolve_paths(spark, batch)


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> FileScan:
    """Scan files of any size into lines, with a sequential ``row_id`` within each split."""
    return _scan(spark, paths, _LINES)


def scan_whole_files(spark: SparkSession, paths: Sequence[str]) -> FileScan:
    """Scan each non-empty file into one row. Spark limits whole-file reads to 2 GB per file."""
    return _scan(spark, paths, _WHOLE_FILES)


def read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the file listing with ``file_bytes`` and ``received_at`` (the modification time).

    Empty files are included, with a null ``received_at``.
    """
    scan = scan_whole_files(spark, paths)
    non_empty = scan.rows.join(scan.listing, "file_path").withColumnRenamed(
        "value", "file_bytes"
    )
    empty = scan.listing.join(scan.rows, "file_path", "left_anti")
    return non_empty.unionByName(
        empty.withColumn("file_bytes", lit(b"")), allowMissingColumns=True
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per line, with the listing columns, ``line_no`` and raw ``line_bytes``.

    Files of any size are read in splits. A line's number is its position in its split plus the
    line count of the file's preceding splits, which avoids sorting the lines.
    """
    scan = scan_lines(spark, paths)
    split_key = ["file_path", "split_start"]
    lines = scan.rows
    splits = lines.groupBy(*split_key).agg(
        F.expr("count(*) n_lines"), F.expr("min(row_id) first_id")
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.select(
        *split_key, (running_total - F.expr("n_lines + first_id - 1")).alias("shift")
    )
    joined = lines.join(offsets.join(scan.listing, "file_path"), split_key)
    numbered = joined.withColumn("line_no", F.expr("row_id + shift")).drop(
        "row_id", "shift"
    )
    return numbered.withColumnRenamed("value", "line_bytes")


def strip_carriage_return(line_col: str) -> Column:
    """Strip the trailing CR left by a CRLF line ending from a binary column."""
    return _strip_trailing_byte(line_col, "0D")


def literal_path(file_path: str) -> str:
    """Convert a file URI to a glob-escaped path that matches only that file."""
    return _WILDCARD.sub(r"\\\g<0>", unquote(file_path))


def _batch_paths(paths: Sequence[str]) -> dict[int, Sequence[str]]:
    return {i: paths[i : i + BATCH_PATHS] for i in range(0, len(paths), BATCH_PATHS)}


def _resolve_paths(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Resolve each path to files and directories; raise ``FileNotFoundError`` if none match."""
    get_fs = cache(lambda prefix: FileSystem(spark, prefix or "."))
    literal_paths_by_prefix, roots = defaultdict(list), {}
    for path in paths:
        if not _WILDCARD.search(path):
            literal_paths_by_prefix[_FILE_SYSTEM_PREFIX.match(path)[0]].append(path)
    for prefix, fs_paths in literal_paths_by_prefix.items():
        if len(fs_paths) > _FEW_PATHS_THRESHOLD and get_fs(prefix).all_listable(
            fs_paths
        ):
            base = get_fs(prefix).qualified(prefix or ".")
            roots |= {
                p: [posixpath.normpath(f"{base}/{p.removeprefix(prefix)}")]
                for p in fs_paths
            }
    for path in paths:
        if path not in roots:
            roots[path] = get_fs(_FILE_SYSTEM_PREFIX.match(path)[0]).matching(path)
        if not roots[path]:
            raise FileNotFoundError(f"source file is missing: {path}")
    return [roots[path] for path in paths]


def _scan(spark: SparkSession, paths: Sequence[str], unit: str) -> FileScan:
    read, extra_columns = (
        (_read_line_chunks, ["row_id bigint"])
        if unit == _LINES
        else (_read_contents, [])
    )
    schema = ", ".join(["value binary", *_FILE_METADATA_COLUMNS, *extra_columns])
    if not paths:
        return FileScan(
            create_literal_table(spark, [], schema),
            create_literal_table(spark, [], _LISTING_SCHEMA),
        )
    tune_session(spark)
    batches = _batch_paths(paths)
    files_by_batch = {}
    owners = {}

    def read_batch(offset: int) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        roots = _resolve_paths(spark, batches[offset])
        batch_df = load_paths(spark, reader, batches[offset])
        files_by_batch[offset] = _sort_by_path_order(
            list_input_files(batch_df), batches[offset], roots
        )
        # Deduplicate files across batches: the first batch to claim a file reads it.
        claimed = {
            file
            for file in files_by_batch[offset]
            if owners.setdefault(file, offset) == offset
        }
        if not claimed:
            return create_literal_table(spark, [], schema)
        if len(claimed) < len(files_by_batch[offset]):
            batch_df = load_paths(spark, reader, sorted(map(literal_path, claimed)))
        parallelism = spark.sparkContext.defaultParallelism
        return read(batch_df, max(parallelism, len(claimed) // _SMALL_FILES_PER_TASK))

    staged = stage_parts(
        spark, [partial(read_batch, offset) for offset in batches], schema
    )
    listing = _build_listing(
        spark, [file for offset in batches for file in files_by_batch[offset]]
    )
    return FileScan(_explode_lines(staged) if unit == _LINES else staged, listing)


def _build_listing(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    def build_batch(offset: int, batch: Sequence[str]) -> DataFrame:
        rows = (
            (n, uri, unquote(uri.rpartition("/")[2]))
            for n, uri in enumerate(batch, offset + 1)
        )
        return create_literal_table(spark, rows, _LISTING_SCHEMA)

    builders = [partial(build_batch, *batch) for batch in _batch_paths(files).items()]
    return (
        builders[0]()
        if len(builders) == 1
        else stage_parts(spark, builders, _LISTING_SCHEMA)
    )


def _read_contents(files: DataFrame, tasks: int) -> DataFrame:
    small_files = _with_file_metadata(
        files.filter(_is_small_file()), "content"
    ).coalesce(tasks)
    return small_files.union(
        _with_file_metadata(files.filter(~_is_small_file()), "content")
    )


def _read_line_chunks(files: DataFrame, tasks: int) -> DataFrame:
    """Read chunks of consecutive LF-separated lines, each with the ``row_id`` of its first line.

    The text reader takes far longer to open a small file than to read it, so each small,
    uncompressed file is read as one chunk. Its BOM and trailing LF are stripped to match that
    reader.
    """
    is_single_chunk = _is_small_file() & ~col("_metadata.file_name").rlike(
        _COMPRESSED_SUFFIX
    )
    without_bom = "substr(content, if(substr(content, 1, 3) = X'EFBBBF', 4, 1))"
    chunks = (
        _with_file_metadata(
            files.filter(is_single_chunk).filter("content != X'EFBBBF'"), without_bom
        )
        .withColumns(
            {"value": _strip_trailing_byte("value", "0A"), "row_id": F.expr("0L")}
        )
        .coalesce(tasks)
    )
    if (
        remaining := files.filter(~is_single_chunk)
        .select("_metadata.file_path")
        .coalesce(tasks)
        .collect()
    ):
        spark = files.sparkSession
        paths = [literal_path(file) for (file,) in remaining]
        lines = load_paths(
            spark, spark.read.format("text").option("lineSep", "\n"), paths
        )
        numbered = _with_file_metadata(lines, "value").select(
            "*", monotonically_increasing_id()
        )
        return chunks.union(numbered)
    return chunks


def _explode_lines(chunks: DataFrame) -> DataFrame:
    # Splitting would replace invalid UTF-8 sequences, whereas Latin-1 preserves every byte.
    text = f"if(is_utf8, string(value), decode(value, '{LATIN_1}'))"
    return (
        chunks.withColumn("is_utf8", F.expr("is_valid_utf8(string(value))"))
        .select("*", posexplode(split(F.expr(text), "\n")))
        .withColumn(
            "line", F.expr(f"if(is_utf8, binary(col), encode(col, '{LATIN_1}'))")
        )
        .withColumns(
            {"value": strip_carriage_return("line"), "row_id": F.expr("row_id + pos")}
        )
        .select(*chunks.columns)
    )


def _is_small_file() -> Column:
    return col("_metadata.file_size") <= SMALL_FILE_BYTES


def _with_file_metadata(df: DataFrame, content: str) -> DataFrame:
    metadata = (
        f"{expr} AS {column.split()[0]}"
        for column, expr in _FILE_METADATA_COLUMNS.items()
    )
    return df.selectExpr(f"binary({content}) AS value", *metadata)


def _strip_trailing_byte(name: str, hex_byte: str) -> Column:
    stripped = f"substr({name}, 1, length({name}) - 1)"
    return F.expr(f"if(endswith({name}, X'{hex_byte}'), {stripped}, {name})")


def _sort_by_path_order(
    files: list[str], paths: Sequence[str], roots: list[list[str]]
) -> list[str]:
    files_by_root = defaultdict(list)
    # For URIs without a host, scan rows use file:/a while the input file list uses file:///a.
    for file in (uri.replace(":///", ":/") for uri in files):
        for root in accumulate(_split_path(unquote(file)), "{}/{}".format):
            files_by_root[root].append(file)
    ordered = []
    for path, matches in zip(paths, roots, strict=True):
        found = sorted(
            file
            for root in matches
            for file in files_by_root["/".join(_split_path(root))]
        )
        if not found:
            raise FileNotFoundError(
                f"source file is missing: {path} has none that is not hidden"
            )
        ordered += found
    return ordered


def _split_path(path: str) -> list[str]:
    return [segment for segment in path.split("/") if segment]
