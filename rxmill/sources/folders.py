"""List, read and save the files at ``<folder>/<site>/<filename>`` on the executors.

Spark's built-in file sources skip empty files, and its writers generate their own file names.
"""

import io
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rxmill.schemas import (
    BIGINT,
    FILE_KEY,
    FILE_LISTING_SCHEMA,
    TEXT,
    concat_schemas,
    build_schema,
)
from rxmill.sources import filesystem

RecordBatchIterator = Iterator[pa.RecordBatch]

SAVE_RESULT_SCHEMA = build_schema(
    site=TEXT, filename=TEXT, size_bytes=BIGINT, error=TEXT
)

MAX_BATCH_BYTES = 4 * 1024 * 1024
_SAFE_NAME_PATTERN = re.compile(r"[^./\\\x00][^/\\\x00]*")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, including empty files and excluding hidden ones.

    Files at the top level of the folder get the site ``''``.
    """
    filesystem.require_path(spark, folder, "landing folder")
    root = filesystem.to_uri(spark, folder)
    sites_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_sites, root), "site string"
    )
    repartitioned_df = sites_df.repartition(
        spark.sparkContext.defaultParallelism, "site"
    )
    return repartitioned_df.mapInArrow(partial(_list_files, root), FILE_LISTING_SCHEMA)


def read_pieces(pieces: DataFrame, folder: str, tasks: int) -> DataFrame:
    """Add each file split's ``content``: its prefix plus its lines, or null if not valid UTF-8.

    The task count is explicit because size-based planning would put the small metadata rows in one
    partition. Partitioning is round-robin, since hashing a few splits may leave partitions empty.
    """
    root = filesystem.to_uri(pieces.sparkSession, folder)
    lines_df = pieces.repartition(tasks).mapInArrow(
        partial(_read_splits, root),
        concat_schemas(pieces.schema, build_schema(lines=BinaryType())),
    )
    content = F.concat("prefix", F.try_validate_utf8(F.col("lines").cast(TEXT)))
    return lines_df.select(*pieces.columns, content.alias("content"))


def save_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Lazily save each ``content`` under its site and filename when the result is evaluated.

    Returns one row per file, with its size and the error if the write failed. Each file is written
    to a temporary path and renamed once complete, so tasks can fail or be retried at any point.
    """
    root = filesystem.to_uri(files_df.sparkSession, folder)
    binary_df = files_df.select(*FILE_KEY, F.col("content").cast("binary"))
    return binary_df.mapInArrow(partial(_save_files, root), SAVE_RESULT_SCHEMA)


def _get_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))


def _get_site_dir(base_dir: str, site: str) -> str:
    return f"{base_dir}/{site}" if site else base_dir


def _list_visible_entries(
    arrow_fs: fs.FileSystem, folder: str, file_type: fs.FileType
) -> list[fs.FileInfo]:
    entries = arrow_fs.get_file_info(fs.FileSelector(folder))
    return [
        entry
        for entry in entries
        if entry.type == file_type and entry.base_name[0] != "."
    ]


def _list_sites(root: str, _: RecordBatchIterator) -> RecordBatchIterator:
    arrow_fs, base_dir = _get_filesystem(root)
    sites = [
        entry.base_name
        for entry in _list_visible_entries(arrow_fs, base_dir, fs.FileType.Directory)
    ]
    yield pa.record_batch({"site": ["", *sites]})


def _list_files(root: str, batches: RecordBatchIterator) -> RecordBatchIterator:
    arrow_fs, base_dir = _get_filesystem(root)
    for batch in batches:
        for site in batch["site"].to_pylist():
            entries = _list_visible_entries(
                arrow_fs, _get_site_dir(base_dir, site), fs.FileType.File
            )
            if entries:
                columns = [
                    [site] * len(entries),
                    [entry.base_name for entry in entries],
                    [entry.mtime.replace(tzinfo=None) for entry in entries],
                    [entry.size for entry in entries],
                ]
                yield pa.record_batch(columns, names=FILE_LISTING_SCHEMA.names)


def _read_splits(root: str, batches: RecordBatchIterator) -> RecordBatchIterator:
    arrow_fs, base_dir = _get_filesystem(root)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for num_read, split in enumerate(batch.to_pylist(), start=1):
            path = f"{_get_site_dir(base_dir, split['site'])}/{split['filename']}"
            buffer.append(_read_lines(arrow_fs, path, split["start"], split["stop"]))
            buffered_bytes += len(buffer[-1])
            if buffered_bytes >= MAX_BATCH_BYTES or num_read == len(batch):
                batch_slice = batch.slice(num_read - len(buffer), len(buffer))
                yield batch_slice.append_column("lines", pa.array(buffer, pa.binary()))
                buffer, buffered_bytes = [], 0


def _read_lines(arrow_fs: fs.FileSystem, path: str, start: int, stop: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, stop)``."""
    with io.BufferedReader(arrow_fs.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        lines = stream.read(stop - stream.tell())
        return (
            lines + stream.readline() if lines and not lines.endswith(b"\n") else lines
        )


def _save_files(root: str, batches: RecordBatchIterator) -> RecordBatchIterator:
    arrow_fs, base_dir = _get_filesystem(root)
    for batch in batches:
        files = batch.to_pylist()
        sizes = pa.array([len(file["content"]) for file in files], pa.int64())
        errors = pa.array(
            [_save_file(arrow_fs, base_dir, **file) for file in files], pa.string()
        )
        yield pa.record_batch(
            [batch["site"], batch["filename"], sizes, errors], SAVE_RESULT_SCHEMA.names
        )


def _save_file(
    arrow_fs: fs.FileSystem, base_dir: str, site: str, filename: str, content: bytes
) -> str | None:
    """Save a file, returning any error message so that one failure does not abort the others."""
    if not (
        _SAFE_NAME_PATTERN.fullmatch(site) and _SAFE_NAME_PATTERN.fullmatch(filename)
    ):
        return f"Not a usable file name: {site}/{filename}"
    temp_path = f"{base_dir}/{site}/.{uuid.uuid4().hex}.part"
    try:
        arrow_fs.create_dir(f"{base_dir}/{site}")
        with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        arrow_fs.move(temp_path, f"{base_dir}/{site}/{filename}")
    except OSError as error:
        return f"Could not save the file: {error}"
    return None
