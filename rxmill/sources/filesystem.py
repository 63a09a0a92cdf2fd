"""File operations through the Hadoop FileSystem API, supporting any path Spark can write to."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a directory with more than marker and temp files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return fs.exists(hadoop_path)
    return len(fs.listStatus(hadoop_path, _build_glob_filter(spark, "[!_.]*"))) > 0


def is_incomplete_write(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a Spark output directory without a ``_SUCCESS`` marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path) or exists(spark, f"{path}/_SUCCESS"):
        return False
    return (
        len(
            fs.listStatus(hadoop_path, _build_glob_filter(spark, "{part-*,_temporary}"))
        )
        > 0
    )


def has_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing, or a directory containing only Spark output files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return not fs.exists(hadoop_path)
    output_filter = _build_glob_filter(spark, "{part-*,_*,.*.crc}")
    return len(fs.listStatus(hadoop_path, output_filter)) == len(
        fs.listStatus(hadoop_path)
    )


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if the path is missing; ``what`` describes it in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark resolves it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partitions, or ``[]`` if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    prefix = f"{column}="
    statuses = fs.listStatus(hadoop_path, _build_glob_filter(spark, f"{prefix}*"))
    return [status.getPath().getName().removeprefix(prefix) for status in statuses]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. The destination must not already exist."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not rename {path} to {new_path}")


def _build_glob_filter(spark: SparkSession, pattern: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
