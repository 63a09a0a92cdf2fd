"""The landing zone: raw files exactly as they were received, and the download log."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxmill.schemas import FILE_KEY, FILE_SUFFIX, TIMESTAMP_NTZ, LANDED_FILES_SCHEMA
from rxmill.sources import filesystem, folders, pieces
from rxmill.sources.bulky import bloom_filter_join
from rxmill.sources.scratch import materialize
from rxmill.sources.tables import ANY_FILE_AGE, ParquetTable, get_table

# Parsing text takes many times its size in memory, so each task reads many small splits.
PIECE_BYTES = 4 * 1024 * 1024
TASK_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class LandingZone:
    """A directory containing the raw files under ``raw`` and the download log.

    Historical files need not be extracted into it: ``archive`` holds them as rows of site, filename
    and content. A file saved later under the same name takes precedence over the archived one.
    """

    spark: SparkSession
    folder: str
    archive: DataFrame | None = None

    @property
    def raw_folder(self) -> str:
        """The directory where raw files are saved."""
        return f"{self.folder}/raw"

    @property
    def log(self) -> ParquetTable:
        """The append-only download log."""
        return get_table(self.spark, self.folder, "download_log")

    def names(self) -> DataFrame:
        """Return the site and filename of every saved or archived file."""
        archived_df = self._archived().select(*FILE_KEY)
        if not filesystem.exists(self.spark, self.raw_folder):
            return archived_df
        saved_df = folders.list_files(self.spark, self.raw_folder).select(*FILE_KEY)
        return archived_df.union(saved_df).distinct()

    def read(self, requested_df: DataFrame) -> DataFrame:
        """Read the files with the requested sites and filenames; no other file is opened.

        Archived files that were not requested are filtered out before any shuffle.
        """
        join_keys = [*FILE_KEY]
        requested_df = requested_df.select(join_keys)
        if not filesystem.exists(self.spark, self.raw_folder):
            return bloom_filter_join(
                self._archived(), requested_df, join_keys, "semi", "wanted-files"
            )
        listing_df = folders.list_files(self.spark, self.raw_folder).join(
            requested_df, join_keys, "semi"
        )
        snapshot = _Snapshot.of(_filter_csv_files(listing_df))
        missing_df = requested_df.join(snapshot.listing, join_keys, "anti")
        archived_df = bloom_filter_join(
            self._archived(), missing_df, join_keys, "semi", "wanted-files"
        )
        unsplit_df = archived_df.withColumn("continues", F.lit(False))
        return unsplit_df.union(
            snapshot.read(self.raw_folder, PIECE_BYTES).select(unsplit_df.columns)
        )

    def _archived(self) -> DataFrame:
        archive_df = self.archive
        if archive_df is None:
            archive_df = self.spark.createDataFrame([], LANDED_FILES_SCHEMA).limit(0)
        return archive_df.select(*FILE_KEY, "content")


def read_landing_dir(
    spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read the CSV files currently in a landing directory; content is null if not valid UTF-8.

    A file larger than ``piece_bytes`` is split into several rows, each starting with the header.
    ``continues`` is true for every split except the first.
    """
    return read_listed_files(folders.list_files(spark, folder), folder, piece_bytes)


def read_listed_files(
    listing_df: DataFrame, folder: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Like ``read_landing_dir``, but read only the listed files."""
    return _Snapshot.of(_filter_csv_files(listing_df)).read(folder, piece_bytes)


def read_csv_splits(listing_df: DataFrame, folder: str) -> DataFrame:
    """Like ``read_listed_files``, but treat every file as CSV regardless of its extension."""
    return _Snapshot.of(listing_df).read(folder, PIECE_BYTES)


def stream_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one row per new, non-empty file in a landing directory or its site subdirectories."""
    filesystem.require_path(spark, folder, "landing folder")
    files_df = spark.readStream.load(
        folder,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length long, content binary",
        maxFileAge=ANY_FILE_AGE,
        recursiveFileLookup=True,
    )
    return to_file_listing(files_df, folder)


def to_file_listing(binary_files_df: DataFrame, folder: str) -> DataFrame:
    """List the binary files in site subdirectories, plus top-level files under site ``''``."""
    root = filesystem.qualify_path(binary_files_df.sparkSession, folder).rstrip("/")
    path_segments = F.split("path", "/")
    depth = F.size(path_segments) - len(root.split("/"))
    return binary_files_df.filter(depth <= 2).select(
        F.when(depth == 2, F.element_at(path_segments, -2)).otherwise("").alias("site"),
        F.element_at(path_segments, -1).alias("filename"),
        F.col("modificationTime").cast(TIMESTAMP_NTZ).alias("landed_at"),
        F.col("length").alias("size_bytes"),
    )


def _filter_csv_files(listing_df: DataFrame) -> DataFrame:
    return listing_df.filter(F.col("filename").endswith(FILE_SUFFIX))


@dataclass(frozen=True)
class _Snapshot:
    """A materialized listing of CSV files, so that every later pass sees the same files."""

    listing: DataFrame
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, listing_df: DataFrame) -> "_Snapshot":
        size_metrics = Observation()
        observed_df = listing_df.observe(
            size_metrics,
            F.sum("size_bytes").alias("total"),
            F.max("size_bytes").alias("largest"),
        )
        materialized_df = materialize(observed_df, "listing")
        return cls(
            materialized_df,
            size_metrics.get["total"] or 0,
            size_metrics.get["largest"] or 0,
        )

    def read(self, folder: str, piece_bytes: int) -> DataFrame:
        parallelism = self.listing.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, self.total_bytes // TASK_BYTES)
        read_splits = partial(folders.read_pieces, folder=folder, tasks=num_tasks)
        is_large = F.col("size_bytes") > piece_bytes
        splits_df = pieces.to_whole_file_splits(self.listing.filter(~is_large))
        if self.largest_bytes > piece_bytes:
            splits_df = splits_df.union(
                pieces.cut(self.listing.filter(is_large), read_splits, piece_bytes)
            )
        is_continuation = (F.col("start") > 0).alias("continues")
        return read_splits(splits_df).select(
            *self.listing.columns, "content", is_continuation
        )
