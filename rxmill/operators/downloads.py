"""Track completed and pending downloads, record run outcomes and reconcile the download log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.operators import combining, discovery
from rxmill.schemas import FILE_KEY
from rxmill.sources.bulky import bloom_filter_join

STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"
STATUS_SKIPPED = "skipped"
DOWNLOAD_STATUSES = (STATUS_SUCCESS, STATUS_SKIPPED, STATUS_FAILED)

MONTH_KEY = ("site", "year_month")


def download_status(log: DataFrame) -> DataFrame:
    """Count attempts and failures per site and month. A later failure does not undo a success."""
    return log.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("attempts"),
        F.count_if(~_is_success()).alias("failures"),
        F.bool_or(_is_success()).alias("completed"),
        F.min(F.when(_is_success(), F.col("downloaded_at"))).alias("first_success_at"),
        F.max("downloaded_at").alias("last_attempt_at"),
    )


def merge_download_status(parts: DataFrame) -> DataFrame:
    """Merge partial ``download_status`` aggregates computed from separate segments of the log."""
    return parts.groupBy(*MONTH_KEY).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.bool_or("completed").alias("completed"),
        F.min("first_success_at").alias("first_success_at"),
        F.max("last_attempt_at").alias("last_attempt_at"),
    )


def completed_months(log: DataFrame) -> DataFrame:
    """Return the months of each site that were downloaded successfully at least once."""
    return log.filter(_is_success()).select(*MONTH_KEY).distinct()


def with_download_state(
    months: DataFrame, log: DataFrame, files: DataFrame
) -> DataFrame:
    """Add ``attempts``, ``completed``, ``file_present`` and ``is_due`` to the available months.

    A month is due unless it has a successful log entry and its file still exists.
    """
    history = download_status(log).select(*MONTH_KEY, "attempts", "completed")
    existing_files = files.select(*FILE_KEY, F.lit(True).alias("file_present"))
    return (
        months.join(history, [*MONTH_KEY], "left")
        .join(existing_files, [*FILE_KEY], "left")
        .fillna({"attempts": 0, "completed": False, "file_present": False})
        .withColumn("is_due", ~(F.col("completed") & F.col("file_present")))
    )


def pending_downloads(months: DataFrame, log: DataFrame, files: DataFrame) -> DataFrame:
    """Return the available months that a run would download, each with the reason."""
    reason = (
        F.when(F.col("completed"), "file_missing")
        .when(F.col("attempts") == 0, "never_tried")
        .otherwise("only_failed")
    )
    pending = with_download_state(months, log, files).filter("is_due")
    return pending.select(
        *MONTH_KEY, "filename", "file_present", "attempts", reason.alias("reason")
    )


def fetch_due_files(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Return site, filename and content for each due month whose URL responded successfully.

    Response bodies that are not needed are filtered out before any shuffle.
    """
    pending = worklist.filter("is_due").select(*FILE_KEY, "download_url")
    bodies = responses.filter(discovery.is_successful_response()).select(
        F.col("url").alias("download_url"),
        F.coalesce("body", F.lit("")).alias("content"),
    )
    fetched = bloom_filter_join(
        bodies, pending, ["download_url"], "inner", "due-downloads"
    )
    return fetched.select(*FILE_KEY, "content")


def get_download_outcomes(
    worklist: DataFrame, responses: DataFrame, write_results: DataFrame
) -> DataFrame:
    """Determine each worklist month's outcome from its HTTP response and file write result."""
    response_statuses = responses.select(
        F.col("url").alias("download_url"), "http_status", F.lit(True).alias("reached")
    )
    error_message = (
        F.when(F.col("reached").isNull(), "No response")
        .when(F.col("http_status").isNull(), "Timed out")
        .when(
            ~discovery.is_successful_response(),
            F.format_string("HTTP status %d", "http_status"),
        )
        .otherwise(F.col("error"))
    )
    outcome = (
        F.when(~F.col("is_due"), STATUS_SKIPPED)
        .when(error_message.isNull(), STATUS_SUCCESS)
        .otherwise(STATUS_FAILED)
    )
    return (
        worklist.join(response_statuses, "download_url", "left")
        .join(write_results, [*FILE_KEY], "left")
        .select(
            *MONTH_KEY,
            "filename",
            F.col("download_url").alias("source_url"),
            outcome.alias("outcome"),
            F.when(outcome == STATUS_SUCCESS, F.col("size_bytes")).alias(
                "file_size_bytes"
            ),
            F.when(outcome == STATUS_FAILED, error_message).alias("error_message"),
        )
    )


def build_log_entries(run_outcomes: DataFrame) -> DataFrame:
    """Build one log row per download attempt with a UTC timestamp, excluding skipped months."""
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    attempts = run_outcomes.filter(F.col("outcome") != STATUS_SKIPPED)
    return attempts.withColumn("downloaded_at", now).withColumnRenamed(
        "outcome", "status"
    )


def ingest_summary(
    worklist: DataFrame, responses: DataFrame, files: DataFrame
) -> DataFrame:
    """Summarize, per site, the results of processing the worklist and combining the saved files.

    Files are audited in the tasks that read them, so the joins and aggregation shuffle only counts.
    """
    existing_audits = combining.audit_files(files).join(
        worklist.filter(~F.col("is_due")), [*FILE_KEY], "semi"
    )
    all_audits = existing_audits.unionByName(
        combining.audit_files(fetch_due_files(worklist, responses))
    )
    site_records = (
        responses.select("site")
        .unionByName(worklist.select(*MONTH_KEY), allowMissingColumns=True)
        .unionByName(
            all_audits.select("site", "status", "row_count"), allowMissingColumns=True
        )
    )
    found_count = F.count("year_month")
    saved_count = F.count("status")
    read_count = F.count("row_count")
    return site_records.groupBy("site").agg(
        found_count.alias("resources_found"),
        saved_count.alias("saved"),
        (found_count - saved_count).alias("failed"),
        read_count.alias("files_read"),
        (saved_count - read_count).alias("files_failed"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows_combined"),
    )


def reconcile_download_log(log: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the log with the landed files to find missing, truncated and unlogged files."""
    latest_success = F.max(
        F.when(_is_success(), F.struct("downloaded_at", "file_size_bytes"))
    )
    logged = log.groupBy(*FILE_KEY).agg(
        F.bool_or(_is_success()).alias("completed"),
        latest_success["file_size_bytes"].alias("logged_bytes"),
    )
    landed = files.select(
        *FILE_KEY, F.octet_length("content").cast("long").alias("actual_bytes")
    )
    completed = F.col("completed")
    is_missing = F.col("actual_bytes").isNull()
    state = (
        F.when(completed.isNull(), "unlogged")
        .when(completed & is_missing, "missing_file")
        .when(completed & (F.col("logged_bytes") == F.col("actual_bytes")), "verified")
        .when(completed, "size_differs")
        .when(is_missing, "never_landed")
        .otherwise("failed_leftover")
    )
    joined = logged.join(landed, [*FILE_KEY], "full")
    return joined.select(
        *FILE_KEY, "logged_bytes", "actual_bytes", state.alias("state")
    )


def _is_success() -> Column:
    return F.col("status") == STATUS_SUCCESS
