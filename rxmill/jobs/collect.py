"""Collect job: download missing monthly files into the landing zone."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rxmill.operators import discovery, downloads
from rxmill.operators.downloads import STATUS_FAILED, DOWNLOAD_STATUSES
from rxmill.sources.folders import save_files
from rxmill.sources.landing import LandingZone
from rxmill.sources.scratch import materialize

log = logging.getLogger(__name__)


def collect(
    responses: DataFrame, zone: LandingZone, start_month: str = discovery.FIRST_MONTH
) -> DataFrame:
    """Download pending files, log each attempt and return the outcome of every published month.

    Files are saved before they are logged. If a run fails in between, the next run saves them
    again, so the log never records a success for a file that was not written.
    """
    zone.log.create()
    download_urls = discovery.resolve_download_urls(responses, start_month)
    with_state = downloads.with_download_state(
        download_urls, zone.log.read(), zone.names()
    )
    worklist = materialize(with_state, "download-worklist")

    save_results = save_files(
        downloads.fetch_due_files(worklist, responses), zone.raw_folder
    )
    observation = Observation()
    count_aggs = (
        F.count_if(F.col("outcome") == status).alias(status)
        for status in DOWNLOAD_STATUSES
    )
    observed_df = downloads.get_download_outcomes(
        worklist, responses, save_results
    ).observe(observation, *count_aggs)
    outcomes = materialize(observed_df, "download-outcomes")

    zone.log.append(downloads.build_log_entries(outcomes))
    log.info("Collected into %s: %s", zone.folder, observation.get)
    return outcomes


def get_collected_files(zone: LandingZone, outcomes: DataFrame) -> DataFrame:
    """Read a run's collected files, excluding duplicates, stale files and delisted months."""
    return zone.read(outcomes.filter(F.col("outcome") != STATUS_FAILED))
