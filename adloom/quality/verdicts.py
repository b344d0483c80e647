"""Overall pass/fail results for validation jobs."""

import logging

from pyspark.sql import DataFrame

from adloom.runtime import materialize

log = logging.getLogger(__name__)

# Job name -> SQL predicate that matches the failing rows in its report.
FAILURE_CONDITIONS = {
    "verify_warehouse": "NOT passed",
    "check_stored_warehouse": "NOT passed",
    "verify_clean_feeds": "outcome <> 'passed'",
    "row_count_reconciliation": (
        "raw_count <> staging_count + quarantine_count OR fact_count <> staging_count"
        " OR (platform = 'all' AND NOT has_facts)"
    ),
    "constraint_audit": "violations > 0",
    "star_key_audit": "violations > 0",
}


def report_passes(job_name: str, report_df: DataFrame) -> bool:
    """Return whether the job's report has no failing rows. Jobs without a failure condition always pass."""
    return (
        job_name not in FAILURE_CONDITIONS
        or report_df.filter(FAILURE_CONDITIONS[job_name]).isEmpty()
    )


def log_check_result(job_name: str, report_df: DataFrame) -> DataFrame:
    """Materialize the report, log whether it passed and return it unfiltered."""
    report_df = materialize(report_df)
    if report_passes(job_name, report_df):
        log.info("%s passed", job_name)
    else:
        log.warning(
            "%s failed: some rows have %s", job_name, FAILURE_CONDITIONS[job_name]
        )
    return report_df
