"""Data quality checks and load diagnostics for landed pages and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ludomart.entities import GAMES, LOOKUPS
from ludomart.ingest import audits
from ludomart.ingest.loader import (
    DEFAULT_PAGE_CAP,
    ALL_ENTITIES_LOAD,
    validate_fetches,
    stage_records,
)
from ludomart.plans.ingestion import FIRST_RELEASE_DAY, LAST_RELEASE_DAY
from ludomart.plans.places import open_catalog
from ludomart.sources.inputs import Inputs
from ludomart.warehouse import bridges, expectations, history, staging, star


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected fields that are missing from every record of a fetch."""
    return audits.missing_fields(Inputs(spark, data_dir).all_pages())


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the landed game records that would fail the typed load."""
    return audits.find_type_violations(Inputs(spark, data_dir).game_pages(), GAMES)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate IDs that would fail a fetch's upsert."""
    return audits.find_key_violations(Inputs(spark, data_dir).all_pages())


def fetch_audit(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_PAGE_CAP
) -> DataFrame:
    """Report where and why each game fetch stopped, and how many listed records it missed."""
    return audits.audit_fetches(Inputs(spark, data_dir).game_pages(), max_pages)


def fetch_verdicts(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_PAGE_CAP
) -> DataFrame:
    """Dry-run all five entity loads and report whether each fetch would load, with any failure reason."""
    load_config = ALL_ENTITIES_LOAD.capped_at(max_pages)
    staged = stage_records(Inputs(spark, data_dir).all_pages(), load_config)
    return validate_fetches(staged, load_config).select(
        "entity", "fetch_id", "fetched_at", "failure", "records_loaded"
    )


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each entity's records, and when each was seen."""
    return audits.profile_schema_drift(Inputs(spark, data_dir).all_pages())


def release_day_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_RELEASE_DAY,
    last_day: date = LAST_RELEASE_DAY,
) -> DataFrame:
    """Find release date ranges that were never fetched successfully, for backfill planning."""
    return audits.release_day_gaps(
        Inputs(spark, data_dir).game_pages(), first_day, last_day
    )


def unlisted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored games that the API no longer lists, which upserts would never delete."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unlisted_games(inputs.games(), inputs.game_pages())


def game_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored games that fail each expectation, such as an in-range rating or valid JSON."""
    return expectations.check_expectations(Inputs(spark, data_dir).games())


def rows_missed_by_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new or changed games that an incremental staging run would skip."""
    inputs = Inputs(spark, data_dir)
    return staging.find_rows_missed_by_staging(inputs.games(), inputs.game_changes())


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that the bridge tables drop as orphans or double-count within a game."""
    return bridges.check_link_integrity(open_catalog(spark, data_dir, *LOOKUPS))


def lookup_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check catalog completeness by reconciling each lookup entry's reported and loaded game counts."""
    return bridges.reconcile_lookup_counts(open_catalog(spark, data_dir, *LOOKUPS))


def report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's rows in the wide report, to size the report and find games with high join fan-out."""
    return star.compute_report_fanout(open_catalog(spark, data_dir, *LOOKUPS))


def column_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per day which columns the change feed modifies and how often it sets them to null."""
    inputs = Inputs(spark, data_dir)
    return history.summarize_column_changes(inputs.games(), inputs.game_changes())
