"""Every job with a SQL statement of its result must match DuckDB on the same tables."""

import pytest

from helpers import ODD, SF_SMALL, duck, spark_rows, sql_rows
from recordflow.plans import archives, daily, enrich, logfiles, users, visits

CASES = {
    "enrich_action_logs": (enrich.enrich_action_logs, enrich.ENRICHED_RECORDS_SQL),
    "enrich_from_mixed_input": (enrich.enrich_from_mixed_input, enrich.ENRICHED_RECORDS_SQL),
    "incremental_enrich_since": (enrich.incremental_enrich_since, enrich.ENRICHED_SINCE_CUTOFF_SQL),
    "malformed_line_quarantine": (enrich.malformed_line_quarantine, enrich.REJECTED_LINES_SQL),
    "quarantine_summary_by_file": (enrich.quarantine_summary_by_file, enrich.REJECTED_PER_FILE_SQL),
    "tagged_mixed_scan": (enrich.tagged_mixed_scan, enrich.TAGGED_LINES_SQL),
    "visits_by_province": (visits.visits_by_province, visits.VISITS_BY_PROVINCE_SQL),
    "visits_sorted_single_file": (visits.visits_sorted_single_file, visits.VISITS_NUMBERED_BY_PROVINCE_SQL),
    "visits_by_province_and_action": (visits.visits_by_province_and_action, visits.VISITS_BY_PROVINCE_AND_ACTION_SQL),
    "visits_by_gender_code": (visits.visits_by_gender_code, visits.VISITS_BY_GENDER_CODE_SQL),
    "hourly_visits_by_province": (visits.hourly_visits_by_province, visits.HOURLY_VISITS_BY_PROVINCE_SQL),
    "distinct_visitors_by_province": (visits.distinct_visitors_by_province, visits.DISTINCT_VISITORS_BY_PROVINCE_SQL),
    "actions_by_type": (users.actions_by_type, users.ACTIONS_BY_TYPE_SQL),
    "users_without_profile": (users.users_without_profile, users.USERS_WITHOUT_PROFILE_SQL),
    "profiles_without_actions": (users.profiles_without_actions, users.PROFILES_WITHOUT_ACTIONS_SQL),
    "users_with_several_profiles": (users.users_with_several_profiles, users.USERS_WITH_SEVERAL_PROFILES_SQL),
    "join_fanout_by_user": (users.join_fanout_by_user, users.JOIN_FANOUT_BY_USER_SQL),
    "top_users_by_actions": (users.top_users_by_actions, users.TOP_USERS_BY_ACTIONS_SQL),
    "addresses_per_user": (users.addresses_per_user, users.ADDRESSES_PER_USER_SQL),
    "users_per_address": (users.users_per_address, users.USERS_PER_ADDRESS_SQL),
    "gender_value_audit": (users.gender_value_audit, users.GENDER_VALUE_AUDIT_SQL),
    "user_activity_summary": (users.user_activity_summary, users.USER_ACTIVITY_SUMMARY_SQL),
    "daily_active_users": (users.daily_active_users, users.DAILY_ACTIVE_USERS_SQL),
    "profile_snapshot_upsert": (users.profile_snapshot_upsert, users.LATEST_PROFILE_PER_USER_SQL),
    "daily_province_report_refresh": (daily.daily_province_report_refresh, daily.REFRESHED_DAYS_SQL),
    "user_retention_by_first_day": (users.user_retention_by_first_day, users.USER_RETENTION_SQL),
    "late_file_report": (logfiles.late_file_report, logfiles.LATE_FILES_SQL),
    "log_file_inventory": (logfiles.log_file_inventory, logfiles.LOG_FILE_INVENTORY_SQL),
    "compact_small_files": (archives.compact_small_files, archives.LISTED_FILE_MANIFEST_SQL),
    "archive_round_trip_check": (archives.archive_round_trip_check, archives.ROUND_TRIP_SQL),
    "recompact_archives": (archives.recompact_archives, archives.STORED_RECORD_MANIFEST_SQL),
    "compact_by_directory": (archives.compact_by_directory, archives.FILES_BY_DIRECTORY_SQL),
    "archive_manifest_check": (archives.archive_manifest_check, archives.MANIFEST_DIFFERENCES_SQL),
    "listing_audit": (archives.listing_audit, archives.LISTING_AUDIT_SQL),
    "duplicate_content_groups": (archives.duplicate_content_groups, archives.DUPLICATE_CONTENT_SQL),
    "already_archived_files": (archives.already_archived_files, archives.ALREADY_ARCHIVED_SQL),
    "latest_packed_version": (archives.latest_packed_version, archives.LATEST_PACKED_VERSION_SQL),
}


@pytest.mark.parametrize("data_dir", [SF_SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, data_dir):
    job, sql = CASES[name]
    got = spark_rows(job(spark, data_dir))
    want = sql_rows(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want
