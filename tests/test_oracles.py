"""Each job against a DuckDB statement of the same result, on the smoke tables and the odd tables."""

import pytest

from reckon.jobs import contacts, documents, lines, locations, plan, profiles, staff
from tests.oracle import assert_same_rows

CASES = [
    (locations.count_check, locations.COUNT_CHECK_SQL),
    (locations.records_only_in_target, locations.RECORDS_ONLY_IN_TARGET_SQL),
    (locations.data_compare, locations.DATA_COMPARE_SQL),
    (locations.null_value_check, locations.NULL_VALUE_CHECK_SQL),
    (locations.null_value_check_exact, locations.NULL_VALUE_CHECK_EXACT_SQL),
    (locations.column_compare, locations.COLUMN_COMPARE_SQL),
    (locations.compare_tolerance, locations.COMPARE_TOLERANCE_SQL),
    (locations.key_count_reconcile, locations.KEY_COUNT_RECONCILE_SQL),
    (locations.rows_except_all, locations.ROWS_EXCEPT_ALL_SQL),
    (locations.lookup_by_key, locations.LOOKUP_BY_KEY_SQL),
    (locations.null_like_rows, locations.NULL_LIKE_ROWS_SQL),
    (locations.segment_count_reconcile, locations.SEGMENT_COUNT_RECONCILE_SQL),
    (locations.transform_sql, locations.TRANSFORM_SQL_SQL),
    (locations.scan_parquet, locations.SCAN_PARQUET_SQL),
    (contacts.contact_source_transform, contacts.CONTACT_SOURCE_TRANSFORM_SQL),
    (contacts.duplicate_check, contacts.DUPLICATE_CHECK_SQL),
    (contacts.uniqueness_check, contacts.UNIQUENESS_CHECK_SQL),
    (contacts.records_only_in_source, contacts.RECORDS_ONLY_IN_SOURCE_SQL),
    (contacts.null_safe_key_reconcile, contacts.NULL_SAFE_KEY_RECONCILE_SQL),
    (contacts.duplicate_keys, contacts.DUPLICATE_KEYS_SQL),
    (contacts.duplicate_values, contacts.DUPLICATE_VALUES_SQL),
    (contacts.compare_substring, contacts.COMPARE_SUBSTRING_SQL),
    (contacts.row_diff, contacts.ROW_DIFF_SQL),
    (contacts.cell_diff, contacts.CELL_DIFF_SQL),
    (contacts.cell_diff_summary, contacts.CELL_DIFF_SUMMARY_SQL),
    (contacts.mismatch_cause_summary, contacts.MISMATCH_CAUSE_SUMMARY_SQL),
    (staff.cell_diff_trimmed, staff.CELL_DIFF_TRIMMED_SQL),
    (locations.evidence_sample, locations.EVIDENCE_SAMPLE_SQL),
    (plan.plan_lint, plan.PLAN_LINT_SQL),
    (locations.column_match_summary, locations.COLUMN_MATCH_SUMMARY_SQL),
    (locations.column_match_check, locations.COLUMN_MATCH_CHECK_SQL),
    (locations.distribution_gap, locations.DISTRIBUTION_GAP_SQL),
    (locations.summary_key_difference, locations.SUMMARY_KEY_DIFFERENCE_SQL),
    (locations.mismatch_drilldown, locations.MISMATCH_DRILLDOWN_SQL),
    (locations.location_reconcile, locations.LOCATION_RECONCILE_SQL),
    (contacts.contact_reconcile, contacts.CONTACT_RECONCILE_SQL),
    (staff.staff_reconcile, staff.STAFF_RECONCILE_SQL),
    (lines.composite_duplicate_check, lines.COMPOSITE_DUPLICATE_CHECK_SQL),
    (staff.trim_columns, staff.TRIM_COLUMNS_SQL),
    (staff.project_rename, staff.PROJECT_RENAME_SQL),
    (documents.flatten_struct, documents.FLATTEN_STRUCT_SQL),
    (documents.flatten_array, documents.FLATTEN_ARRAY_SQL),
    (documents.flatten_nested, documents.FLATTEN_NESTED_SQL),
    (documents.null_check_typed, documents.NULL_CHECK_TYPED_SQL),
    (contacts.quarantine_target_rows, contacts.QUARANTINE_TARGET_ROWS_SQL),
    (locations.repair_target, locations.REPAIR_TARGET_SQL),
    (staff.rekeyed_records, staff.REKEYED_RECORDS_SQL),
    (documents.nested_reference_check, documents.NESTED_REFERENCE_CHECK_SQL),
    (profiles.key_integrity_report, profiles.KEY_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_smoke_tables(spark, smoke_dir, job, sql):
    assert_same_rows(job(spark, smoke_dir), sql, smoke_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
