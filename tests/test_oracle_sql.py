"""Each report equals its SQL statement, run by DuckDB over the same tables."""

import pytest

from compare import assert_same, duck_rows, spark_rows
from partnerlake.operators import associates, masked, ownership, profile, quality, reports, snapshots
from partnerlake.plans import folder_runs as fr
from partnerlake.sources import inbox

TABLES = ["archives", "bronze_files", "bronze_lines", "companies", "partners"]

CASES = {
    "gold_company_profile": (fr.gold_company_profile, profile.GOLD_PROFILE_SQL),
    "gold_profile_parameterized": (fr.gold_profile_parameterized, profile.GOLD_PROFILE_PARAMETERIZED_SQL),
    "gold_projection": (fr.gold_projection, profile.GOLD_PROFILE_SQL),
    "target_flag": (fr.target_flag, profile.TARGET_FLAG_SQL),
    "layer_scan": (fr.layer_scan, profile.GOLD_PROFILE_SQL),
    "parquet_glob_scan": (fr.parquet_glob_scan, profile.GOLD_PROFILE_SQL),
    "foreign_indicator": (fr.foreign_indicator, profile.FOREIGN_INDICATOR_SQL),
    "partner_count": (fr.partner_count, profile.PARTNER_COUNT_SQL),
    "any_foreign_partner": (fr.any_foreign_partner, profile.ANY_FOREIGN_PARTNER_SQL),
    "company_left_join": (fr.company_left_join, profile.COMPANY_LEFT_JOIN_SQL),
    "target_companies": (fr.target_companies, profile.TARGET_COMPANIES_SQL),
    "target_partner_list": (fr.target_partner_list, profile.TARGET_PARTNER_LIST_SQL),
    "orphan_partners": (fr.orphan_partners, quality.ORPHAN_PARTNERS_SQL),
    "companies_without_partners": (fr.companies_without_partners, quality.COMPANIES_WITHOUT_PARTNERS_SQL),
    "company_duplicate_ids": (fr.company_duplicate_ids, quality.COMPANY_DUPLICATE_IDS_SQL),
    "partner_duplicate_rows": (fr.partner_duplicate_rows, quality.PARTNER_DUPLICATE_ROWS_SQL),
    "cnpj_validation": (fr.cnpj_validation, quality.CNPJ_VALIDATION_SQL),
    "foreign_code_variants": (fr.foreign_code_variants, quality.FOREIGN_CODE_VARIANTS_SQL),
    "bronze_encoding_check": (fr.bronze_encoding_check, quality.BRONZE_ENCODING_CHECK_SQL),
    "profile_by_size_code": (fr.profile_by_size_code, reports.PROFILE_BY_SIZE_CODE_SQL),
    "profile_by_legal_form": (fr.profile_by_legal_form, reports.PROFILE_BY_LEGAL_FORM_SQL),
    "partner_count_histogram": (fr.partner_count_histogram, reports.PARTNER_COUNT_HISTOGRAM_SQL),
    "top_companies_by_partners": (fr.top_companies_by_partners, reports.TOP_COMPANIES_BY_PARTNERS_SQL),
    "foreign_partner_companies": (fr.foreign_partner_companies, reports.FOREIGN_PARTNER_COMPANIES_SQL),
    "capital_by_size_code": (fr.capital_by_size_code, reports.CAPITAL_BY_SIZE_CODE_SQL),
    "partner_type_mix": (fr.partner_type_mix, reports.PARTNER_TYPE_MIX_SQL),
    "partner_document_companies": (fr.partner_document_companies, reports.PARTNER_DOCUMENT_COMPANIES_SQL),
    "multi_company_partners": (fr.multi_company_partners, reports.MULTI_COMPANY_PARTNERS_SQL),
    "company_owner_edges": (fr.company_owner_edges, ownership.COMPANY_OWNER_EDGES_SQL),
    "partner_associates": (fr.partner_associates, associates.PARTNER_ASSOCIATES_SQL),
    "masked_partner_matches": (fr.masked_partner_matches, masked.MASKED_PARTNER_MATCHES_SQL),
    "snapshot_filter": (fr.snapshot_filter, snapshots.SNAPSHOT_FILTER_SQL),
    "latest_snapshot": (fr.latest_snapshot, snapshots.LATEST_SNAPSHOT_SQL),
    "archive_scan": (fr.archive_scan, inbox.ARCHIVE_SCAN_SQL),
    "archive_category": (fr.archive_category, inbox.ARCHIVE_CATEGORY_SQL),
    "snapshot_name": (fr.snapshot_name, inbox.SNAPSHOT_NAME_SQL),
    "size_code_variants": (fr.size_code_variants, quality.SIZE_CODE_VARIANTS_SQL),
    "rescuable_orphan_ids": (fr.rescuable_orphan_ids, quality.RESCUABLE_ORPHAN_IDS_SQL),
    "partner_name_variants": (fr.partner_name_variants, quality.PARTNER_NAME_VARIANTS_SQL),
    "gold_summary": (fr.gold_summary, profile.GOLD_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables_dir, name):
    fn, sql = CASES[name]
    df = fn(spark, tables_dir)
    assert_same(spark_rows(df), duck_rows(sql, tables_dir, TABLES, df.columns))
