"""Jobs and reports run over a folder of stored registry tables.

The folder holds one Parquet table per name (`<tables_dir>/<name>.parquet`):
`archives` (an inbox listing with inline content under `/landing/inbox/`),
`bronze_files` and `bronze_lines` (snapshots already in Bronze), and the typed
`companies` and `partners`. Each function takes (spark, tables_dir) and returns
a DataFrame; jobs that write layers do so in a fresh workspace under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlake.functions.flags import FOREIGN_CODE
from partnerlake.operators import associates, diff, masked, ownership, profile, quality, reports, snapshots
from partnerlake.plans.bronze import bronze_job as land_archives
from partnerlake.plans.bronze import bronze_land_lines
from partnerlake.plans.gold import gold_as_of as gold_as_of_view
from partnerlake.plans.gold import GOLD_LAYER, gold_job
from partnerlake.plans.guarded import guarded_refresh as run_guarded_refresh
from partnerlake.plans.history import profile_history as history_of
from partnerlake.plans.refresh import Workspace
from partnerlake.plans.refresh import full_refresh as run_full_refresh
from partnerlake.plans.repaired import repaired_gold_profile as run_repaired_gold_profile
from partnerlake.plans.silver import (
    BronzeView,
    ReadOptions,
    bronze_view,
    parse_listed,
    silver_companies as run_silver_companies,
    silver_companies_from_list as run_silver_companies_from_list,
    silver_partners as run_silver_partners,
    silver_partners_from_list as run_silver_partners_from_list,
)
from partnerlake.schemas import COMPANY_FIELDS
from partnerlake.session import new_workspace
from partnerlake.sources import delimited
from partnerlake.sources.archives import describe_archives
from partnerlake.sources.inbox import archive_category as category_of
from partnerlake.sources.inbox import archive_scan as scan_inbox
from partnerlake.sources.inbox import archive_snapshot_names, with_routing
from partnerlake.sources.tables import layer_scan as scan_layer
from partnerlake.sources.tables import parquet_glob_scan as glob_scan

# Folder of the inbox inside a stored archive listing.
INBOX_DIR = "/landing/inbox"
# Point in time of the Gold rebuild in gold_as_of.
GOLD_AS_OF = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
# Parameters of the parameterised Gold profile.
PARAM_FOREIGN_CODE, PARAM_SIZE_CODE, PARAM_THRESHOLD = "37", "05", 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored registry table by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _companies(spark, d):
    return table(spark, d, "companies")


def _partners(spark, d):
    return table(spark, d, "partners")


def _stored_bronze(spark: SparkSession, d: str) -> BronzeView:
    return bronze_view(spark, None, table(spark, d, "bronze_files"), table(spark, d, "bronze_lines"))


# --- typed-table reports -------------------------------------------------------


def gold_company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the stored typed tables; replaces the Gold layer and publishes gold_empresas."""
    ws = Workspace.under(new_workspace(spark, "gold"))
    return gold_job(spark, _companies(spark, tables_dir), _partners(spark, tables_dir), ws.gold, ws.serving)


def gold_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold profile as a plain transform, nothing written."""
    return profile.gold_profile(_partners(spark, tables_dir), _companies(spark, tables_dir))


def target_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner aggregate joined to size codes, with the target flag."""
    return profile.target_flag_rows(_partners(spark, tables_dir), _companies(spark, tables_dir))


def layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold layer read back by path after the Gold job wrote it."""
    ws = Workspace.under(new_workspace(spark, "layer-scan"))
    gold_job(spark, _companies(spark, tables_dir), _partners(spark, tables_dir), ws.gold, ws.serving)
    return scan_layer(spark, f"{ws.gold}/{GOLD_LAYER}")


def parquet_glob_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every `*.parquet` file of the Gold layer folder, read directly."""
    ws = Workspace.under(new_workspace(spark, "glob-scan"))
    gold_job(spark, _companies(spark, tables_dir), _partners(spark, tables_dir), ws.gold, ws.serving)
    return glob_scan(spark, f"{ws.gold}/{GOLD_LAYER}")


def repaired_gold_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over repaired copies of the typed tables, written beside a quarantine of rows without a usable id."""
    companies, partners = table(spark, tables_dir, "companies"), table(spark, tables_dir, "partners")
    return run_repaired_gold_profile(spark, companies, partners, f"{new_workspace(spark, 'repaired')}/repaired")


def gold_profile_parameterized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold profile with foreign code `37`, target size code `05` and threshold 2."""
    return profile.gold_profile(
        _partners(spark, tables_dir), _companies(spark, tables_dir), PARAM_FOREIGN_CODE, PARAM_SIZE_CODE, PARAM_THRESHOLD
    )


def foreign_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner row with is_foreign (role code exactly `foreign`)."""
    return profile.flag_foreign_rows(_partners(spark, tables_dir), FOREIGN_CODE)


def partner_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows per company id, NULL id one group."""
    return profile.partner_count(_partners(spark, tables_dir))


def any_foreign_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each partner company id has an exact-`foreign` partner row."""
    return profile.any_foreign_partner(_partners(spark, tables_dir))


def company_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner aggregate per id joined to every company row with that id."""
    return profile.company_left_join(_partners(spark, tables_dir), _companies(spark, tables_dir))


def target_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids with a Gold row flagged as target."""
    gold = profile.gold_profile(_partners(spark, tables_dir), _companies(spark, tables_dir))
    return profile.target_companies(gold)


def target_partner_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All partner rows of target ids."""
    partners = _partners(spark, tables_dir)
    targets = profile.target_companies(profile.gold_profile(partners, _companies(spark, tables_dir)))
    return profile.target_partner_list(partners, targets)


def orphan_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner groups whose id matches no company row."""
    return quality.orphan_partners(_partners(spark, tables_dir), _companies(spark, tables_dir))


def companies_without_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company ids no partner row names."""
    return quality.companies_without_partners(_companies(spark, tables_dir), _partners(spark, tables_dir))


def company_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company ids held by two or more rows."""
    return quality.company_duplicate_ids(_companies(spark, tables_dir))


def partner_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows occurring more than once."""
    return quality.partner_duplicate_rows(_partners(spark, tables_dir))


def cnpj_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids in either table that fail the 14-digit check-digit rule."""
    return quality.cnpj_validation(_companies(spark, tables_dir), _partners(spark, tables_dir))


def foreign_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role codes that equal `foreign` only after stripping and case folding."""
    return quality.foreign_code_variants(_partners(spark, tables_dir))


def profile_by_size_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company, partner, foreign and target counts per size code."""
    return reports.profile_by_size_code(_companies(spark, tables_dir), _partners(spark, tables_dir))


def profile_by_legal_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company rows, mean partner rows and foreign share per legal-form code."""
    return reports.profile_by_legal_form(_companies(spark, tables_dir), _partners(spark, tables_dir))


def partner_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids per partner-row count."""
    return reports.partner_count_histogram(_partners(spark, tables_dir))


def top_companies_by_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 ids with most partner rows."""
    return reports.top_companies_by_partners(_partners(spark, tables_dir))


def foreign_partner_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company rows with exact-`foreign` partners, and how many."""
    return reports.foreign_partner_companies(_companies(spark, tables_dir), _partners(spark, tables_dir))


def capital_by_size_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital totals and means per size code."""
    return reports.capital_by_size_code(_companies(spark, tables_dir))


def partner_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows per id split by partner type."""
    return reports.partner_type_mix(_partners(spark, tables_dir))


def partner_document_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct company ids and rows per unmasked partner document."""
    return reports.partner_document_companies(_partners(spark, tables_dir))


def multi_company_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 documents present in most companies."""
    return reports.multi_company_partners(_partners(spark, tables_dir))


def approx_distinct_documents_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct partner documents per size code."""
    return reports.approx_distinct_documents_by_size(_companies(spark, tables_dir), _partners(spark, tables_dir))


def partner_count_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of partner rows per id."""
    return reports.partner_count_percentiles(_partners(spark, tables_dir))


def company_owner_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner-to-owned links through company-type partners."""
    return ownership.company_owner_edges(_companies(spark, tables_dir), _partners(spark, tables_dir))


def beneficial_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persons behind each company id, direct or through a chain of owning companies."""
    return ownership.beneficial_owners(table(spark, tables_dir, "companies"), table(spark, tables_dir, "partners"))


def ownership_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every direct or indirect owner of each id, with the least chain length."""
    edges = ownership.company_owner_edges(_companies(spark, tables_dir), _partners(spark, tables_dir))
    return ownership.ownership_ancestors(edges)


def indirect_foreign_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest company with a foreign partner behind each company id."""
    return ownership.indirect_foreign_partners(_companies(spark, tables_dir), _partners(spark, tables_dir))


def masked_partner_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full documents recovered for partners listed with a masked one."""
    return masked.masked_partner_matches(_partners(spark, tables_dir))


def partner_associates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of persons who are partners together in two or more companies."""
    return associates.partner_associates(_companies(spark, tables_dir), _partners(spark, tables_dir))


def company_groups_by_shared_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of ids sharing an unmasked partner document."""
    return ownership.company_groups_by_shared_partner(_partners(spark, tables_dir))


# --- Bronze snapshots ----------------------------------------------------------


def snapshot_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate Bronze snapshot files and their category."""
    files = table(spark, tables_dir, "bronze_files")
    return snapshots.snapshot_filter(files).select("file_id", "category", "name", "modified_at")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot per category that Silver parses."""
    return snapshots.latest_snapshot(table(spark, tables_dir, "bronze_files")).select(
        "category", "file_id", "name", "modified_at"
    )


def snapshot_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate numbered from latest to oldest per category."""
    return snapshots.snapshot_ranking(table(spark, tables_dir, "bronze_files"))


def bronze_encoding_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, invalid UTF-8 lines and blank lines per Bronze file."""
    return quality.bronze_encoding_check(table(spark, tables_dir, "bronze_files"), table(spark, tables_dir, "bronze_lines"))


def _candidates(spark: SparkSession, tables_dir: str, category: str) -> DataFrame:
    files = snapshots.snapshot_filter(table(spark, tables_dir, "bronze_files"))
    return files.filter(F.col("category") == category).select("file_id")


def company_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed company rows of every candidate company snapshot."""
    lines = table(spark, tables_dir, "bronze_lines")
    return delimited.company_csv_scan(lines, _candidates(spark, tables_dir, "empresas"))


def company_csv_scan_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed company rows with every byte read as ISO-8859-1."""
    lines = table(spark, tables_dir, "bronze_lines")
    return delimited.company_csv_scan(lines, _candidates(spark, tables_dir, "empresas"), charset="ISO-8859-1")


def partner_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed partner rows of every candidate partner snapshot."""
    lines = table(spark, tables_dir, "bronze_lines")
    return delimited.partner_csv_scan(lines, _candidates(spark, tables_dir, "socio"))


def partner_csv_scan_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner snapshots parsed with every byte read as ISO-8859-1."""
    lines = table(spark, tables_dir, "bronze_lines")
    return delimited.partner_csv_scan(lines, _candidates(spark, tables_dir, "socio"), charset="ISO-8859-1")


def guarded_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and Gold from the last plausible snapshots, published; the verdict on every candidate."""
    ws = Workspace.under(new_workspace(spark, "guarded"))
    return run_guarded_refresh(spark, _stored_bronze(spark, tables_dir), ws)


def _quarantine(spark: SparkSession, tables_dir: str, category: str, label: str) -> DataFrame:
    lines = table(spark, tables_dir, "bronze_lines")
    ids = _candidates(spark, tables_dir, category)
    fn = delimited.company_line_quarantine if category == "empresas" else delimited.partner_line_quarantine
    out = f"{new_workspace(spark, label)}/quarantine"
    fn(lines, ids).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def company_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined company lines, written to their own table and read back."""
    return _quarantine(spark, tables_dir, "empresas", "company-quarantine")


def partner_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined partner lines, written to their own table and read back."""
    return _quarantine(spark, tables_dir, "socio", "partner-quarantine")


def silver_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest company snapshot parsed, written and published as `empresa`."""
    ws = Workspace.under(new_workspace(spark, "silver-companies"))
    return run_silver_companies(spark, _stored_bronze(spark, tables_dir), ws.silver, ws.serving)


def silver_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest partner snapshot parsed, written and published as `socio`."""
    ws = Workspace.under(new_workspace(spark, "silver-partners"))
    return run_silver_partners(spark, _stored_bronze(spark, tables_dir), ws.silver, ws.serving)


def silver_companies_from_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver companies from every candidate company snapshot (the list is derived from the listing)."""
    view = _stored_bronze(spark, tables_dir)
    ws = Workspace.under(new_workspace(spark, "silver-list"))
    return run_silver_companies_from_list(spark, view, _candidates(spark, tables_dir, "empresas"), ws.silver)


def silver_partners_from_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver partners from every candidate partner snapshot, published as `socio`."""
    view = _stored_bronze(spark, tables_dir)
    ws = Workspace.under(new_workspace(spark, "silver-list"))
    return run_silver_partners_from_list(spark, view, _candidates(spark, tables_dir, "socio"), ws.silver, ws.serving)


def silver_with_read_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver companies of every candidate, each file in its own charset, capital exact to the cent."""
    view = _stored_bronze(spark, tables_dir)
    ws = Workspace.under(new_workspace(spark, "silver-options"))
    exact = tuple((n, T.DecimalType(18, 2) if n == "capital_social" else t) for n, t in COMPANY_FIELDS)
    options = ReadOptions(charset=delimited.file_charsets(view.lines), company_fields=exact)
    ids = _candidates(spark, tables_dir, "empresas")
    return run_silver_companies_from_list(spark, view, ids, ws.silver, options=options)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each company's Gold state held, over all deliveries."""
    return history_of(_stored_bronze(spark, tables_dir))


def gold_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold from the snapshots that were latest on 2024-09-01 UTC."""
    return gold_as_of_view(_stored_bronze(spark, tables_dir), F.lit(GOLD_AS_OF).cast("timestamp"))


def snapshot_diff_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added, removed or changed between the two latest company snapshots."""
    view = _stored_bronze(spark, tables_dir)
    new_id = snapshots.pick_snapshot_ids(view.files, "empresas")
    rest = view.files.filter(~F.col("file_id").isin(new_id))
    old_id = snapshots.pick_snapshot_ids(rest, "empresas")
    old = delimited.company_csv_scan(view.lines_for(old_id), old_id, keep_meta=False)
    new = delimited.company_csv_scan(view.lines_for(new_id), new_id, keep_meta=False)
    return diff.snapshot_diff_companies(old, new)


# --- inbox and landing ---------------------------------------------------------


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "archives")


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox archives the landing job considers."""
    return scan_inbox(_archives(spark, tables_dir), INBOX_DIR).select("path", "name", "length", "modification_time")


def archive_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each matching archive."""
    scanned = scan_inbox(_archives(spark, tables_dir), INBOX_DIR)
    return scanned.select("path", category_of(F.col("path")).alias("category"))


def snapshot_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze name of each matching archive, its modification time as the clock."""
    return archive_snapshot_names(scan_inbox(_archives(spark, tables_dir), INBOX_DIR))


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-folder member and its size per readable archive."""
    routed = with_routing(scan_inbox(_archives(spark, tables_dir), INBOX_DIR))
    return describe_archives(routed).filter(F.col("status") != "failed").select("path", "member", "member_bytes")


def bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landing run over the stored inbox into a fresh Bronze store."""
    bronze = f"{new_workspace(spark, 'bronze')}/bronze"
    report = land_archives(spark, _archives(spark, tables_dir), INBOX_DIR, bronze)
    return report.select("path", "category", "member", "status", "line_count")


def bronze_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landed per archive member, with positions."""
    bronze = f"{new_workspace(spark, 'bronze')}/bronze"
    report = land_archives(spark, _archives(spark, tables_dir), INBOX_DIR, bronze)
    return bronze_land_lines(spark, bronze, report)


def ingest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives a landing run could not read; the others land in the same run."""
    bronze = f"{new_workspace(spark, 'bronze')}/bronze"
    report = land_archives(spark, _archives(spark, tables_dir), INBOX_DIR, bronze)
    return report.filter(F.col("status") == "failed").select("path", "category", "error")


def ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives a second landing run over the unchanged inbox attempts again."""
    bronze = f"{new_workspace(spark, 'bronze')}/bronze"
    archives = _archives(spark, tables_dir)
    land_archives(spark, archives, INBOX_DIR, bronze)
    second = land_archives(spark, archives, INBOX_DIR, bronze)
    return second.select("path")


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the stored inbox on top of the stored Bronze, then Silver and Gold, published."""
    ws = Workspace.under(new_workspace(spark, "refresh"))
    return run_full_refresh(
        spark,
        _archives(spark, tables_dir),
        INBOX_DIR,
        ws,
        table(spark, tables_dir, "bronze_files"),
        table(spark, tables_dir, "bronze_lines"),
    )


def parse_listed_companies(spark: SparkSession, tables_dir: str, file_ids: list[int]) -> DataFrame:
    """Typed rows of listed company snapshots of the stored Bronze."""
    return parse_listed(_stored_bronze(spark, tables_dir), "empresas", file_ids)


# --- further data-quality reports -------------------------------------------------


def size_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size codes that become valid only when trimmed and zero-padded."""
    return quality.size_code_variants(_companies(spark, tables_dir))


def rescuable_orphan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan partner ids that match companies once reduced to 14 digits."""
    return quality.rescuable_orphan_ids(_partners(spark, tables_dir), _companies(spark, tables_dir))


def partner_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmasked documents written with more than one partner name."""
    return quality.partner_name_variants(_partners(spark, tables_dir))


def gold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the Gold profile for watching refreshes."""
    return profile.gold_summary(_partners(spark, tables_dir), _companies(spark, tables_dir))


def _latest_and_previous(view: BronzeView, category: str) -> tuple[int, int]:
    new_id = snapshots.pick_snapshot_ids(view.files, category)[0]
    rest = view.files.filter(F.col("file_id") != new_id)
    older = snapshots.latest_snapshot(rest).filter(F.col("category") == category).select("file_id").collect()
    return new_id, (older[0]["file_id"] if older else new_id)


def gold_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose Gold rows differ between the previous and the latest snapshots.

    Old Gold is built from the snapshot before the latest of each category (the
    latest itself when a category has only one), new Gold from the latest ones.
    """
    view = _stored_bronze(spark, tables_dir)
    c_new, c_old = _latest_and_previous(view, "empresas")
    p_new, p_old = _latest_and_previous(view, "socio")

    def gold_of(c_id: int, p_id: int) -> DataFrame:
        companies = delimited.company_csv_scan(view.lines_for([c_id]), [c_id], keep_meta=False)
        partners = delimited.partner_csv_scan(view.lines_for([p_id]), [p_id], keep_meta=False)
        return profile.gold_profile(partners, companies)

    return diff.gold_change_log(gold_of(c_old, p_old), gold_of(c_new, p_new))
