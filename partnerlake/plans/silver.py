"""Silver: the latest snapshot of a category parsed into a typed, published table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.operators.snapshots import check_candidate_frame, check_candidate_ids, pick_snapshot_ids, snapshot_filter
from partnerlake.plans.bronze import BronzeStore, landed_files, landed_lines, read_ledger
from partnerlake.sources.delimited import company_csv_scan, partner_csv_scan
from partnerlake.sources.loose import loose_snapshot_files, loose_snapshot_lines, numbered_lines
from partnerlake.sources.tables import DEFAULT_FORMAT, layer_overwrite, layer_scan, publish_table
from partnerlake.functions.text import UTF8
from partnerlake.schemas import COMPANY_FIELDS, PARTNER_FIELDS

# Layer folder and serving table name of each Silver table.
COMPANY_LAYER, COMPANY_SERVING = "empresa", "empresa"
PARTNER_LAYER, PARTNER_SERVING = "socio", "socio"


@dataclass(frozen=True)
class ReadOptions:
    """How snapshots are read: their charset, or each file's own, and the columns' types."""

    charset: str | DataFrame = UTF8  # a name, or (file_id, charset)
    company_fields: tuple = COMPANY_FIELDS
    partner_fields: tuple = PARTNER_FIELDS

    def scan(self, category: str, lines: DataFrame, file_ids, keep_meta: bool) -> DataFrame:
        """Typed rows of snapshots of a category."""
        if category == "empresas":
            return company_csv_scan(lines, file_ids, self.charset, keep_meta, self.company_fields)
        return partner_csv_scan(lines, file_ids, self.charset, keep_meta, self.partner_fields)


AS_DELIVERED = ReadOptions()


@dataclass(frozen=True)
class BronzeView:
    """Snapshot files and their lines, from stored listings and/or a landing store."""

    files: DataFrame  # file_id, name, modified_at, length, source_path
    lines: DataFrame  # file_id, line_no, line
    base_lines: DataFrame | None = None
    store: BronzeStore | None = None
    loose_folder: str | None = None

    def lines_for(self, file_ids: Sequence[int]) -> DataFrame:
        """Lines of the listed snapshots only: a pushed-down id filter on stored lines,
        a direct read of the listed partitions of the landing store, or of the
        listed files of a loose folder."""
        ids = [int(i) for i in file_ids]
        if self.loose_folder is not None:
            rows = self.files.filter(F.col("file_id").isin(ids)).select("source_path").collect()
            if not rows:
                return self.lines.limit(0)
            return numbered_lines(self.base_spark, [r["source_path"] for r in rows])
        parts = []
        if self.base_lines is not None:
            parts.append(self.base_lines.filter(F.col("file_id").isin(ids)))
        if self.store is not None:
            parts.append(landed_lines(self.base_spark, self.store, ids))
        if not parts:
            return self.lines.filter(F.col("file_id").isin(ids))
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out

    @property
    def base_spark(self) -> SparkSession:
        return self.files.sparkSession


def bronze_view(
    spark: SparkSession,
    bronze_dir: str | None = None,
    base_files: DataFrame | None = None,
    base_lines: DataFrame | None = None,
) -> BronzeView:
    """Bronze as Silver sees it: earlier stored snapshots plus those landed in bronze_dir."""
    files, lines = [], []
    base = None
    if base_files is not None and base_lines is not None:
        files.append(
            base_files.select("file_id", "name", "modified_at", "length", F.lit(None).cast("string").alias("source_path"))
        )
        base = base_lines.select("file_id", "line_no", "line")
        lines.append(base)
    store = None
    if bronze_dir is not None:
        store = BronzeStore(bronze_dir)
        files.append(landed_files(read_ledger(spark, store)))
        lines.append(landed_lines(spark, store))
    if not files:
        raise ValueError("no Bronze source given")
    f, line_df = files[0], lines[0]
    for extra_f, extra_l in zip(files[1:], lines[1:]):
        f, line_df = f.unionByName(extra_f), line_df.unionByName(extra_l)
    return BronzeView(f, line_df, base, store)


def loose_bronze_view(spark: SparkSession, folder: str, subfolders: bool = False) -> BronzeView:
    """Bronze kept as a folder of loose snapshot files, one per snapshot; subfolders may keep files of one name apart."""
    files = loose_snapshot_files(spark, folder, subfolders)
    return BronzeView(files, loose_snapshot_lines(spark, folder, subfolders), loose_folder=folder)


def parse_latest(
    view: BronzeView,
    category: str,
    as_of: Column | None = None,
    options: ReadOptions = AS_DELIVERED,
    file_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Typed rows of the latest snapshot of a category (or of file_ids when given);
    raises if there is none."""
    ids = list(file_ids) if file_ids is not None else pick_snapshot_ids(view.files, category, as_of)
    return options.scan(category, view.lines_for(ids), ids, keep_meta=False)


def parse_listed(
    view: BronzeView, category: str, file_ids: Sequence[int] | DataFrame, options: ReadOptions = AS_DELIVERED
) -> DataFrame:
    """Typed rows (with file_id, line_no) of an explicit list of snapshots of a category.

    file_ids is a literal list, or a DataFrame with a file_id column when the
    list is long; either way every id must be a candidate of the category.
    """
    if isinstance(file_ids, DataFrame):
        ids_df = check_candidate_frame(view.files, category, file_ids)
        return options.scan(category, view.lines, ids_df, keep_meta=True)
    ids = check_candidate_ids(view.files, category, file_ids)
    return options.scan(category, view.lines_for(ids), ids, keep_meta=True)


def write_and_publish(
    spark: SparkSession, df: DataFrame, layer_path: str, table: str, serving_path: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Replace a layer with df, publish its copy under a SQL name; returns the layer as read back."""
    layer_overwrite(df, layer_path, fmt)
    publish_table(spark, layer_path, table, serving_path, fmt)
    return layer_scan(spark, layer_path, fmt)


def silver_companies(
    spark: SparkSession,
    view: BronzeView,
    silver_dir: str,
    serving_dir: str,
    fmt: str = DEFAULT_FORMAT,
    file_id: int | None = None,
    options: ReadOptions = AS_DELIVERED,
) -> DataFrame:
    """Parse the latest company snapshot (or file_id), replace Silver companies, publish `empresa`."""
    df = parse_latest(view, "empresas", options=options, file_ids=None if file_id is None else [file_id])
    return write_and_publish(spark, df, f"{silver_dir}/{COMPANY_LAYER}", COMPANY_SERVING, f"{serving_dir}/{COMPANY_SERVING}", fmt)


def silver_partners(
    spark: SparkSession,
    view: BronzeView,
    silver_dir: str,
    serving_dir: str,
    fmt: str = DEFAULT_FORMAT,
    file_id: int | None = None,
    options: ReadOptions = AS_DELIVERED,
) -> DataFrame:
    """Parse the latest partner snapshot (or file_id), replace Silver partners, publish `socio`."""
    df = parse_latest(view, "socio", options=options, file_ids=None if file_id is None else [file_id])
    return write_and_publish(spark, df, f"{silver_dir}/{PARTNER_LAYER}", PARTNER_SERVING, f"{serving_dir}/{PARTNER_SERVING}", fmt)


def silver_companies_from_list(
    spark: SparkSession,
    view: BronzeView,
    file_ids: Sequence[int] | DataFrame,
    silver_dir: str,
    fmt: str = DEFAULT_FORMAT,
    options: ReadOptions = AS_DELIVERED,
) -> DataFrame:
    """Silver companies as the union of listed snapshots, each with its own header dropped."""
    df = parse_listed(view, "empresas", file_ids, options)
    path = f"{silver_dir}/{COMPANY_LAYER}"
    layer_overwrite(df, path, fmt)
    return layer_scan(spark, path, fmt)


def silver_partners_from_list(
    spark: SparkSession,
    view: BronzeView,
    file_ids: Sequence[int] | DataFrame,
    silver_dir: str,
    serving_dir: str,
    fmt: str = DEFAULT_FORMAT,
    options: ReadOptions = AS_DELIVERED,
) -> DataFrame:
    """Silver partners as the union of listed snapshots, for split deliveries; published as `socio`."""
    df = parse_listed(view, "socio", file_ids, options)
    return write_and_publish(spark, df, f"{silver_dir}/{PARTNER_LAYER}", PARTNER_SERVING, f"{serving_dir}/{PARTNER_SERVING}", fmt)


def silver_companies_from_loose_files(
    spark: SparkSession,
    view: BronzeView,
    silver_dir: str,
    serving_dir: str,
    every: bool = False,
    fmt: str = DEFAULT_FORMAT,
    options: ReadOptions = AS_DELIVERED,
) -> DataFrame:
    """Silver companies from a folder of loose files, each row with its file's name; published as `empresa`.

    Reads the latest company snapshot, or every one. Raises if there is none.
    """
    chosen = snapshot_filter(view.files).filter(F.col("category") == "empresas")
    if every:
        if chosen.isEmpty():
            raise FileNotFoundError("no candidate 'empresas' snapshot in Bronze")
        rows = options.scan("empresas", view.lines, chosen, keep_meta=True)
    else:
        ids = pick_snapshot_ids(view.files, "empresas")
        rows = options.scan("empresas", view.lines_for(ids), ids, keep_meta=True)
    named = rows.join(chosen.select("file_id", "name"), "file_id").drop("file_id", "line_no")
    named = named.select("name", *[c for c in named.columns if c != "name"])
    return write_and_publish(spark, named, f"{silver_dir}/{COMPANY_LAYER}", COMPANY_SERVING, f"{serving_dir}/{COMPANY_SERVING}", fmt)
