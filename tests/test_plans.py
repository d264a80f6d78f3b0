"""Physical plans: pruning, pushdown, no Python stage in Gold, aggregation before the join."""

from partnerlake.operators.profile import gold_profile
from partnerlake.plans import folder_runs as fr
from partnerlake.plans.silver import bronze_view, parse_latest
from partnerlake.sources.delimited import company_line_quarantine


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_two_columns_and_stays_in_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.01"
    gold = gold_profile(fr.table(spark, d, "partners"), fr.table(spark, d, "companies"))
    gold.collect()
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cnpj:string,codigo_qualificacao_socio:string>" in plan
    assert "ReadSchema: struct<cnpj:string,cod_porte:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    opt = gold._jdf.queryExecution().optimizedPlan().toString()
    # the aggregate sits below the join
    assert opt.index("Join ") < opt.index("Aggregate")


def test_latest_snapshot_scan_is_pruned(spark, data_root):
    d = f"{data_root}/sf0.01"
    view = bronze_view(spark, None, fr.table(spark, d, "bronze_files"), fr.table(spark, d, "bronze_lines"))
    plan = _plan(parse_latest(view, "socio"))
    assert "EqualTo(file_id," in plan and "PushedFilters" in plan


def test_reports_prune_columns(spark, data_root):
    d = f"{data_root}/sf0.01"
    plan = _plan(fr.partner_type_mix(spark, d))
    assert "ReadSchema: struct<cnpj:string,tipo_socio:int>" in plan


def test_csv_scans_read_the_lines_twice(spark, data_root):
    d = f"{data_root}/sf0.01"
    # the quarantine query reads back what it has written, so its operator is looked at
    quarantine = company_line_quarantine(fr.table(spark, d, "bronze_lines"))
    for df in (fr.company_csv_scan(spark, d), fr.partner_csv_scan(spark, d), quarantine):
        scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "line#" in line]
        assert len(scans) == 2
