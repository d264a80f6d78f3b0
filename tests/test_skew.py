"""A hot company id holding a third of all partner rows: exact results, partial aggregation."""

import random

from compare import assert_same, spark_rows
import brute_force as bf
from partnerlake.operators import ownership, reports
from partnerlake.operators.profile import gold_profile

HOT = "00000000000000"


def _tables(spark, n=30000, seed=7):
    rng = random.Random(seed)
    partners = []
    for i in range(n):
        cnpj = HOT if i % 3 == 0 else f"{rng.randrange(1, 2000):014d}"
        doc = "99999999999" if i % 5 == 0 else f"{rng.randrange(5000):011d}"
        code = rng.choice(["49", "22", "foreign", None, "Foreign"])
        partners.append((cnpj, rng.choice([1, 2, 3, None]), "P", doc, code))
    companies = [(f"{i:014d}", "C", 2062, 49, 1.0, rng.choice(["01", "03", "05", None])) for i in range(2, 2000, 2)]
    companies += [(HOT, "C", 2062, 49, 1.0, "03")] * 3
    pdf = spark.createDataFrame(
        partners, "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"
    ).repartition(6)
    cdf = spark.createDataFrame(
        companies,
        "cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
        "capital_social float, cod_porte string",
    )
    return pdf, cdf, partners, companies


def test_gold_with_a_hot_id(spark):
    pdf, cdf, partners, companies = _tables(spark)
    gold = gold_profile(pdf, cdf)
    assert_same(spark_rows(gold), bf.gold(partners, companies))
    hot = [r for r in gold.collect() if r["cnpj"] == HOT]
    assert len(hot) == 3 and all(r["qtde_socios"] == 10000 and r["doc_alvo"] for r in hot)
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_documents_and_groups_with_hot_document(spark):
    pdf, _, partners, _ = _tables(spark)
    rows = [dict(cnpj=p[0], documento_socio=p[3]) for p in partners]
    want = [(c, g, n) for c, (g, n) in bf.shared_partner_groups(rows).items()]
    assert_same(spark_rows(ownership.company_groups_by_shared_partner(pdf)), want)
    reach = {r["documento_socio"]: r["companies"] for r in reports.partner_document_companies(pdf).collect()}
    assert reach["99999999999"] == len({p[0] for p in partners if p[3] == "99999999999"})


def test_hot_company_copies_are_spread(spark):
    from pyspark.sql import functions as F

    # one company id copied into most of the company rows
    partners = [(f"{i % 500:014d}", 2, "P", "D", "49") for i in range(5000)]
    companies = [(f"{i:014d}", "C", 1, 1, 1.0, "03") for i in range(1, 500)]
    companies += [(f"{0:014d}", f"C{i}", 1, 1, 1.0, "01" if i % 2 else "03") for i in range(2500)]
    pdf = spark.createDataFrame(
        partners, "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"
    )
    cdf = spark.createDataFrame(
        companies,
        "cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
        "capital_social float, cod_porte string",
    ).repartition(4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        gold = gold_profile(pdf, cdf)
        rows = gold.collect()
        tasks = gold.filter(F.col("cnpj") == f"{0:014d}").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_same([tuple(r) for r in rows], bf.gold(partners, companies))
    assert tasks > 1


def test_salted_joins_match_plain_joins(spark):
    from partnerlake.operators import skew

    rng = random.Random(3)
    large = spark.createDataFrame(
        [("hot" if i % 3 == 0 else f"k{rng.randrange(50)}" if i % 7 else None, i) for i in range(3000)], "k string, v int"
    )
    per = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("zz", 4), (None, 5)], "k string, w int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (4, 1000):  # only the hottest key salted, or all keys
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            hot = {r["k"]: r["_buckets"] for r in skew.hot_keys(large, "k").collect()}
            assert hot["hot"] >= partitions / 3 and (len(hot) == 1) == (partitions == 4)
            for how in ("inner", "left", "left_semi", "left_anti"):
                plain = large.join(per, "k", how)
                assert_same(spark_rows(skew.salted_join(large, per, "k", how), plain.columns), spark_rows(plain))
            plain = per.join(large, "k", "left")
            assert_same(spark_rows(skew.left_join_copies(per, large, "k"), plain.columns), spark_rows(plain))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_tasks_of_a_key_grow_with_its_rows(spark):
    from pyspark.sql import functions as F

    from partnerlake.operators import skew

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    tasks = []
    try:
        for n in (100, 600, 16_000):
            key = F.when(F.col("id") < n, -1).otherwise(F.col("id") % 50)
            large = spark.range(20_000).select(key.alias("k"), F.col("id").alias("v"))
            joined = skew.salted_join(large, large.select("k").distinct(), "k")
            tasks.append(joined.filter("k = -1").select(F.spark_partition_id()).distinct().count())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert tasks[0] == 1 < tasks[1] < 20 < tasks[2]
