"""Ownership and shared-partner graphs between company ids.

Both graph operators iterate joins to a fixed point on the driver's loop, with
each round's state written as a table in the shared checkpoint folder so lineage stays
short and a lost executor only recomputes one round.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.operators.profile import any_foreign_partner
from partnerlake.operators.skew import salted_join
from partnerlake.session import materialize, numbered


def company_owner_edges(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct (owner, owned) pairs: a company-type partner whose document is a known company id."""
    links = (
        partners.filter((F.col("tipo_socio") == 1) & F.col("cnpj").isNotNull() & F.col("documento_socio").isNotNull())
        .groupBy(F.col("documento_socio").alias("owner_cnpj"), F.col("cnpj").alias("owned_cnpj"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = companies.select(F.col("cnpj").alias("owner_cnpj")).filter(F.col("owner_cnpj").isNotNull()).distinct()
    # a holding company can own a large share of the companies: salt hot owners
    return salted_join(links, known, "owner_cnpj", "left_semi").select("owner_cnpj", "owned_cnpj", "rows")


def ownership_ancestors(edges: DataFrame) -> DataFrame:
    """Every (cnpj, ancestor) reachable over one or more owner edges, with the least depth.

    Semi-naive breadth-first expansion: each round extends only the pairs found
    in the previous round by one edge and keeps those not seen in any earlier
    round, so the loop ends after as many rounds as the longest shortest chain,
    cycles included. Each round's new pairs are written once as their own table;
    the result is the union of those tables.
    """
    step = edges.select(F.col("owned_cnpj").alias("_from"), F.col("owner_cnpj").alias("_to")).distinct()
    step = materialize(step, "owner-edges")
    frontier = materialize(
        step.select(F.col("_from").alias("cnpj"), F.col("_to").alias("ancestor"), F.lit(1).alias("depth")),
        "ancestors",
    )
    rounds = [frontier]
    depth = 1
    while True:
        depth += 1
        reached = (
            frontier.alias("f")
            .join(step.alias("s"), F.col("f.ancestor") == F.col("s._from"))
            .select(F.col("f.cnpj").alias("cnpj"), F.col("s._to").alias("ancestor"))
            .distinct()
        )
        seen = rounds[0].select("cnpj", "ancestor")
        for earlier in rounds[1:]:
            seen = seen.unionByName(earlier.select("cnpj", "ancestor"))
        new = reached.join(seen, ["cnpj", "ancestor"], "left_anti").withColumn("depth", F.lit(depth))
        new = materialize(new, "ancestors")
        if new.isEmpty():
            break
        rounds.append(new)
        frontier = new
    found = rounds[0]
    for extra in rounds[1:]:
        found = found.unionByName(extra)
    return found.select("cnpj", "ancestor", F.col("depth").cast("int").alias("depth"))


def indirect_foreign_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Each company id with the nearest id, itself or an owner along a chain, that has a foreign partner.

    foreign_depth is the number of owner links to it, foreign_cnpj the least such
    id; both are NULL where there is none. A breadth-first search from the
    companies with foreign partners: each round adds those owned by the last
    round's and not reached before, so it ends in rings as well.
    """
    links = materialize(company_owner_edges(companies, partners).select("owner_cnpj", "owned_cnpj"), "owner-edges")
    flags = any_foreign_partner(partners).filter(F.col("cnpj").isNotNull())
    direct = flags.filter("flag_socio_estrangeiro").select("cnpj", F.lit(0).alias("foreign_depth"), F.col("cnpj").alias("foreign_cnpj"))
    rounds = [materialize(direct, "foreign-owners")]
    while not rounds[-1].isEmpty():
        last = rounds[-1].select(F.col("cnpj").alias("owner_cnpj"), "foreign_cnpj")
        reached = salted_join(links, last, "owner_cnpj").groupBy(F.col("owned_cnpj").alias("cnpj")).agg(F.min("foreign_cnpj").alias("foreign_cnpj"))
        seen = functools.reduce(DataFrame.unionByName, [r.select("cnpj") for r in rounds])
        new = reached.join(seen, "cnpj", "left_anti").select("cnpj", F.lit(len(rounds)).alias("foreign_depth"), "foreign_cnpj")
        rounds.append(materialize(new, "foreign-owners"))
    return flags.select("cnpj").join(functools.reduce(DataFrame.unionByName, rounds), "cnpj", "left")


def beneficial_owners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """The persons behind each company id: its own partners, or those of companies that own it along a chain.

    One row per id and person document: depth is the least number of owner links
    to an id that has the person as a partner, through_cnpj the least such id.
    """
    persons = (
        partners.filter((F.col("tipo_socio") == 2) & F.col("cnpj").isNotNull() & F.col("documento_socio").isNotNull())
        .select("cnpj", "documento_socio")
        .distinct()
    )
    direct = persons.select("cnpj", "documento_socio", F.lit(0).alias("depth"), F.col("cnpj").alias("through_cnpj"))
    chains = ownership_ancestors(company_owner_edges(companies, partners)).withColumnRenamed("ancestor", "through_cnpj")
    # one holding company can stand behind a large share of all companies
    behind = salted_join(chains, persons.select(F.col("cnpj").alias("through_cnpj"), "documento_socio"), "through_cnpj")
    nearest = direct.unionByName(behind).groupBy("cnpj", "documento_socio").agg(F.min(F.struct("depth", "through_cnpj")).alias("n"))
    return nearest.select("cnpj", "documento_socio", "n.depth", "n.through_cnpj")


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star then small-star round over undirected edges (u, v), u != v.

    After convergence every component is a star around its least node.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # large-star: link every larger neighbour of u to the least node of u's closed neighbourhood
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # the least node of a big component neighbours all of it: salt hot nodes
    large = salted_join(both.filter(F.col("v") > F.col("u")), m, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    # small-star: link u and its smaller neighbours to the least of them; large-star
    # edges are already (larger, smaller). They are read three times from here on.
    oriented = materialize(large.distinct(), "large-star")
    ms = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = (
        salted_join(oriented, ms, "u")
        .filter(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    centres = ms.select("u", F.col("m").alias("v"))
    return moved.unionByName(centres).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True if every node with a larger id has exactly one edge, to a node that has
    no larger neighbour of its own: each component is a star around its least node,
    which is the fixed point of the star rounds."""
    roles = edges.select(F.col("u").alias("n"), F.lit(1).alias("_m"), F.lit(0).alias("_c")).unionByName(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("_m"), F.lit(1).alias("_c"))
    )
    per_node = roles.groupBy("n").agg(F.sum("_m").alias("_m"), F.sum("_c").alias("_c"))
    return per_node.filter((F.col("_m") > 1) | ((F.col("_m") >= 1) & (F.col("_c") >= 1))).isEmpty()


def connected_labels(edges: DataFrame) -> DataFrame:
    """Least node of each node's connected component, for nodes with an edge.

    Large-star / small-star iteration (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): O(log^2 n) rounds, and no node ever has to
    gather its component.
    """
    current = (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )
    current = materialize(current, "components")
    while not _is_star_forest(current):
        current = materialize(_star_round(current), "components")
    # At the fixed point each edge is (member, least node); u > v always.
    members = current.select(F.col("u").alias("node"), F.col("v").alias("label"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("label"))
    return members.unionByName(roots).distinct()


def company_groups_by_shared_partner(partners: DataFrame) -> DataFrame:
    """Connected groups of partner company ids linked by a shared unmasked document.

    Each document links its companies as a star around one of them, so no pair
    list of a document's companies is ever built; components are then found over
    those company-to-company links. The companies are numbered for that, as the
    rounds shuffle and compare numbers much faster than ids.
    """
    doc = F.col("documento_socio")
    nodes = numbered(partners.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct(), "node")
    pairs = (
        partners.filter(F.col("cnpj").isNotNull() & doc.isNotNull() & ~doc.contains("*"))
        .select("cnpj", "documento_socio")
        .distinct()
    )
    pairs = materialize(salted_join(pairs, nodes, "cnpj").select("node", "documento_socio"), "document-companies")
    hubs = pairs.groupBy("documento_socio").agg(F.min("node").alias("_hub"), F.max("node").alias("_last")).filter("_hub < _last")
    links = salted_join(pairs, hubs, "documento_socio").filter(F.col("node") != F.col("_hub"))
    labels = connected_labels(links.select(F.col("node").alias("u"), F.col("_hub").alias("v")))
    labelled = nodes.join(labels, "node", "left").select("cnpj", F.coalesce("label", "node").alias("label"))
    groups = labelled.groupBy("label").agg(F.min("cnpj").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    # one giant group can hold most ids: salt hot groups
    return salted_join(labelled, groups, "label").select("cnpj", "group_id", "group_size")


COMPANY_OWNER_EDGES_SQL = """
SELECT documento_socio AS owner_cnpj, cnpj AS owned_cnpj, count(*) AS rows
FROM partners
WHERE tipo_socio = 1 AND cnpj IS NOT NULL
  AND documento_socio IN (SELECT cnpj FROM companies WHERE cnpj IS NOT NULL)
GROUP BY documento_socio, cnpj
"""
