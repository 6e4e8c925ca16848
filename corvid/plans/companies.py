"""Reports on real companies, each known to the graph by several identifiers.

``owl:sameAs`` joins identifiers both ways and through chains.  All of them
count as one company, named by the smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.plans.inference import resolve_same_as
from corvid.plans.kg import (RDF_TYPE, is_iri, map_breweries, map_coffeehouses, merge_graphs, number, store_graph,
                             stored_graph)
from corvid.session import cut_lineage, scratch_path
from corvid.sources.tables import read_table

COMPANY_CLASSES = ["di:Coffeehouse", "di:brewery"]


def _company(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replaces the identifiers in ``column`` by those of their companies."""
    return (rows.join(names.select(F.col("node").alias(column), "canonical"), column, "left")
            .withColumn(column, F.coalesce("canonical", column)).drop("canonical"))


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def company_profiles(triples: DataFrame) -> DataFrame:
    """One row per company with an identifier typed as coffeehouse or brewery.

    ``names`` and ``founding_years`` hold every distinct value stated for any of
    its ``n_identifiers`` identifiers in ascending order; empty names and
    unreadable years are dropped.  ``contradictory`` marks several years.
    """
    names = cut_lineage(resolve_same_as(triples))
    typed = (triples.filter((F.col("p") == RDF_TYPE) & is_iri() & F.col("o.lex").isin(COMPANY_CLASSES))
             .select(F.col("s").alias("company")).distinct())
    companies = _company(typed.withColumn("node", F.col("company")), "company", names)
    # a company's identifiers are those linked to it, or a single typed one
    linked = names.select(F.col("canonical").alias("company"), "node").join(companies, "company", "left_semi")
    members = cut_lineage(linked.unionByName(companies).distinct())
    year = F.when(F.col("p") == "di:foundingYear", F.trim("o.lex").try_cast("int"))
    name = F.when((F.col("p") == "di:companyName") & (F.col("o.lex") != ""), F.col("o.lex"))
    stated = (triples.filter(F.col("p").isin("di:companyName", "di:foundingYear"))
              .select(F.col("s").alias("node"), name.alias("name"), year.alias("year"))
              .join(members, "node").select("company", F.lit(None).cast("string").alias("node"), "name", "year"))
    facts = members.unionByName(stated, allowMissingColumns=True)
    return (facts.groupBy("company")
            .agg(F.count("node").alias("n_identifiers"), F.array_sort(F.collect_set("name")).alias("names"),
                 F.array_sort(F.collect_set("year")).alias("founding_years"))
            .withColumn("contradictory", F.size("founding_years") > 1))


def publish_company_profiles(triples: DataFrame, sources: DataFrame, graph_path: str) -> DataFrame:
    """The whole job: maps both sources, merges them with the landed graph,
    stores the result in ``graph_path`` by predicate and profiles the companies
    of the stored graph."""
    store_graph(merge_graphs(triples, map_coffeehouses(sources), map_breweries(sources)), graph_path)
    return company_profiles(stored_graph(triples.sparkSession, graph_path))


def run_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per real company of the landed graph and both mapped sources."""
    return publish_company_profiles(read_table(spark, data_dir, "kg_triples"),
                                    read_table(spark, data_dir, "kg_sources"), scratch_path(spark, "drinks-graph"))


# --------------------------------------------------------------------------
# Ownership
# --------------------------------------------------------------------------

def ownership(triples: DataFrame, names: DataFrame) -> DataFrame:
    """``(owner, owned)`` companies, from parents, subsidiaries and the inverse."""
    links = triples.filter(is_iri() & F.col("p").isin("di:hasParentCompany", "di:hasSubsidiary", "di:isParentCompanyof"))
    up = F.col("p") == "di:hasParentCompany"
    pairs = links.select(F.when(up, F.col("o.lex")).otherwise(F.col("s")).alias("owner"),
                         F.when(up, F.col("s")).otherwise(F.col("o.lex")).alias("owned"))
    return _company(_company(pairs, "owner", names), "owned", names).filter("owner <> owned").distinct()


def corporate_groups(triples: DataFrame) -> DataFrame:
    """What every owner holds directly and through others.

    Each round follows ownership one step further and keeps companies not yet
    reached from the owner, so circular ownership ends too.  ``n_group`` leaves
    the owner out, ``depth`` is the longest of the shortest ways, ``staff`` sums
    each company's largest stated headcount over owner and group, and
    ``independent`` means that nobody else owns the company.
    """
    names = cut_lineage(resolve_same_as(triples))
    owned = cut_lineage(ownership(triples, names).select("owner", "owned"))
    steps = [owned.withColumn("depth", F.lit(1))]
    while True:
        reached = steps[0]
        for step in steps[1:]:
            reached = reached.unionByName(step)
        further = (steps[-1].select("owner", F.col("owned").alias("through"))
                   .join(owned.withColumnRenamed("owner", "through"), "through")
                   .select("owner", "owned").filter("owner <> owned").distinct()
                   .join(reached, ["owner", "owned"], "left_anti"))
        further = cut_lineage(further.withColumn("depth", F.lit(len(steps) + 1)))
        if further.isEmpty():
            break
        steps.append(further)
    heads = (_company(triples.filter(F.col("p") == "di:numberOfEmployees")
                      .select(F.col("s").alias("owned"), number().alias("staff")), "owned", names)
             .filter(~F.isnan("staff")).groupBy("owned").agg(F.max("staff").alias("staff")))
    itself = owned.select("owner", F.col("owner").alias("owned"), F.lit(0).alias("depth")).distinct()
    held = owned.select(F.col("owned").alias("owner")).distinct().withColumn("held", F.lit(True))
    return (reached.unionByName(itself).join(heads, "owned", "left").groupBy("owner")
            .agg(F.count_if(F.col("depth") == 1).alias("n_direct"), F.count_if(F.col("depth") > 0).alias("n_group"),
                 F.max("depth").alias("depth"), F.coalesce(F.sum("staff"), F.lit(0.0)).alias("staff"))
            .join(held, "owner", "left").withColumn("independent", F.col("held").isNull()).drop("held"))


def run_corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every owner's direct and indirect companies, the group's depth and staff."""
    return corporate_groups(read_table(spark, data_dir, "kg_triples"))


# --------------------------------------------------------------------------
# SQL statements of the same results, over tables named kg_triples and kg_sources
# --------------------------------------------------------------------------

_CANONICAL = """
und AS (SELECT a, b FROM same UNION SELECT b, a FROM same),
reach(n, m) AS (SELECT a, a FROM und UNION SELECT r.n, u.b FROM reach r JOIN und u ON r.m = u.a),
canon AS (SELECT n AS node, min(m) AS company FROM reach GROUP BY n)"""

COMPANY_PROFILES_SQL = f"""
WITH RECURSIVE
enc AS (SELECT s, p, o FROM kg_sources WHERE graph = 'encyclo'),
wiki AS (SELECT s, p, o FROM kg_sources WHERE graph = 'wikibase'),
cafe AS (SELECT DISTINCT s FROM enc WHERE p = 'sao:industry' AND o.kind = 'iri' AND o.lex = 'sar:Coffeehouse'
         AND s IN (SELECT s FROM enc WHERE p = 'foaf:name' AND o.lex <> '')),
lab AS (SELECT DISTINCT s, o.lex AS label, 'di:' || replace(o.lex, ' ', '_') AS id FROM wiki
        WHERE p = 'rdfs:label' AND o.kind = 'literal' AND o.lang = 'en'),
brew AS (SELECT * FROM lab WHERE s IN (SELECT s FROM wiki WHERE p = 'sbp:industry' AND o.kind = 'iri' AND o.lex = 'sbe:Brewing')),
ends AS (SELECT lab.id, lab.s FROM wiki w JOIN lab ON lab.s = w.o.lex
         WHERE w.s IN (SELECT s FROM brew) AND w.o.kind = 'iri'
           AND w.p IN ('sbp:parentOrg', 'sbp:subsidiary', 'sbp:country', 'sbp:hqCity', 'sbp:product')),
same AS (SELECT s AS a, o.lex AS b FROM kg_triples WHERE p = 'owl:sameAs' AND o.kind = 'iri'
         UNION SELECT id, s FROM brew UNION SELECT id, s FROM ends), {_CANONICAL},
typed AS (SELECT s FROM kg_triples WHERE p = 'rdf:type' AND o.kind = 'iri' AND o.lex IN ('di:Coffeehouse', 'di:brewery')
          UNION SELECT s FROM cafe UNION SELECT id FROM brew),
member AS (SELECT company, node FROM canon WHERE company IN (SELECT company FROM canon WHERE node IN (SELECT s FROM typed))
           UNION SELECT s, s FROM typed WHERE s NOT IN (SELECT node FROM canon)),
name AS (SELECT s, o.lex AS v FROM kg_triples WHERE p = 'di:companyName' AND o.lex <> ''
         UNION SELECT s, o.lex FROM enc WHERE p = 'foaf:name' AND o.lex <> '' AND s IN (SELECT s FROM cafe)
         UNION SELECT id, label FROM brew WHERE label <> ''),
year AS (SELECT s, o.lex AS v FROM kg_triples WHERE p = 'di:foundingYear'
         UNION SELECT s, o.lex FROM enc WHERE p = 'sao:foundingYear' AND s IN (SELECT s FROM cafe)
         UNION SELECT brew.id, split_part(w.o.lex, '-', 1) FROM wiki w JOIN brew USING (s) WHERE w.p = 'sbp:inception'),
names AS (SELECT company, list(DISTINCT v ORDER BY v) AS l FROM member JOIN name ON node = s GROUP BY company),
years AS (SELECT company, list(DISTINCT y ORDER BY y) AS l
          FROM (SELECT company, TRY_CAST(trim(v) AS INTEGER) AS y FROM member JOIN year ON node = s)
          WHERE y IS NOT NULL GROUP BY company)
SELECT m.company, count(*) AS n_identifiers, coalesce(any_value(n.l), []) AS names,
       coalesce(any_value(y.l), []) AS founding_years, coalesce(len(any_value(y.l)), 0) > 1 AS contradictory
FROM member m LEFT JOIN names n USING (company) LEFT JOIN years y USING (company) GROUP BY m.company
"""

CORPORATE_GROUPS_SQL = f"""
WITH RECURSIVE same AS (SELECT s AS a, o.lex AS b FROM kg_triples WHERE p = 'owl:sameAs' AND o.kind = 'iri'), {_CANONICAL},
link AS (SELECT o.lex AS a, s AS b FROM kg_triples WHERE p = 'di:hasParentCompany' AND o.kind = 'iri'
         UNION SELECT s, o.lex FROM kg_triples WHERE p IN ('di:hasSubsidiary', 'di:isParentCompanyof') AND o.kind = 'iri'),
own AS (SELECT DISTINCT coalesce(x.company, a) AS owner, coalesce(y.company, b) AS owned
        FROM link LEFT JOIN canon x ON x.node = a LEFT JOIN canon y ON y.node = b
        WHERE coalesce(x.company, a) <> coalesce(y.company, b)),
walk(owner, owned, depth) AS (
  SELECT owner, owned, 1 FROM own
  UNION SELECT w.owner, o.owned, w.depth + 1 FROM walk w JOIN own o ON w.owned = o.owner
  WHERE w.depth < (SELECT count(DISTINCT owner) FROM own) AND w.depth < 12),
best AS (SELECT owner, owned, min(depth) AS depth FROM walk WHERE owner <> owned GROUP BY owner, owned
         UNION ALL SELECT DISTINCT owner, owner, 0 FROM own),
staff AS (SELECT coalesce(c.company, s) AS company, max(TRY_CAST(trim(o.lex) AS DOUBLE)) AS n
          FROM kg_triples LEFT JOIN canon c ON c.node = s WHERE p = 'di:numberOfEmployees' GROUP BY 1)
SELECT owner, CAST(count(*) FILTER (depth = 1) AS BIGINT) AS n_direct, count(*) FILTER (depth > 0) AS n_group,
       max(depth) AS depth, coalesce(sum(n), 0) AS staff, owner NOT IN (SELECT owned FROM own) AS independent
FROM best LEFT JOIN staff ON company = owned GROUP BY owner
"""
