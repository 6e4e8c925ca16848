"""The drinks-industry knowledge graph as a triple table.

A graph is a DataFrame ``(s string, p string, o struct<kind, lex, datatype,
lang>)``.  Graph patterns become filtered scans of that table joined on the
shared variables; optional blocks of a mapping are built one block at a
time and unioned, because the output of a mapping is a set of triples and a
block only depends on the company it describes (so repeated properties never
multiply across blocks).

This module maps the two landed sources into the target vocabulary, merges
and persists the graph, and answers the reporting queries; the declared
inference rules are in ``corvid.plans.inference``.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.columns import mint_iri
from corvid.sources.files import stamped_path
from corvid.sources.tables import read_table

RDF_TYPE = "rdf:type"
SAME_AS = "owl:sameAs"
DI = "di:"


# --------------------------------------------------------------------------
# Terms and patterns
# --------------------------------------------------------------------------

def iri(value: Column | str) -> Column:
    v = F.lit(value) if isinstance(value, str) else value
    return F.struct(F.lit("iri").alias("kind"), v.alias("lex"),
                    F.lit(None).cast("string").alias("datatype"),
                    F.lit(None).cast("string").alias("lang"))


def literal(lex: Column, datatype: Column | str | None = None,
            lang: Column | str | None = None) -> Column:
    def opt(x):
        if x is None:
            return F.lit(None).cast("string")
        return F.lit(x) if isinstance(x, str) else x
    return F.struct(F.lit("literal").alias("kind"), lex.alias("lex"),
                    opt(datatype).alias("datatype"), opt(lang).alias("lang"))


def is_iri(term: str = "o") -> Column:
    return F.col(f"{term}.kind") == "iri"


def lang_is(lang: str, term: str = "o") -> Column:
    """The term is a literal tagged with language ``lang``."""
    return (F.col(f"{term}.kind") == "literal") & (F.col(f"{term}.lang") == lang)


def triple(s: Column, p: str, o: Column) -> Column:
    return F.struct(s.alias("s"), F.lit(p).alias("p"), o.alias("o"))


def objects(triples: DataFrame, p: str, iri_only: bool = False) -> DataFrame:
    """``(s, o)`` of the statements with predicate ``p``."""
    out = triples.filter(F.col("p") == p)
    if iri_only:
        out = out.filter(is_iri())
    return out.select("s", "o")


def typed(triples: DataFrame, cls: str) -> DataFrame:
    """Distinct subjects with a stated ``rdf:type cls``."""
    return (triples.filter((F.col("p") == RDF_TYPE) & is_iri() & (F.col("o.lex") == cls))
            .select("s").distinct())


def number(term: str = "o") -> Column:
    """A literal's lexical form read as a number whatever its datatype;
    unparsable text gives null."""
    return F.trim(F.col(f"{term}.lex")).try_cast("double")


def construct(bindings: DataFrame, templates: list[Column]) -> DataFrame:
    """Instantiates triple templates over a table of bindings.

    Each template is a ``triple(...)`` struct; a template whose subject,
    predicate or object is null (an unbound variable) is skipped, as is a
    literal in subject position.  The result is a set.
    """
    out = (bindings.select(F.explode(F.array(*templates)).alias("t"))
           .select("t.s", "t.p", "t.o")
           .filter(F.col("s").isNotNull() & F.col("p").isNotNull()
                   & F.col("o").isNotNull() & F.col("o.lex").isNotNull()))
    return out.distinct()


def flatten_terms(triples: DataFrame) -> DataFrame:
    """The object term's fields as columns; other columns are kept after them."""
    extra = [c for c in triples.columns if c not in ("s", "p", "o")]
    return triples.select("s", "p", F.col("o.kind").alias("o_kind"),
                          F.col("o.lex").alias("o_lex"),
                          F.col("o.datatype").alias("o_datatype"),
                          F.col("o.lang").alias("o_lang"), *extra)


# --------------------------------------------------------------------------
# Mapping the encyclopedic source: coffeehouses
# --------------------------------------------------------------------------

def _source(sources: DataFrame, graph: str) -> DataFrame:
    return sources.filter(F.col("graph") == graph).select("s", "p", "o")


def map_coffeehouses(sources: DataFrame, industry: str = "sar:Coffeehouse") -> DataFrame:
    """Maps the encyclopedic source's coffeehouse companies to the target
    vocabulary.

    A company needs the industry statement and a non-empty name; every other
    property is an optional block.  Founders come from ``sap:founder`` (text
    only) or ``sap:founders``; cities from ``sap:hqLocationCity`` or
    ``sao:location`` (IRIs only); products from ``sao:product`` or
    ``sap:products`` (IRIs only); revenue becomes an ``xsd:double`` literal.
    """
    src = _source(sources, "encyclo")
    companies = (src.filter((F.col("p") == "sao:industry") & is_iri()
                            & (F.col("o.lex") == industry)).select("s").distinct())
    names = (src.filter((F.col("p") == "foaf:name") & (F.col("o.lex") != ""))
             .join(companies, "s", "left_semi"))
    named = names.select("s").distinct()
    c = F.col("s")

    def block(preds, iri_only=None, not_iri=None):
        rows = src.filter(F.col("p").isin(list(preds)))
        if iri_only:
            rows = rows.filter(is_iri() | ~F.col("p").isin(list(iri_only)))
        if not_iri:
            rows = rows.filter(~is_iri() | ~F.col("p").isin(list(not_iri)))
        return rows.join(named, "s", "left_semi")

    out = [construct(names, [triple(c, RDF_TYPE, iri("di:Coffeehouse")),
                             triple(c, "di:companyName", F.col("o"))])]
    founders = block(["sap:founder", "sap:founders"], not_iri=["sap:founder"])
    out.append(construct(founders, [triple(c, "di:founderName", F.col("o"))]))

    def linked(preds, prop, cls, iri_only=True):
        rows = block(preds, iri_only=preds if iri_only else None)
        obj_is_iri = F.col("o.kind") == "iri"
        return construct(rows, [
            triple(c, prop, F.col("o")),
            F.when(obj_is_iri, triple(F.col("o.lex"), RDF_TYPE, iri(cls)))])

    out.append(linked(["sap:hqLocationCity", "sao:location"],
                      "di:hasHeadquartersInCity", "di:hqLocationCity"))
    out.append(linked(["sap:hqLocationCountry"], "di:hasHeadquartersInCountry",
                      "di:hqLocationCountry"))
    out.append(linked(["sao:parentCompany"], "di:hasParentCompany", "di:parentCompany",
                      iri_only=False))
    out.append(linked(["sap:areaServed"], "di:operatesIn", "di:areaServed"))
    out.append(linked(["sao:product", "sap:products"], "di:offersProduct", "di:products"))
    out.append(linked(["sao:subsidiary"], "di:hasSubsidiary", "di:subsidiary",
                      iri_only=False))
    for pred, prop in [("sao:numberOfLocations", "di:numberOfLocations"),
                       ("sao:numberOfEmployees", "di:numberOfEmployees"),
                       ("sao:foundingYear", "di:foundingYear"),
                       ("sap:homepage", "di:homePageURL")]:
        out.append(construct(block([pred]), [triple(c, prop, F.col("o"))]))
    revenue = block(["sao:revenue"])
    as_double = F.when(number().isNotNull(), literal(F.trim(F.col("o.lex")), "xsd:double"))
    out.append(construct(revenue, [triple(c, "di:revenue", as_double)]))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.distinct()


def run_map_coffeehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_terms(map_coffeehouses(read_table(spark, data_dir, "kg_sources")))


# --------------------------------------------------------------------------
# Mapping the wikibase source: breweries
# --------------------------------------------------------------------------

def map_breweries(sources: DataFrame, industry: str = "sbe:Brewing") -> DataFrame:
    """Maps the wikibase source's brewing companies to the target vocabulary.

    Each English label of a company mints a new IRI (``di:`` plus the label
    with spaces turned to ``_``), linked to the original by ``owl:sameAs``.
    Countries, cities, parents, subsidiaries and products are minted the
    same way from their English labels; the inception date is reduced to an
    ``xsd:gYear``; exchanges contribute their English label as text.
    """
    src = _source(sources, "wikibase")
    en_labels = (src.filter((F.col("p") == "rdfs:label") & lang_is("en"))
                 .select(F.col("s").alias("node"), F.col("o").alias("label")))
    brewers = (src.filter((F.col("p") == "sbp:industry") & is_iri()
                          & (F.col("o.lex") == industry)).select("s").distinct())
    companies = (brewers.join(en_labels, brewers["s"] == en_labels["node"])
                 .select(F.col("s").alias("orig"), "label",
                         mint_iri(DI, F.col("label.lex")).alias("new")))
    n = F.col("new")
    out = [construct(companies, [triple(n, RDF_TYPE, iri("di:brewery")),
                                 triple(n, SAME_AS, iri(F.col("orig"))),
                                 triple(n, "di:companyName", F.col("label"))])]
    links = src.select(F.col("s").alias("orig"), "p", "o")
    comp = companies.select("orig", "new")

    def minted(pred, prop, cls):
        rows = (links.filter((F.col("p") == pred) & is_iri())
                .join(comp, "orig")
                .join(en_labels, F.col("o.lex") == F.col("node"))
                .withColumn("target", mint_iri(DI, F.col("label.lex"))))
        t = F.col("target")
        return construct(rows, [triple(n, prop, iri(t)),
                                triple(t, SAME_AS, iri(F.col("o.lex"))),
                                triple(t, RDF_TYPE, iri(cls))])

    out.append(minted("sbp:country", "di:hasHeadquartersInCountry", "di:hqLocationCountry"))
    out.append(minted("sbp:parentOrg", "di:hasParentCompany", "di:parentCompany"))
    out.append(minted("sbp:subsidiary", "di:hasSubsidiary", "di:subsidiary"))
    out.append(minted("sbp:hqCity", "di:hasHeadquartersInCity", "di:hqLocationCity"))
    out.append(minted("sbp:product", "di:offersProduct", "di:products"))
    plain = links.join(comp, "orig")
    out.append(construct(plain.filter(F.col("p") == "sbp:employees"),
                         [triple(n, "di:numberOfEmployees", F.col("o"))]))
    out.append(construct(plain.filter(F.col("p") == "sbp:website"),
                         [triple(n, "di:homePageURL", F.col("o"))]))
    year = F.regexp_extract(F.col("o.lex"), r"^\s*(-?\d{1,4})-\d\d-\d\d", 1)
    out.append(construct(plain.filter(F.col("p") == "sbp:inception"),
                         [triple(n, "di:foundingYear",
                                 F.when(year != "", literal(year, "xsd:gYear")))]))
    exchanges = (plain.filter((F.col("p") == "sbp:exchange") & is_iri())
                 .join(en_labels, F.col("o.lex") == F.col("node")))
    out.append(construct(exchanges, [triple(n, "di:stockExchange", F.col("label"))]))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.distinct()


def run_map_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_terms(map_breweries(read_table(spark, data_dir, "kg_sources")))


# --------------------------------------------------------------------------
# Ontology statements, merging and persistence
# --------------------------------------------------------------------------

def ontology_statements(triples: DataFrame) -> DataFrame:
    """The schema part of a graph: statements about resources typed with an
    OWL construct (classes, properties, the ontology itself) and statements
    about blank nodes (such as unions)."""
    schema_subjects = (triples.filter((F.col("p") == RDF_TYPE) & is_iri()
                                      & F.col("o.lex").startswith("owl:"))
                       .select("s").distinct())
    return (triples.join(schema_subjects, "s", "left_semi")
            .unionByName(triples.filter(F.col("s").startswith("_:")))
            .distinct())


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    """Set union of graphs."""
    out = graphs[0].select("s", "p", "o")
    for g in graphs[1:]:
        out = out.unionByName(g.select("s", "p", "o"))
    return out.distinct()


def build_drinks_graph(sources: DataFrame, ontology: DataFrame) -> DataFrame:
    return merge_graphs(ontology_statements(ontology), map_coffeehouses(sources),
                        map_breweries(sources))


def run_build_drinks_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maps both sources and merges them with the ontology statements as one set of triples."""
    graph = build_drinks_graph(read_table(spark, data_dir, "kg_sources"),
                               read_table(spark, data_dir, "kg_triples"))
    return flatten_terms(graph)


def persist_triples(triples: DataFrame) -> DataFrame:
    """The distinct statements of a graph with the term fields as columns
    (nulls compare equal, text byte for byte)."""
    return flatten_terms(triples).distinct()


def run_persist_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return persist_triples(read_table(spark, data_dir, "kg_triples"))


def term_text(kind: Column, lex: Column, datatype: Column, lang: Column) -> Column:
    """A term as written in a line-per-statement export: IRIs in angle
    brackets, blank nodes as ``_:name``, literals quoted with a datatype or
    language tag."""
    escaped = F.replace(F.replace(F.replace(F.replace(
        lex, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')),
        F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    lit = F.concat(F.lit('"'), escaped, F.lit('"'),
                   F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
                   .when(datatype.isNotNull(), F.concat(F.lit("^^<"), datatype, F.lit(">")))
                   .otherwise(F.lit("")))
    return (F.when(kind == "iri", F.concat(F.lit("<"), lex, F.lit(">")))
            .when(kind == "bnode", F.concat(F.lit("_:"), lex))
            .otherwise(lit))


def write_triples(flat: DataFrame, out_root: str,
                  run_ts: _dt.datetime | None = None) -> dict[str, str]:
    """Writes a statement set as Parquet partitioned by predicate (so a query
    on one predicate reads one folder) and as a line-per-statement text
    export."""
    base = stamped_path(out_root, "triples", run_ts)
    paths = {"parquet": os.path.join(base, "by_predicate"),
             "lines": os.path.join(base, "lines")}
    flat.write.mode("overwrite").partitionBy("p").parquet(paths["parquet"])
    subj = F.when(F.col("s").startswith("_:"), F.col("s")).otherwise(
        F.concat(F.lit("<"), F.col("s"), F.lit(">")))
    line = F.concat_ws(" ", subj, F.concat(F.lit("<"), F.col("p"), F.lit(">")),
                       term_text(F.col("o_kind"), F.col("o_lex"), F.col("o_datatype"),
                                 F.col("o_lang")), F.lit("."))
    flat.select(line.alias("value")).write.mode("overwrite").text(paths["lines"])
    return paths


def store_graph(triples: DataFrame, path: str) -> None:
    """Writes a graph as Parquet with one folder per predicate.

    Spark balances the files: small predicates get one each, and one that holds
    much of the graph is split over several.
    """
    (flatten_terms(triples).hint("rebalance", F.col("p"))
     .write.mode("errorifexists").partitionBy("p").parquet(path))


def stored_graph(spark: SparkSession, path: str) -> DataFrame:
    """Reads a graph that :func:`store_graph` wrote; a filter on ``p`` reads only
    the folders of these predicates."""
    flat = spark.read.schema("s string, o_kind string, o_lex string, o_datatype string, o_lang string, p string").parquet(path)
    term = F.struct(*[F.col(f"o_{f}").alias(f) for f in ("kind", "lex", "datatype", "lang")])
    return flat.select("s", "p", term.alias("o"))


# --------------------------------------------------------------------------
# Reporting queries
# --------------------------------------------------------------------------

def companies_by_revenue(triples: DataFrame) -> DataFrame:
    """Distinct (name, revenue) pairs of coffeehouses, revenue descending."""
    cafes = typed(triples, "di:Coffeehouse")
    names = objects(triples, "di:companyName").select("s", F.col("o.lex").alias("companyName"))
    revenue = objects(triples, "di:revenue").select("s", number().alias("revenue"))
    return (cafes.join(names, "s").join(revenue, "s")
            .select("companyName", "revenue").distinct()
            .orderBy(F.col("revenue").desc_nulls_last(), "companyName"))


def run_companies_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_by_revenue(read_table(spark, data_dir, "kg_triples"))


def multi_listed_companies(triples: DataFrame, more_than: int = 1) -> DataFrame:
    """Brewery names whose joined (name, exchange, country) rows number more
    than ``more_than``; two countries double a listing count."""
    brew = typed(triples, "di:brewery")
    names = objects(triples, "di:companyName").distinct()
    exch = objects(triples, "di:stockExchange").distinct().withColumnRenamed("o", "x")
    country = objects(triples, "di:hasHeadquartersInCountry").distinct() \
        .withColumnRenamed("o", "c")
    rows = brew.join(names, "s").join(exch, "s").join(country, "s")
    return (rows.groupBy(F.col("o.lex").alias("companyName"))
            .agg(F.count(F.lit(1)).alias("numOfStockExchangeListing"),
                 F.min("c.lex").alias("country"))
            .filter(F.col("numOfStockExchangeListing") > more_than))


def run_multi_listed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_listed_companies(read_table(spark, data_dir, "kg_triples"))


def established_employers(triples: DataFrame, before: int = 2003,
                          min_staff: float = 100) -> DataFrame:
    """Coffeehouses and breweries founded before ``before`` with at least
    ``min_staff`` employees: name, year, staff and home page as written."""
    firms = typed(triples, "di:Coffeehouse").union(typed(triples, "di:brewery")).distinct()
    name = objects(triples, "di:companyName").select("s", F.col("o.lex").alias("companyName"))
    year = (objects(triples, "di:foundingYear")
            .filter(F.trim(F.col("o.lex")).try_cast("int") < before)
            .select("s", F.col("o.lex").alias("foundingYear")))
    staff = (objects(triples, "di:numberOfEmployees").filter(number() >= min_staff)
             .select("s", F.col("o.lex").alias("numberOfEmployees"),
                     number().alias("__staff")))
    home = objects(triples, "di:homePageURL").select("s", F.col("o.lex").alias("homePage"))
    return (firms.join(name, "s").join(year, "s").join(staff, "s").join(home, "s")
            .select("companyName", "foundingYear", "numberOfEmployees", "homePage",
                    "__staff").distinct()
            .orderBy(F.col("__staff").desc(), "companyName")
            .drop("__staff"))


def run_established_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    return established_employers(read_table(spark, data_dir, "kg_triples"))


def constraint_violations(triples: DataFrame) -> DataFrame:
    """Functional properties with several distinct values on one subject, and
    irreflexive properties linking a subject to itself, as declared by the
    graph."""
    def declared(kind):
        return (triples.filter((F.col("p") == RDF_TYPE) & is_iri() & (F.col("o.lex") == kind))
                .select(F.col("s").alias("p")).distinct())

    functional = (triples.join(declared("owl:FunctionalProperty"), "p", "left_semi")
                  .select("s", "p", "o").distinct()
                  .groupBy("s", "p").agg(F.count(F.lit(1)).alias("n_values"))
                  .filter(F.col("n_values") > 1)
                  .select(F.lit("functional").alias("kind"), "s", "p", "n_values"))
    irreflexive = (triples.join(declared("owl:IrreflexiveProperty"), "p", "left_semi")
                   .filter(is_iri() & (F.col("o.lex") == F.col("s")))
                   .select(F.lit("irreflexive").alias("kind"), "s", "p",
                           F.lit(1).cast("bigint").alias("n_values")).distinct())
    return functional.unionByName(irreflexive)


def run_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(read_table(spark, data_dir, "kg_triples"))


# --------------------------------------------------------------------------
# SQL statements of the same results, over a table named kg_triples
# --------------------------------------------------------------------------

PERSIST_TRIPLES_SQL = """
SELECT DISTINCT s, p, o.kind AS o_kind, o.lex AS o_lex, o.datatype AS o_datatype,
       o.lang AS o_lang FROM kg_triples
"""

_TYPED = "SELECT DISTINCT s FROM kg_triples WHERE p = 'rdf:type' AND o.kind = 'iri' AND o.lex = '{cls}'"

COMPANIES_BY_REVENUE_SQL = f"""
SELECT DISTINCT n.o.lex AS companyName, TRY_CAST(trim(r.o.lex) AS DOUBLE) AS revenue
FROM ({_TYPED.format(cls='di:Coffeehouse')}) c
JOIN kg_triples n ON n.s = c.s AND n.p = 'di:companyName'
JOIN kg_triples r ON r.s = c.s AND r.p = 'di:revenue'
"""

MULTI_LISTED_COMPANIES_SQL = f"""
WITH b AS ({_TYPED.format(cls='di:brewery')}),
n AS (SELECT DISTINCT s, o FROM kg_triples WHERE p = 'di:companyName'),
x AS (SELECT DISTINCT s, o FROM kg_triples WHERE p = 'di:stockExchange'),
c AS (SELECT DISTINCT s, o FROM kg_triples WHERE p = 'di:hasHeadquartersInCountry')
SELECT n.o.lex AS companyName, count(*) AS numOfStockExchangeListing, min(c.o.lex) AS country
FROM b JOIN n USING (s) JOIN x USING (s) JOIN c USING (s)
GROUP BY n.o.lex HAVING count(*) > 1
"""

ESTABLISHED_EMPLOYERS_SQL = f"""
WITH f AS ({_TYPED.format(cls='di:Coffeehouse')} UNION {_TYPED.format(cls='di:brewery')})
SELECT DISTINCT n.o.lex AS companyName, y.o.lex AS foundingYear,
       e.o.lex AS numberOfEmployees, h.o.lex AS homePage
FROM f JOIN kg_triples n ON n.s = f.s AND n.p = 'di:companyName'
JOIN kg_triples y ON y.s = f.s AND y.p = 'di:foundingYear'
JOIN kg_triples e ON e.s = f.s AND e.p = 'di:numberOfEmployees'
JOIN kg_triples h ON h.s = f.s AND h.p = 'di:homePageURL'
WHERE TRY_CAST(trim(y.o.lex) AS INTEGER) < 2003
  AND TRY_CAST(trim(e.o.lex) AS DOUBLE) >= 100
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH fp AS (SELECT DISTINCT s AS p FROM kg_triples WHERE p = 'rdf:type' AND o.kind = 'iri'
            AND o.lex = 'owl:FunctionalProperty'),
ip AS (SELECT DISTINCT s AS p FROM kg_triples WHERE p = 'rdf:type' AND o.kind = 'iri'
       AND o.lex = 'owl:IrreflexiveProperty')
SELECT 'functional' AS kind, s, p, count(*) AS n_values
FROM (SELECT DISTINCT s, p, o FROM kg_triples WHERE p IN (SELECT p FROM fp))
GROUP BY s, p HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'irreflexive', s, p, CAST(1 AS BIGINT)
FROM kg_triples WHERE p IN (SELECT p FROM ip) AND o.kind = 'iri' AND o.lex = s
"""
