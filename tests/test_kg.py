import os

import pytest
from pyspark.sql import functions as F
from corvid.plans import kg as K
from corvid.sources.tables import SCHEMAS, read_table


def _g(spark, rows):
    def term(v):
        if isinstance(v, tuple):
            return {"kind": "literal", "lex": v[0], "datatype": v[1] if len(v) > 1 else None,
                    "lang": v[2] if len(v) > 2 else None}
        return {"kind": "iri", "lex": v, "datatype": None, "lang": None}
    return spark.createDataFrame([(s, p, term(o)) for s, p, o in rows], SCHEMAS["kg_triples"])


def _sources(spark, data_dir):
    return read_table(spark, data_dir, "kg_sources")


def test_coffeehouse_mapping_against_source(spark, sf01):
    src = _sources(spark, sf01).collect()
    cafes = {r.s for r in src if r.graph == "encyclo" and r.p == "sao:industry"
             and r.o.kind == "iri" and r.o.lex == "sar:Coffeehouse"}
    named = {r.s for r in src if r.graph == "encyclo" and r.p == "foaf:name"
             and r.o.lex != "" and r.s in cafes}
    out = K.map_coffeehouses(_sources(spark, sf01)).collect()
    typed = {r.s for r in out if r.p == "rdf:type" and r.o.lex == "di:Coffeehouse"}
    assert typed == named
    assert all(r.s in named or r.p == "rdf:type" for r in out)
    cities = {(r.s, r.o.lex) for r in src if r.graph == "encyclo" and r.s in named
              and r.p in ("sap:hqLocationCity", "sao:location") and r.o.kind == "iri"}
    got = {(r.s, r.o.lex) for r in out if r.p == "di:hasHeadquartersInCity"}
    assert got == cities


def test_brewery_mapping_mints_from_english_labels(spark, sf01):
    src = _sources(spark, sf01).collect()
    brew = {r.s for r in src if r.graph == "wikibase" and r.p == "sbp:industry"
            and r.o.lex == "sbe:Brewing"}
    labels = {(r.s, r.o.lex) for r in src if r.graph == "wikibase" and r.p == "rdfs:label"
              and r.o.lang == "en" and r.s in brew}
    out = K.map_breweries(_sources(spark, sf01)).collect()
    same = {(r.o.lex, r.s) for r in out if r.p == "owl:sameAs" and r.o.lex in brew}
    assert same == {(s, "di:" + lab.replace(" ", "_")) for s, lab in labels}
    years = [r.o for r in out if r.p == "di:foundingYear"]
    assert years and all(r.datatype == "xsd:gYear" and r.lex.lstrip("-").isdigit() for r in years)


def test_build_and_persist(spark, sf001, scratch):
    graph = K.run_build_drinks_graph(spark, sf001)
    assert graph.count() == graph.distinct().count() > 0
    paths = K.write_triples(K.run_persist_triples(spark, sf001), scratch)
    back = spark.read.parquet(paths["parquet"])
    assert back.count() == K.run_persist_triples(spark, sf001).count()
    assert back.filter(F.col("p") == "rdf:type").count() > 0
    lines = spark.read.text(paths["lines"]).collect()
    assert len(lines) == back.count() and all(x.value.endswith(" .") for x in lines)


# A made-up two-company graph in RDF/XML, written for this test.
RDF_XML = """<?xml version="1.0"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"
         xmlns:owl="http://www.w3.org/2002/07/owl#" xmlns:di="http://example.org/di#">
  <owl:NamedIndividual rdf:about="http://example.org/di#A">
    <rdf:type rdf:resource="http://example.org/di#brewery"/>
    <di:companyName xml:lang="en">Alpha Brew</di:companyName>
    <di:companyName xml:lang="de">Alpha Brauerei</di:companyName>
    <di:foundingYear rdf:datatype="http://www.w3.org/2001/XMLSchema#gYear">1901</di:foundingYear>
    <di:founderName xml:lang="en"></di:founderName>
  </owl:NamedIndividual>
  <owl:NamedIndividual rdf:about="http://example.org/di#B">
    <di:numberOfEmployees rdf:datatype="http://www.w3.org/2001/XMLSchema#decimal">330.0</di:numberOfEmployees>
    <di:hasHeadquartersInCity rdf:resource="http://example.org/di#X"/>
  </owl:NamedIndividual>
</rdf:RDF>
"""


def test_read_rdf_individuals(spark, scratch):
    from corvid.sources.rdf import read_rdf_individuals
    path = os.path.join(scratch, "g.owl")
    with open(path, "w") as f:
        f.write(RDF_XML)
    got = {(r.s, r.p, r.o.kind, r.o.lex, r.o.datatype, r.o.lang)
           for r in read_rdf_individuals(spark, path, prefixes={"http://example.org/di#": "di:"})
           .collect()}
    assert got == {
        ("di:A", "rdf:type", "iri", "di:brewery", None, None),
        ("di:A", "di:companyName", "literal", "Alpha Brew", None, "en"),
        ("di:A", "di:companyName", "literal", "Alpha Brauerei", None, "de"),
        ("di:A", "di:foundingYear", "literal", "1901", "xsd:gYear", None),
        ("di:A", "di:founderName", "literal", "", None, "en"),
        ("di:B", "di:numberOfEmployees", "literal", "330.0", "xsd:decimal", None),
        ("di:B", "di:hasHeadquartersInCity", "iri", "di:X", None, None),
    }
