import os

import pytest

from corvid.plans import companies as C
from corvid.plans import kg as K
from corvid.sources.tables import SCHEMAS
from oracle import assert_matches


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(C.run_company_profiles, C.COMPANY_PROFILES_SQL),
                                     (C.run_corporate_groups, C.CORPORATE_GROUPS_SQL)],
                         ids=["company_profiles", "corporate_groups"])
def test_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert assert_matches(job(spark, data_dir), data_dir, sql) > 5


def graph(spark, rows):
    # a leading quote marks text, everything else is an identifier
    term = lambda o: {"kind": "literal", "lex": o[1:]} if o.startswith("'") else {"kind": "iri", "lex": o}
    return spark.createDataFrame([(s, p, term(o)) for s, p, o in rows], SCHEMAS["kg_triples"])


CHAIN = [("di:d", "owl:sameAs", "di:c"), ("di:b", "owl:sameAs", "di:c"), ("di:b", "owl:sameAs", "di:a"),
         ("di:a", "di:companyName", "'Alpha"), ("di:c", "di:companyName", "'ALPHA"), ("di:d", "di:companyName", "'"),
         ("di:d", "rdf:type", "di:brewery"), ("di:c", "di:foundingYear", "'1900"), ("di:b", "di:foundingYear", "' 1899 "),
         ("di:b", "di:foundingYear", "'long ago"), ("di:x", "rdf:type", "di:Coffeehouse"),
         ("di:y", "rdf:type", "di:parentCompany"), ("di:y", "owl:sameAs", "di:z")]


def test_profiles_follow_chains_of_identifiers(spark):
    got = {r.company: tuple(r)[1:] for r in C.company_profiles(graph(spark, CHAIN + CHAIN)).collect()}
    assert got == {"di:a": (4, ["ALPHA", "Alpha"], [1899, 1900], True), "di:x": (1, [], [], False)}


def test_stored_graph_reads_single_predicates(spark, scratch):
    source = graph(spark, CHAIN)
    K.store_graph(source, f"{scratch}/graph")
    back = K.stored_graph(spark, f"{scratch}/graph")
    assert sorted(map(str, back.collect())) == sorted(map(str, source.collect()))
    plan = back.filter("p = 'owl:sameAs'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(p" in plan
    with pytest.raises(Exception, match="already exists"):
        K.store_graph(source, f"{scratch}/graph")


def test_groups_with_chains_circles_and_aliases(spark):
    rows = [("di:b", "di:hasParentCompany", "di:a"), ("di:b2", "owl:sameAs", "di:b"), ("di:b2", "di:hasSubsidiary", "di:c"),
            ("di:c", "di:isParentCompanyof", "di:a"), ("di:b", "di:hasSubsidiary", "di:b2"), ("di:p", "di:hasSubsidiary", "di:a"),
            ("di:b", "di:numberOfEmployees", "'330.0"), ("di:b2", "di:numberOfEmployees", "'400"),
            ("di:c", "di:numberOfEmployees", "'many"), ("di:p", "di:numberOfEmployees", "'5")]
    got = {r.owner: tuple(r)[1:] for r in C.corporate_groups(graph(spark, rows + rows[:2])).collect()}
    assert got == {"di:p": (1, 3, 3, 405.0, True), "di:a": (1, 2, 2, 400.0, False),
                   "di:b": (1, 2, 2, 400.0, False), "di:c": (1, 2, 2, 400.0, False)}
    assert C.corporate_groups(graph(spark, CHAIN)).count() == 0
