"""Reading the per-resource records of an RDF/XML file as triples.

Spark's XML source reads each resource element (``owl:NamedIndividual``,
``rdf:Description`` ...) as one row: attributes become ``_``-prefixed
columns and every child property element a column, an array when it repeats.
This module turns such rows into the triple table ``(s, p, o)`` with the term
struct used throughout the package.  It reads the flat record layout such
files use for individuals; nested resource descriptions are not expanded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Standard namespaces and the compact prefixes used in triple tables.
STANDARD_PREFIXES = {
    "http://www.w3.org/1999/02/22-rdf-syntax-ns#": "rdf:",
    "http://www.w3.org/2000/01/rdf-schema#": "rdfs:",
    "http://www.w3.org/2002/07/owl#": "owl:",
    "http://www.w3.org/2001/XMLSchema#": "xsd:",
}

_SUBJECT_ATTRS = {"_rdf:about", "_rdf:nodeID", "_rdf:ID"}


def _compact(col: Column, prefixes: Mapping[str, str]) -> Column:
    out = col
    for ns, prefix in prefixes.items():
        out = F.when(out.startswith(ns), F.concat(F.lit(prefix), F.substring(out, len(ns) + 1,
                                                                          1 << 30))).otherwise(out)
    return out


def _term(element: Column, dtype: T.DataType, prefixes: Mapping[str, str]) -> Column:
    """One property element (text or struct of attributes) as a term."""
    null = F.lit(None).cast("string")
    if not isinstance(dtype, T.StructType):
        return F.struct(F.lit("literal").alias("kind"), element.cast("string").alias("lex"),
                        null.alias("datatype"), null.alias("lang"))
    names = set(dtype.fieldNames())

    def field(n):
        return element[n] if n in names else null

    resource, node = field("_rdf:resource"), field("_rdf:nodeID")
    kind = (F.when(resource.isNotNull(), F.lit("iri"))
            .when(node.isNotNull(), F.lit("bnode")).otherwise(F.lit("literal")))
    lex = (F.when(resource.isNotNull(), _compact(resource, prefixes))
           .when(node.isNotNull(), node)
           # an element with attributes but no text is an empty literal
           .otherwise(F.coalesce(field("_VALUE").cast("string"), F.lit(""))))
    is_lit = resource.isNull() & node.isNull()
    return F.when(element.isNotNull(), F.struct(
        kind.alias("kind"), lex.alias("lex"),
        F.when(is_lit, _compact(field("_rdf:datatype"), prefixes)).alias("datatype"),
        F.when(is_lit, field("_xml:lang")).alias("lang")))


def _term_of(dtype: T.DataType, prefixes: Mapping[str, str]):
    """A one-argument function for ``transform`` (PySpark counts the
    arguments of the function it is given)."""
    def fn(element):
        return _term(element, dtype, prefixes)
    return fn


def _statement_of(predicate: str):
    def fn(term):
        return F.struct(F.lit(predicate).alias("p"), term.alias("o"))
    return fn


def records_to_triples(rows: DataFrame, prefixes: Mapping[str, str] | None = None) -> DataFrame:
    """Turns rows of resource records into ``(s, p, o)`` triples."""
    pre = {**STANDARD_PREFIXES, **(prefixes or {})}
    fields = {f.name: f.dataType for f in rows.schema.fields}
    if "_rdf:about" in fields:
        subject = _compact(F.col("`_rdf:about`"), pre)
    else:
        subject = F.lit(None).cast("string")
    if "_rdf:nodeID" in fields:
        subject = F.coalesce(subject, F.concat(F.lit("_:"), F.col("`_rdf:nodeID`")))
    parts = []
    for name, dtype in fields.items():
        if name in _SUBJECT_ATTRS or name.startswith("_"):
            continue
        col = F.col(f"`{name}`")
        if isinstance(dtype, T.ArrayType):
            terms = F.transform(col, _term_of(dtype.elementType, pre))
        else:
            terms = F.array(_term(col, dtype, pre))
        parts.append(F.transform(F.coalesce(terms, F.array()), _statement_of(name)))
    if not parts:
        return rows.sparkSession.createDataFrame(
            [], "s string, p string, o struct<kind:string,lex:string,datatype:string,lang:string>")
    stmts = rows.select(subject.alias("s"), F.explode(F.flatten(F.array(*parts))).alias("st"))
    return (stmts.filter(F.col("st.o").isNotNull() & F.col("s").isNotNull())
            .select("s", "st.p", "st.o"))


def read_rdf_individuals(spark: SparkSession, path: str,
                         row_tags: Sequence[str] = ("owl:NamedIndividual", "rdf:Description"),
                         prefixes: Mapping[str, str] | None = None) -> DataFrame:
    """Reads the resource records of RDF/XML files as a set of triples.

    Values are read as text (no type inference), so lexical forms such as
    ``330.0`` are kept exactly; empty literals stay empty strings.
    """
    out = None
    for tag in row_tags:
        rows = (spark.read.format("xml").option("rowTag", tag).option("inferSchema", False)
                .load(path))
        if not rows.columns or rows.schema.fieldNames() == ["_corrupt_record"]:
            continue
        triples = records_to_triples(rows, prefixes)
        out = triples if out is None else out.unionByName(triples)
    if out is None:
        return spark.createDataFrame(
            [], "s string, p string, o struct<kind:string,lex:string,datatype:string,lang:string>")
    return out.distinct()
