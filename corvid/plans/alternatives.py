"""Dishes without allergens to offer in place of dishes with one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.relational import top_k_per_group
from corvid.operators.similarity import most_similar_sets
from corvid.plans.allergen import TOKEN_PATTERN, tokenize
from corvid.session import cut_lineage
from corvid.sources.tables import read_table

#: Found anywhere in the ingredients, even inside a word, these rule a dish out.
ALLERGEN_STEMS = ["milk", "egg", "pea", "soy", "fish", "mustard", "wheat", "almond", "cashew", "oat", "bread"]


def allergen_free_alternatives(dishes: DataFrame, k: int = 5) -> DataFrame:
    """For every dish with an allergen, the ``k`` dishes without any whose
    ingredient words are most alike, or fewer if fewer share a word.

    Case, order and repetition of ingredients do not matter, and of equally
    similar dishes the smaller file name comes first.  Dishes without an
    ingredient list are neither matched nor offered: nothing is known about them.

    Dishes with the same words are compared once, so popular recipes cost no more
    than rare ones.
    """
    words = F.array_sort(F.array_distinct("tokens"))
    rows = cut_lineage(
        tokenize(dishes.filter("ingredients IS NOT NULL").select("filename", "ingredients"))
        .select("filename", F.lower("ingredients").rlike("|".join(ALLERGEN_STEMS)).alias("unsafe"),
                words.alias("elements"))
        .withColumn("id", F.sha2(F.array_join("elements", ","), 256)))
    unsafe, safe = rows.filter("unsafe"), rows.filter("NOT unsafe AND filename IS NOT NULL")
    alike = most_similar_sets(unsafe.groupBy("id").agg(F.any_value("elements").alias("elements")),
                              safe.groupBy("id").agg(F.any_value("elements").alias("elements"),
                                                     F.min("filename").alias("name")), k)
    # of dishes with the same words, no more than k can be among the best
    offers = top_k_per_group(safe, ["id"], [F.col("filename")], k).select(
        F.col("id").alias("candidate"), F.col("filename").alias("alternative"))
    order = Window.partitionBy("query").orderBy(F.desc("similarity"), "alternative")
    ranked = alike.join(offers, "candidate").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return (unsafe.join(ranked, F.col("id") == F.col("query"))
            .select("filename", "rank", "alternative", "similarity"))


def run_allergen_free_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dish with an allergen, the five most similar dishes without any."""
    return allergen_free_alternatives(read_table(spark, data_dir, "dishes"))


ALLERGEN_FREE_ALTERNATIVES_SQL = f"""
WITH d AS (SELECT filename, regexp_matches(lower(ingredients), '{"|".join(ALLERGEN_STEMS)}') AS unsafe,
                  list_distinct(regexp_extract_all(lower(ingredients), '{TOKEN_PATTERN}')) AS words
           FROM dishes WHERE ingredients IS NOT NULL),
pairs AS (SELECT a.filename, b.filename AS alternative, len(list_intersect(a.words, b.words)) AS shared,
                 len(a.words) + len(b.words) AS total
          FROM d a, d b WHERE a.unsafe AND NOT b.unsafe),
ranked AS (SELECT filename, row_number() OVER (PARTITION BY filename ORDER BY shared / (total - shared) DESC, alternative) AS rank,
                  alternative, shared / (total - shared) AS similarity
           FROM pairs WHERE shared > 0)
SELECT filename, CAST(rank AS INTEGER) AS rank, alternative, similarity FROM ranked WHERE rank <= 5
"""
