"""A/B test of a search feature: contingency counts, rank test and chi-square test.

Users with an odd ``uid`` saw the new search (cohort 'new'), even ones the
old (cohort 'old'). Every stored row counts, repeats included. Each analysis
runs for two populations: everyone ('all') and instructors only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.operators import hypothesis as H
from lakelab.sources.tables import read_table

POPULATIONS = ["all", "instructors"]
COHORTS = ["new", "old"]


def with_cohort(searches: DataFrame) -> DataFrame:
    return searches.withColumn("cohort", F.when(F.pmod(F.col("uid"), F.lit(2)) == 1, F.lit("new"))
                               .otherwise(F.lit("old")))


def with_population(searches: DataFrame) -> DataFrame:
    """Each row once under 'all' and, for instructors, once more under 'instructors'."""
    pops = F.when(F.col("is_instructor") == F.lit(True), F.array(F.lit("all"), F.lit("instructors"))) \
        .otherwise(F.array(F.lit("all")))
    return searches.withColumn("population", F.explode(pops))


def ab_contingency_table(searches: DataFrame) -> DataFrame:
    """Searched (> 0) and never (= 0) counts per population and cohort; every cell present."""
    rows = with_population(with_cohort(searches))
    counts = rows.groupBy("population", "cohort").agg(
        F.count_if(F.col("search_count") > 0).alias("searched"),
        F.count_if(F.col("search_count") == 0).alias("never"))
    spark = searches.sparkSession
    grid = spark.createDataFrame([(p, c) for p in POPULATIONS for c in COHORTS], "population string, cohort string")
    return grid.join(counts, ["population", "cohort"], "left").select(
        "population", "cohort", F.coalesce("searched", F.lit(0)).cast("long").alias("searched"),
        F.coalesce("never", F.lit(0)).cast("long").alias("never"))


AB_CONTINGENCY_TABLE_SQL = """
WITH r AS (SELECT CASE WHEN uid % 2 <> 0 THEN 'new' ELSE 'old' END AS cohort, is_instructor, search_count
           FROM searches),
p AS (SELECT 'all' AS population, cohort, search_count FROM r
      UNION ALL SELECT 'instructors', cohort, search_count FROM r WHERE is_instructor),
g AS (SELECT * FROM (VALUES ('all', 'new'), ('all', 'old'), ('instructors', 'new'), ('instructors', 'old'))
      t(population, cohort))
SELECT g.population, g.cohort,
       COUNT(*) FILTER (WHERE p.search_count > 0)::BIGINT AS searched,
       COUNT(*) FILTER (WHERE p.search_count = 0)::BIGINT AS never
FROM g LEFT JOIN p ON g.population = p.population AND g.cohort = p.cohort
GROUP BY 1, 2
"""


def ab_contingency_table_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ab_contingency_table(read_table(spark, base_dir, "searches"))


def ab_report(searches: DataFrame) -> DataFrame:
    """Per population: Mann-Whitney U of logins (new vs old) and chi-square of searched vs never."""
    rows = with_population(with_cohort(searches))
    mw = H.mann_whitney(rows, ["population"], "cohort", "login_count", "new", "old").select(
        "population", F.lit("login_mannwhitney").alias("test"), F.col("u1").alias("statistic"),
        F.col("p").alias("p_value"))
    table = ab_contingency_table(searches).groupBy("population").agg(
        F.sum(F.when(F.col("cohort") == "new", F.col("searched"))).alias("a"),
        F.sum(F.when(F.col("cohort") == "new", F.col("never"))).alias("b"),
        F.sum(F.when(F.col("cohort") == "old", F.col("searched"))).alias("c"),
        F.sum(F.when(F.col("cohort") == "old", F.col("never"))).alias("d"))
    chi = H.chi_square_2x2(table, "a", "b", "c", "d").select(
        "population", F.lit("search_chi2").alias("test"), F.col("chi2").alias("statistic"),
        F.col("p").alias("p_value"))
    grid = searches.sparkSession.createDataFrame([(p,) for p in POPULATIONS], "population string")
    mw = grid.join(mw, "population", "left").withColumn("test", F.lit("login_mannwhitney"))
    return mw.unionByName(chi).select("population", "test", F.col("statistic").cast("double"),
                                      F.col("p_value").cast("double"))


def ab_report_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ab_report(read_table(spark, base_dir, "searches"))
