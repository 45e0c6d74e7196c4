"""Popularity of languages over the fact table.

``Nums`` is either the sum of views (``measure='views'``) or the number of
distinct page-hour rows (``measure='pages'``) of a language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.operators.facts import distinct_facts, in_hours

TOP_LANGUAGES_N = 1000

# Order of the language ranking: most viewed first, then code (null first).
def language_order() -> list:
    return [F.desc("Nums"), F.asc_nulls_first("Language")]


def language_totals(facts: DataFrame, measure: str = "views", first: str | None = None, last: str | None = None) -> DataFrame:
    """One row per language (null its own row) with ``Nums`` over the chosen hours."""
    if measure == "views":
        agg = F.sum("Total_views")
    elif measure == "pages":
        agg = F.count(F.lit(1))
    else:
        raise ValueError("measure must be 'views' or 'pages'")
    return distinct_facts(in_hours(facts, first, last)).groupBy("Language").agg(agg.cast("long").alias("Nums"))


def top_languages(
    facts: DataFrame, n: int = TOP_LANGUAGES_N, measure: str = "views", first: str | None = None, last: str | None = None
) -> DataFrame:
    """Languages by ``Nums`` descending, then code ascending (null first), at most ``n``."""
    return (
        language_totals(facts, measure, first, last)
        .orderBy(*language_order())
        .limit(n)
    )


# Reference SQL, over a table or view named view_facts.
LANGUAGE_TOTALS_SQL = """
SELECT Language, CAST(SUM(Total_views) AS BIGINT) AS Nums
FROM (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts)
GROUP BY Language
"""

LANGUAGE_PAGE_COUNTS_SQL = """
SELECT Language, COUNT(*) AS Nums
FROM (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts)
GROUP BY Language
"""

TOP_LANGUAGES_SQL = LANGUAGE_TOTALS_SQL + "ORDER BY Nums DESC, Language NULLS FIRST LIMIT 1000\n"

TOP_LANGUAGES_FOR_DAY_SQL = """
SELECT Language, CAST(SUM(Total_views) AS BIGINT) AS Nums
FROM (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts
      WHERE Date_time BETWEEN '2012/01/01-00' AND '2012/01/01-23')
GROUP BY Language
ORDER BY Nums DESC, Language NULLS FIRST LIMIT 1000
"""
