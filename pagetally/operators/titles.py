"""Pages that are stored under several spellings of one title.

Dumps hold titles as they were requested: ``Café_Noir``, ``Caf%C3%A9_Noir`` and
``Caf%c3%a9%20Noir`` are one page.  Escapes are decoded byte by byte, since one
character can take several of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The place before a percent escape.
BEFORE_ESCAPE = "(?=%[0-9A-Fa-f]{2})"


def plain_title(page: Column) -> Column:
    """A title with its percent escapes decoded once and its spaces as underscores.

    A ``%`` without two hexadecimal digits stays, and so does every ``+``.  If the
    decoded bytes are no valid UTF-8, the title is returned as it was.
    """
    pieces = F.split(page, BEFORE_ESCAPE)
    # A string may hold any bytes, so pieces of a character can be joined as text.
    decoded = F.transform(pieces, lambda piece: F.when(
        piece.rlike("^%[0-9A-Fa-f]{2}"), F.concat(F.unhex(F.substring(piece, 2, 2)).cast("string"), F.substring(piece, 4, 1 << 30))
    ).otherwise(piece))
    joined = F.when(page.contains("%"), F.array_join(decoded, "")).otherwise(page)
    return F.when(F.is_valid_utf8(joined), F.replace(joined, F.lit(" "), F.lit("_"))).otherwise(page)


def merge_title_spellings(facts: DataFrame) -> DataFrame:
    """Views per language, title and hour, and the number of ``spellings`` that were merged.

    Identical fact rows count once; different totals of one page-hour and equal
    totals of two spellings all add up.  The fact rows are gathered by title and
    hour once; their copies, then their spellings, are merged there.
    """
    keys = ["Language", "Title", "Date_time"]
    titled = facts.select("Language", plain_title(F.col("Page")).alias("Title"), "Date_time", "Page", "Total_views")
    distinct = titled.repartition(*keys).groupBy(*keys, "Page", "Total_views").agg(F.count(F.lit(1)).alias("copies"))
    spelt = distinct.groupBy(*keys, "Page").agg(F.sum("Total_views").alias("views"))
    return spelt.groupBy(*keys).agg(F.sum("views").alias("Total_views"), F.count(F.lit(1)).alias("spellings"))


# Reference SQL, over a table or view named view_facts.
MERGE_TITLE_SPELLINGS_SQL = """
WITH d AS (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts),
t AS (
  SELECT *, try(decode(list_reduce(list_transform(regexp_extract_all(Page, '%[0-9A-Fa-f]{2}|[^%]+|%'),
    lambda x: CASE WHEN regexp_full_match(x, '%[0-9A-Fa-f]{2}') THEN unhex(x[2:3]) ELSE encode(x) END),
    lambda a, b: a || b))) AS plain
  FROM d)
SELECT Language, coalesce(replace(plain, ' ', '_'), Page) AS Title, Date_time,
       CAST(SUM(Total_views) AS BIGINT) AS Total_views, COUNT(DISTINCT Page) AS spellings
FROM t GROUP BY 1, 2, 3
"""
