"""Hour-over-hour change of a page's views.

The two hours are selected by filters on ``Date_time`` (partition pruning on
the fact table), then joined on (Language, Page).  A page-hour with two
different totals pairs with each total of the other hour.  Rows with a null
language are left out of the comparison.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions import next_hour_label, padded_hour
from pagetally.operators.facts import in_hours, with_label_value
from pagetally.schemas import CHANGE_COLUMNS

TOP_MOVERS_N = 100

# Order of the movers report: largest change first, then language and page.
def movers_order() -> list:
    return [F.desc("Change"), F.asc("Language"), F.asc("Page")]


def hourly_change(
    facts: DataFrame, before: str, after: str, absolute: bool = False, missing: str = "skip"
) -> DataFrame:
    """Change = after total minus before total, per page seen in both hours.

    Hours may omit zero padding.  ``absolute=True`` gives the size of the
    change.  ``missing='zero'`` also keeps pages seen in one hour only,
    counting the other side as zero views.

    Only the two hours are read (partition filters on the fact table).  One
    aggregation per (Language, Page) gathers the distinct totals of each
    hour, so identical reloads collapse and the pairing costs one shuffle; a
    page-hour with two different totals pairs with each total of the other
    hour, as a join of the distinct rows would.
    """
    if missing not in ("skip", "zero"):
        raise ValueError("missing must be 'skip' or 'zero'")
    before, after = padded_hour(before), padded_hour(after)
    rows = facts.where(F.col("Date_time").isin(before, after) & F.col("Language").isNotNull())
    hour = F.col("Date_time")
    grouped = rows.groupBy("Language", "Page").agg(
        F.collect_set(F.when(hour == before, F.col("Total_views"))).alias("befores"),
        F.collect_set(F.when(hour == after, F.col("Total_views"))).alias("afters"),
    )
    if missing == "skip":
        grouped = grouped.where((F.size("befores") > 0) & (F.size("afters") > 0))
    else:
        zero = F.array(F.lit(0).cast("long"))
        grouped = grouped.select(
            "Language",
            "Page",
            F.when(F.size("befores") > 0, F.col("befores")).otherwise(zero).alias("befores"),
            F.when(F.size("afters") > 0, F.col("afters")).otherwise(zero).alias("afters"),
        )
    pairs = grouped.select("Language", "Page", F.explode("afters").alias("a"), "befores").select(
        "Language", "Page", "a", F.explode("befores").alias("b")
    )
    delta = F.col("a") - F.col("b")
    if absolute:
        delta = F.abs(delta)
    return pairs.select("Page", "Language", delta.alias("Change"))


def top_movers(facts: DataFrame, before: str, after: str, n: int = TOP_MOVERS_N) -> DataFrame:
    """The ``n`` largest changes from ``before`` to ``after``, largest first.

    Ties are ordered by language then page.  Spark plans this as a
    ``TakeOrderedAndProject``: each task keeps its own top ``n``.
    """
    return hourly_change(facts, before, after).orderBy(*movers_order()).limit(n).select(*CHANGE_COLUMNS)


def _hour_before(label: str) -> str:
    """``2012/1/2-0`` -> ``2012/01/01-23``."""
    return (datetime.strptime(padded_hour(label), "%Y/%m/%d-%H") - timedelta(hours=1)).strftime("%Y/%m/%d-%H")


def top_movers_every_hour(
    facts: DataFrame, n: int = TOP_MOVERS_N, first: str | None = None, last: str | None = None
) -> DataFrame:
    """For every hour with data in the hour before it, the ``n`` pages that rose most.

    With ``first`` and ``last``, only the hours of [first, last] are
    reported, and only the rows of the hour before ``first`` through ``last``
    are read (partition filters on the fact table): the hour before ``first``
    then finds no partner as an "after" hour, nor does the hour after
    ``last`` as a "before" hour, so no other hour is reported.

    Each fact row stands for its page twice: as an "after" total of its own
    hour and as a "before" total of the next clock hour.  One aggregation per
    (Language, Page, hour) then gathers the distinct totals of both sides, so
    identical reloads collapse and the pairing needs a single shuffle, with
    map-side combining, instead of a distinct and a self-join on each side.
    A group holds only the few totals of one page in two hours.  A gap in the
    data pairs nothing rather than the wrong hours.  The per-hour ranking is
    trimmed to ``n`` in every task before its shuffle.
    """
    if first is not None or last is not None:
        facts = in_hours(facts, _hour_before(first) if first is not None else None, last)
    rows = facts.where(F.col("Language").isNotNull() & F.col("Page").isNotNull() & F.col("Date_time").isNotNull())
    rows = with_label_value(rows, next_hour_label(F.col("Date_time")), "next_hour")
    sides = rows.select(
        "Language",
        "Page",
        "Total_views",
        F.explode(
            F.array(
                F.struct(F.col("Date_time").alias("hour"), F.lit(True).alias("after")),
                F.struct(F.col("next_hour").alias("hour"), F.lit(False).alias("after")),
            )
        ).alias("side"),
    )
    grouped = sides.groupBy("Language", "Page", F.col("side.hour").alias("Date_time")).agg(
        F.collect_set(F.when(F.col("side.after"), F.col("Total_views"))).alias("afters"),
        F.collect_set(F.when(~F.col("side.after"), F.col("Total_views"))).alias("befores"),
    )
    pairs = (
        grouped.where((F.size("afters") > 0) & (F.size("befores") > 0))
        .select("Date_time", "Page", "Language", F.explode("afters").alias("after"), "befores")
        .select("Date_time", "Page", "Language", "after", F.explode("befores").alias("before"))
        .select("Date_time", "Page", "Language", (F.col("after") - F.col("before")).alias("Change"))
    )
    order = Window.partitionBy("Date_time").orderBy(F.desc("Change"), F.asc("Language"), F.asc("Page"))
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("Date_time", F.col("rank").cast("long").alias("rank"), "Page", "Language", "Change")
    )


# Reference SQL, over a table or view named view_facts.
_PAIRS = """
WITH d AS (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts WHERE Language IS NOT NULL),
b AS (SELECT Language, Page, Total_views FROM d WHERE Date_time = '2012/01/01-00'),
a AS (SELECT Language, Page, Total_views FROM d WHERE Date_time = '2012/01/01-01')
"""

HOURLY_CHANGE_SQL = _PAIRS + """
SELECT a.Page, a.Language, a.Total_views - b.Total_views AS Change
FROM b JOIN a ON a.Language = b.Language AND a.Page = b.Page
"""

HOURLY_CHANGE_ABSOLUTE_SQL = _PAIRS + """
SELECT a.Page, a.Language, abs(a.Total_views - b.Total_views) AS Change
FROM b JOIN a ON a.Language = b.Language AND a.Page = b.Page
"""

HOURLY_CHANGE_MISSING_ZERO_SQL = _PAIRS + """
SELECT coalesce(a.Page, b.Page) AS Page, coalesce(a.Language, b.Language) AS Language,
       coalesce(a.Total_views, 0) - coalesce(b.Total_views, 0) AS Change
FROM b FULL OUTER JOIN a ON a.Language = b.Language AND a.Page = b.Page
"""

TOP_MOVERS_SQL = HOURLY_CHANGE_SQL + "ORDER BY Change DESC, Language, Page LIMIT 100\n"

TOP_MOVERS_EVERY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts WHERE Language IS NOT NULL),
p AS (
  SELECT a.Date_time, a.Page, a.Language, a.Total_views - b.Total_views AS Change
  FROM d b JOIN d a ON a.Language = b.Language AND a.Page = b.Page
   AND a.Date_time = strftime(strptime(b.Date_time, '%Y/%m/%d-%H') + INTERVAL 1 HOUR, '%Y/%m/%d-%H')
)
SELECT Date_time, rank, Page, Language, Change FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY Date_time ORDER BY Change DESC, Language, Page) AS BIGINT) AS rank
  FROM p)
WHERE rank <= 100
"""

TOP_MOVERS_FOR_HOURS_SQL = f"""
SELECT Date_time, rank, Page, Language, Change FROM ({TOP_MOVERS_EVERY_HOUR_SQL})
WHERE Date_time BETWEEN '2012/01/02-00' AND '2012/01/02-23'
"""
