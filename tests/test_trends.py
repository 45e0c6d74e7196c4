"""Trending pages, stays on top, page histories and checks against landed dumps, over small made-up tables."""

from pagetally.operators import history, trends
from pagetally.plans import jobs, tables
from pagetally.session import new_database_name, setting

FACT = "Language string, Page string, Total_views long, Date_time string"


def label(hour):
    return f"2012/01/{1 + hour // 24:02d}-{hour % 24:02d}"


def facts(spark, rows):
    return spark.createDataFrame([(lang, page, views, hour if isinstance(hour, str) else label(hour)) for lang, page, views, hour in rows], FACT)


def test_trending_pages_exceed_their_peak_of_the_day_before(spark):
    table = facts(spark, [
        ("en", "Rhythm", 50, 0), ("en", "Rhythm", 50, 24), ("en", "Rhythm", 60, 48),   # at its peak, then 10 above it
        ("en", "New", 7, 24), ("en", "New", 7, 24), ("en", "New", 3, 24),              # a copy, and a second total that adds up
        ("en", "Late", 90, 23), ("en", "Late", 95, 48), (None, "New", 1, 24),          # 25 hours apart: the peak is out of reach
        ("en", "Bad", 1000, "2012/13/01-00"),
    ])
    got = {(r.Date_time, r.Language, r["rank"], r.Page, r.views, r.previous_peak, r.surge) for r in trends.trending_pages(table).collect()}
    assert got == {
        (label(24), "en", 1, "New", 10, 0, 10), (label(24), None, 1, "New", 1, 0, 1),
        (label(48), "en", 1, "Late", 95, 0, 95), (label(48), "en", 2, "Rhythm", 60, 50, 10),
    }
    assert trends.trending_pages(table.limit(0)).collect() == []


def test_stays_end_with_gaps_and_lower_ranks(spark):
    table = facts(spark, [
        ("en", "A", 9, 22), ("en", "A", 9, 23), ("en", "A", 1, 24), ("en", "A", 8, 24), ("en", "B", 5, 24),   # over midnight, twice in hour 24
        ("en", "A", 9, 26), ("en", "B", 10, 26), (None, "A", 1, 22), ("en", "A", 3, "soon"),
    ])
    got = {tuple(r) for r in trends.top_page_stays(table).collect()}
    assert got == {
        ("en", "A", label(22), label(24), 3, 1), ("en", "A", label(26), label(26), 1, 2), ("en", "A", "soon", "soon", 1, 1),
        ("en", "B", label(24), label(24), 1, 2), ("en", "B", label(26), label(26), 1, 1), (None, "A", label(22), label(22), 1, 1),
    }
    one = {(r.first_hour, r.hours) for r in trends.top_page_stays(table, 1).where("Page = 'B'").collect()}
    assert one == {(label(26), 1)}


def test_page_history_is_stored_by_page(spark, tmp):
    table = facts(spark, [("en", "A", 2, 5), ("en", "A", 1, 3), ("en", "A", 1, 3), ("en", "A", 4, 3), (None, "A", 7, 1)] + [("de", f"P{i}", i, 1) for i in range(50)])
    db = tables.ensure_database(spark, new_database_name("t"), f"{tmp}/db")
    first = jobs.page_history_job(spark, table, f"{db}.pages", buckets=4)
    again = jobs.page_history_job(spark, table.union(table), f"{db}.pages", buckets=4)
    assert first != again
    stored = spark.table(f"{db}.pages")
    assert stored.columns == list(history.HISTORY_COLUMNS) and stored.count() == 52
    one = stored.where("Page = 'A'")
    got = {r.Language: (r.first_hour, r.last_hour, r.hours, r.Total_views, [tuple(x) for x in r.history]) for r in one.collect()}
    assert got == {"en": (label(3), label(5), 2, 7, [(label(3), 5), (label(5), 2)]), None: (label(1), label(1), 1, 7, [(label(1), 7)])}
    # Plans name the buckets that they read only where the scan keeps them apart.
    with setting(spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"):
        assert "SelectedBucketsCount: 1 out of 4" in spark.table(f"{db}.pages").where("Page = 'A'")._jdf.queryExecution().executedPlan().toString()


def dump(spark, rows):
    return spark.createDataFrame([(f"pagecounts-20120101-{hour:02d}0000.gz", bytearray(line)) for hour, line in rows], "file_name string, line binary")
