"""Reports over small fact tables built in the test, with repeats, ties and null languages."""

from pagetally.operators import change, facts, languages

SCHEMA = "Language string, Page string, Total_views bigint, Date_time string"
H0, H1, H2 = "2012/01/01-00", "2012/01/01-01", "2012/01/01-23"
H3 = "2012/01/02-00"

ROWS = [
    ("en", "A", 5, H0), ("en", "A", 5, H0),          # identical reload
    ("en", "B", 5, H0), ("en", "C", 7, H0),
    ("en", "D", 1, H0), ("en", "D", 3, H0),          # corrected reload: two totals
    (None, "X", 4, H0), (None, "Y", 4, H0),
    ("de", "A", 2, H0),
    ("en", "A", 9, H1), ("en", "B", 1, H1), ("en", "E", 100, H1),
    ("de", "A", 2, H1),
    ("en", "A", 10, H2), ("en", "A", 30, H3),        # a gap at 02..22, then midnight
]


def fact_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def test_distinct_keeps_different_totals(spark):
    got = sorted(facts.distinct_facts(fact_df(spark)).collect(), key=str)
    assert len(got) == len(ROWS) - 1


def test_hourly_change_variants(spark):
    df = fact_df(spark)
    signed = {(r.Language, r.Page): r.Change for r in change.hourly_change(df, H0, H1).collect()}
    assert signed == {("en", "A"): 4, ("en", "B"): -4, ("de", "A"): 0}
    absolute = {(r.Language, r.Page): r.Change for r in change.hourly_change(df, H0, H1, absolute=True).collect()}
    assert absolute[("en", "B")] == 4
    zero = {(r.Language, r.Page): r.Change for r in change.hourly_change(df, H0, H1, missing="zero").collect()}
    assert zero[("en", "E")] == 100 and zero[("en", "C")] == -7
    assert zero[("en", "D")] in (-1, -3)


def test_top_movers_order(spark):
    got = [tuple(r) for r in change.top_movers(fact_df(spark), H0, H1, n=2).collect()]
    assert got == [("A", "en", 4), ("A", "de", 0)]


def test_movers_every_hour_compare_clock_hours_only(spark):
    got = {(r.Date_time, r.Language, r.Page): r.Change for r in change.top_movers_every_hour(fact_df(spark)).collect()}
    assert got[(H1, "en", "A")] == 4
    assert got[(H3, "en", "A")] == 20          # 23:00 to midnight of the next day
    assert all(k[0] != H2 for k in got)        # 01 -> 23 is not one hour


def test_language_totals_and_ranking(spark):
    df = fact_df(spark)
    views = {r.Language: r.Nums for r in languages.language_totals(df).collect()}
    assert views["de"] == 4 and views[None] == 8
    assert views["en"] == 5 + 5 + 7 + 1 + 3 + 9 + 1 + 100 + 10 + 30
    pages = {r.Language: r.Nums for r in languages.language_totals(df, measure="pages").collect()}
    assert pages["de"] == 2
    order = [r.Language for r in languages.top_languages(df).collect()]
    assert order == ["en", None, "de"]


def test_language_hours_add_up_to_totals(spark):
    df = fact_df(spark)
    per_hour = facts.language_hour_totals(df).groupBy("Language").sum("views").collect()
    totals = {r.Language: r.Nums for r in languages.language_totals(df).collect()}
    assert {r[0]: r[1] for r in per_hour} == totals


def test_audits(spark):
    df = fact_df(spark)
    conflicts = [tuple(r) for r in facts.reload_conflicts(df).collect()]
    assert conflicts == [("en", "D", H0, 2, 2, 1, 3)]
    summary = {r.Date_time: r for r in facts.hour_load_summary(df).collect()}
    assert summary[H0].rows == 9 and summary[H0].distinct_rows == 8
    assert summary[H0].pages == 7 and summary[H0].conflicts == 1 and summary[H0].reloaded
    assert not summary[H1].reloaded


def test_missing_fact_hours(spark):
    df = fact_df(spark)
    got = [r.Date_time for r in facts.missing_fact_hours(spark, df, "2012/1/1-0", "2012/1/1-3").collect()]
    assert sorted(got) == ["2012/01/01-02", "2012/01/01-03"]
    assert facts.missing_fact_hours(spark, df, "2012/1/2-0", "2012/1/1-0").count() == 0


def test_hour_span_lists_gaps_and_is_empty_for_no_rows(spark):
    got = [r.Date_time for r in facts.hour_span(fact_df(spark)).collect()]
    assert len(got) == 25 and len(set(got)) == 25
    assert min(got) == H0 and max(got) == H3 and "2012/01/01-12" in got
    assert facts.hour_span(fact_df(spark, [])).count() == 0
    unpadded = fact_df(spark, [("en", "A", 1, "2012/1/1-9"), ("en", "A", 1, "2012/1/1-10")])
    assert sorted(r.Date_time for r in facts.hour_span(unpadded).collect()) == ["2012/01/01-09", "2012/01/01-10"]


def test_movers_for_hours_read_only_the_range_and_the_hour_before(spark, tmp):
    fact_df(spark).write.partitionBy("Date_time").parquet(f"{tmp}/facts")
    table = spark.read.parquet(f"{tmp}/facts")
    ranged = change.top_movers_every_hour(table, first="2012/1/1-1", last="2012/1/1-23")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert "2012/01/01-00" in plan and "2012/01/01-23" in plan
    got = sorted(tuple(r) for r in ranged.collect())
    assert got == [(H1, 1, "A", "en", 4), (H1, 2, "A", "de", 0), (H1, 3, "B", "en", -4)]
