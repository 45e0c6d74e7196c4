"""Properties of the reports over generated fact rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagetally.functions import padded_hour
from pagetally.operators import change

SCHEMA = "Language string, Page string, Total_views bigint, Date_time string"
HOURS = ["2012/01/01-22", "2012/01/01-23", "2012/01/02-00", "2012/01/02-02"]

fact_rows = st.lists(
    st.tuples(
        st.sampled_from(["en", "de", None, "EN", "zh-min-nan"]),
        st.sampled_from(["A", "B", "Main_Page", "a", "Ä", "x,y"]),
        st.integers(min_value=1, max_value=5),
        st.sampled_from(HOURS),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=fact_rows)
def test_movers_every_hour_equals_brute_force(spark, rows):
    """Every pair of distinct rows one clock hour apart, ranked per hour, computed in plain Python."""
    nxt = {"2012/01/01-22": "2012/01/01-23", "2012/01/01-23": "2012/01/02-00", "2012/01/02-00": "2012/01/02-01"}
    d = {r for r in rows if r[0] is not None}
    pairs = [
        (a[3], a[1], a[0], a[2] - b[2])
        for b in d for a in d
        if a[0] == b[0] and a[1] == b[1] and nxt.get(b[3]) == a[3]
    ]
    want = []
    for hour in sorted({p[0] for p in pairs}):
        ranked = sorted((p for p in pairs if p[0] == hour), key=lambda p: (-p[3], p[2], p[1]))[:3]
        want += [(h, i + 1, page, lang, c) for i, (h, page, lang, c) in enumerate(ranked)]
    got = [tuple(r) for r in change.top_movers_every_hour(spark.createDataFrame(rows, SCHEMA), 3).collect()]
    assert sorted(got) == sorted(want)


@SETTINGS
@given(rows=fact_rows, bounds=st.sampled_from([("2012/1/1-23", "2012/1/2-0"), ("2012/01/01-22", "2012/01/01-23"), ("2012/1/2-1", "2012/1/2-2")]))
def test_movers_for_hours_equal_every_hour_in_the_range(spark, rows, bounds):
    df = spark.createDataFrame(rows, SCHEMA)
    first, last = bounds
    lo, hi = padded_hour(first), padded_hour(last)
    every = [tuple(r) for r in change.top_movers_every_hour(df, 3).collect() if lo <= r.Date_time <= hi]
    ranged = [tuple(r) for r in change.top_movers_every_hour(df, 3, first=first, last=last).collect()]
    assert sorted(ranged) == sorted(every)
