"""Cleaning of dump lines, checked against a plain-Python version of the same rules."""

import random

from pyspark.sql import Row

from pagetally.operators import clean, facts

FILE = "pagecounts-20120101-000000.gz"


def lines_df(spark, rows):
    return spark.createDataFrame([Row(file_name=f, line=bytearray(b)) for f, b in rows], "file_name string, line binary")


def python_clean(file_name, raw, words=("Special", "User", "File")):
    """The cleaning rules written out in plain Python: the brute-force version."""
    import re

    m = re.fullmatch(r"pagecounts-(\d{4})(\d{2})(\d{2})-(\d{2})\d{4}(\.gz)?", file_name)
    if not m:
        return None, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    toks = text.split()
    if len(toks) != 4:
        return "malformed", None
    project, title, views, size = toks
    if any(w in title for w in words):
        return "excluded", None

    def ok(t):
        return re.fullmatch(r"-?[0-9]+", t) is not None and -(2**63) <= int(t) < 2**63

    if not (ok(views) and ok(size)):
        return "bad_count", None
    hour = f"{m[1]}/{m[2]}/{m[3]}-{m[4]}"
    return None, (project.split(".")[0], title, int(views), int(size), hour)


# Odd lines, made up for the test: whitespace of many kinds, bad bytes, bad counts.
ODD = [
    b"en Main_Page 10 100",
    b"en.b Main_Page 5 50",
    b"  de  Berlin\t3   30  ",
    b"fr Special:Random 1 1",
    b"fr Filet_mignon 1 1",
    b"fr user_page 1 1",
    b"fr Spezial:X 1 1",
    b"en User_talk:X 1 1",
    b"en Two\xc2\xa0Words 1 1",
    b"en Ideo\xe3\x80\x80Space 1 1",
    b"en Zero\xe2\x80\x8bWidth 1 1",
    b"en Unit\x1fSep 1 1",
    b"en Replacement\xef\xbf\xbd 1 1",
    b"en bad\xff 1 1",
    b"en overlong\xc0\xaf 1 1",
    b"en surrogate\xed\xa0\x80 1 1",
    b"en truncated\xe3\x80 1 1",
    b"",
    b"en three tokens",
    b"en five tokens here 1",
    b"en x 1.5 1",
    b"en x 1e3 1",
    b"en x NaN 1",
    b"en x - 1",
    b"en x 12a 1",
    b"en x 99999999999999999999 1",
    b"en x 1 99999999999999999999",
    b"en x -3 0",
    b"en x 0 4294967297",
    b".b Empty_code 1 1",
    b"EN Upper 1 1",
    b"zh-min-nan Page 2 2",
    b"en Main_Page 10 100",
]


def test_classify_matches_python(spark):
    rng = random.Random(7)
    rows = [(FILE, b) for b in ODD]
    rows += [("pagecounts-20120102-020001.gz", b) for b in ODD]
    rows += [("projectcounts-20120101-000000", b"en Main_Page 10 100")]
    pieces = [b"en", b"de.b", b"x", b"Special", b"1", b"-2", b"\xff", b" ", b"\t", b"\xc2\xa0", b"1.0", b"File_"]
    for _ in range(300):
        rows.append((FILE, b" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))))
    df = lines_df(spark, rows)

    got_reasons = sorted(
        (r.file_name, bytes(r.line), r.reason) for r in clean.classify_lines(df).collect()
    )
    want_reasons = sorted(
        (f, b, python_clean(f, b)[0]) for f, b in rows if f.startswith("pagecounts")
    )
    assert got_reasons == want_reasons

    got = sorted(tuple(r) for r in clean.clean_pagecounts(df).collect())
    want = sorted(python_clean(f, b)[1] for f, b in rows if python_clean(f, b)[1] is not None)
    assert got == want


def test_outcomes_add_up(spark):
    df = lines_df(spark, [(FILE, b) for b in ODD])
    row = clean.line_outcomes(df).collect()[0]
    assert row.lines == len(ODD)
    assert row.lines == row.invalid_utf8 + row.malformed + row.excluded + row.bad_count + row.kept
    assert row.invalid_utf8 == 4
    assert row.Date_time == "2012/01/01-00"


def test_sum_preserves_views(spark):
    df = lines_df(spark, [(FILE, b) for b in ODD])
    records = clean.clean_pagecounts(df)
    sums = facts.sum_page_views(records)
    assert sums.agg({"Total_views": "sum"}).first()[0] == records.agg({"View_count": "sum"}).first()[0]
    main = {(r.Language, r.Page): r.Total_views for r in sums.collect()}
    assert main[("en", "Main_Page")] == 25
    assert main[("", "Empty_code")] == 1


def test_no_python_in_cleaning_plan(spark):
    df = lines_df(spark, [(FILE, b) for b in ODD])
    plan = clean.clean_pagecounts(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
