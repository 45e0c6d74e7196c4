import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from pagetally.llm import lines
from pagetally.llm.lines import drop_recurring_lines

BOILERPLATE = "Read more stories like this one on our front page every single morning"


def cleaned(docs):
    return {r.doc_id: (r.text, r.dropped_lines) for r in drop_recurring_lines(docs).collect()}


def test_recurring_templates_stay_only_in_their_first_document(spark):
    rows = [
        (1, f"A first text of its own.\n{BOILERPLATE}\nPage 1 of 20 printed on 2011-05-06 by the library desk"),
        (2, f"{BOILERPLATE}\nA second text.\n\n{BOILERPLATE}"),
        (3, "Page 7 of 31 printed on 2012-01-02 by the library desk\nA third text."),
        (4, BOILERPLATE.replace("stories", "letters")),  # one word differs
        (5, BOILERPLATE.replace("Read more", "See all")),  # other leading words
        (6, "Yes.\nA sixth text."),
        (7, "Yes.\nA seventh text."),  # alike by chance
    ]
    found = cleaned(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found == {
        1: (rows[0][1], 0), 2: ("A second text.\n", 2), 3: ("A third text.", 1), 4: ("", 1),
        5: (rows[4][1], 0), 6: (rows[5][1], 0), 7: (rows[6][1], 0),
    }


def test_short_lines_recur_once_they_repeat_enough(spark):
    docs = spark.createDataFrame([(i, f"All rights reserved.\n{'word ' * i}end") for i in range(6)], "doc_id long, text string")
    assert [cleaned(docs)[i][1] for i in range(6)] == [0, 1, 1, 1, 1, 1]
    assert sum(x[1] for x in cleaned(docs.limit(4)).values()) == 0


def test_odd_documents(spark, odd_docs):
    found = drop_recurring_lines(odd_docs.withColumn("dropped_lines", odd_docs["length"]))
    assert found.columns == [*odd_docs.columns, "dropped_lines"]
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert {r.doc_id: r.text for r in found.collect()} == texts
    assert drop_recurring_lines(odd_docs.where("false")).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, BOILERPLATE), (1, BOILERPLATE), (None, BOILERPLATE), (2, BOILERPLATE), (2, None)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.dropped_lines) for r in found) == [
        (0, BOILERPLATE, 0), (1, BOILERPLATE, 0), (1, BOILERPLATE, 0), (2, "", 0), (2, "", 1)]


def test_figures_are_no_template(spark):
    """Rows of numbers, years and prices stay unless they are the same."""
    rows = [(i, f"{' '.join(str(i * 37 + k) for k in range(10))}\n{1990 + i}\nRevenue {i}00\n1 2 3 4 5 6 7 8 9 10") for i in range(15)]
    found = cleaned(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found == {i: (text if i == 0 else text.rpartition("\n")[0], int(i > 0)) for i, text in rows}


def test_several_words_may_vary(spark):
    long = "The weekly letter from {} is sent to all readers in {} and may be shared with friends of {} at any time"
    names = ["Alice", "Bob", "Carol", "Dave", "Erin"]
    rows = [(i, f"Posted by {name} in {name}ville\n{long.format(name, name + 'ton', name + 'a')}\n{name} wrote this.") for i, name in enumerate(names)]
    found = cleaned(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found == {i: (text if i == 0 else text.rpartition("\n")[2], 2 * (i > 0)) for i, text in rows}


def test_the_first_of_linked_lines_stays(spark):
    """The third line is like the second, which is like the first."""
    words = "one two three four five six seven eight nine ten".split()
    rows = [(i, " ".join(words[: 10 - 3 * i] + [w + "x" for w in words[10 - 3 * i :]])) for i in range(3)]
    assert cleaned(spark.createDataFrame(rows, "doc_id long, text string")) == {0: (rows[0][1], 0), 1: ("", 1), 2: ("", 1)}


def plain_words(line):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", line.translate({c: c + 32 for c in range(65, 91)})) if w]


def alike(a, b):
    """Two lines of one leaf, compared word by word."""
    a, b = plain_words(a), plain_words(b)
    if a == b:
        return True
    fixed = [[not re.search("[0-9]", w) for w in words] for words in (a, b)]
    if len(a) != len(b) or len(a) < 3 or any(sum(f) < 2 or 2 * sum(f) < len(a) for f in fixed):
        return False
    if any(fixed[0][i] != fixed[1][i] or fixed[0][i] and a[i] != b[i] for i in (0, 1)):
        return False
    equal = sum(x and y and v == w for x, y, v, w in zip(*fixed, a, b))
    return equal >= 2 and 2 * equal >= len(a) and equal >= 0.6 * sum(x or y for x, y in zip(*fixed))


def made_lines(count, seed):
    """Made-up lines of 10 to 24 words in one leaf for each length: some unlike all others, some with several words changed."""
    random_ = random.Random(seed)
    bases = [["see", "also"] + [f"w{chr(97 + random_.randrange(26))}{chr(97 + random_.randrange(26))}" for _ in range(random_.randrange(8, 23))] for _ in range(count // 4)]
    rows = []
    for _ in range(count):
        words = list(random_.choice(bases))
        for i in random_.sample(range(2, len(words)), random_.randrange(len(words) // 2)):
            words[i] = random_.choice(["7", "x" + str(random_.random()), "y" + "".join(random_.choices("abcdef", k=5))])
        rows.append(" ".join(words))
    return rows


@pytest.mark.parametrize("small, large", [(64, 100_000), (0, 100_000), (0, 0)])
def test_dropped_lines_are_those_that_comparing_all_lines_finds(spark, monkeypatch, small, large):
    monkeypatch.setattr(lines, "SMALL_LEAF", small)
    monkeypatch.setattr(lines, "LARGE_LEAF", large)
    made = made_lines(160, 3)
    found = cleaned(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    expected = [any(alike(made[i], made[j]) for j in range(i)) for i in range(len(made))]
    assert [found[i][1] for i in range(len(made))] == expected and 40 < sum(expected) < 150


@pytest.mark.parametrize("small, large", [(64, 100_000), (0, 100_000), (0, 0)])
def test_short_templates_recur_whatever_the_size_of_their_leaf(spark, monkeypatch, small, large):
    """The second and third line are like the first, but share different words with it."""
    monkeypatch.setattr(lines, "SMALL_LEAF", small)
    monkeypatch.setattr(lines, "LARGE_LEAF", large)
    rows = [(0, "see also red green blue"), (1, "see also red white black"), (2, "see also pink brown blue")]
    found = cleaned(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found == {0: (rows[0][1], 0), 1: ("", 1), 2: ("", 1)}
    # Made-up lines of 5 to 9 words in one leaf for each length.
    random_ = random.Random(5)
    made = [" ".join(["see", "also", *random_.choices("abcd", k=3 + i % 5)]) for i in range(120)]
    found = cleaned(spark.createDataFrame([(i // 2, made[i] + "\n" + made[i + 1]) for i in range(0, 120, 2)], "doc_id long, text string"))
    docs = [{j // 2 for j in range(120) if alike(line, made[j])} - {made.index(line) // 2} for line in made]
    recurs = [len(docs[i]) * len(made[i].split()) >= 10 for i in range(120)]
    goes = [any(recurs[j] and alike(made[i], made[j]) for j in range(i // 2 * 2)) for i in range(120)]
    assert [found[i][1] for i in range(60)] == [goes[2 * i] + goes[2 * i + 1] for i in range(60)]


def test_variable_words_may_stand_anywhere(spark):
    """One word varies in each fifth of the line."""
    words = "the quick letter of this week goes out to all our readers at home and abroad with best wishes from the team".split()
    rows = [(i, " ".join(f"{w}q{'abcdefghijkl'[i]}" if at in (3, 7, 11, 15, 19) else w for at, w in enumerate(words))) for i in range(12)]
    assert cleaned(spark.createDataFrame(rows, "doc_id long, text string")) == {i: (text if not i else "", int(i > 0)) for i, text in rows}


def test_unlike_lines_of_one_leaf_cost_in_proportion():
    def rounds(count):
        random_ = np.random.default_rng(1)
        words = pa.array([bytes(row) for row in random_.integers(1, 255, (count, 20), dtype=np.uint8)], pa.binary())
        ids = np.arange(count)
        start = time.process_time()
        found, _ = lines.recurring_in_places(np.zeros(count, np.int64), ids, ids, words, 10)
        assert not len(found)
        return time.process_time() - start

    rounds(1000)
    assert rounds(32_000) < 16 * max(rounds(8000), 0.02)


def test_column_names_with_dots(spark):
    docs = spark.createDataFrame([(1, "a", BOILERPLATE), (2, "b", BOILERPLATE)], "doc_id long, `a.b` string, text string")
    found = drop_recurring_lines(docs)
    assert found.columns == ["doc_id", "a.b", "text", "dropped_lines"]
    assert sorted(tuple(r) for r in found.collect()) == [(1, "a", BOILERPLATE, 0), (2, "b", "", 1)]
