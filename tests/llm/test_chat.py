from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetally.llm.chat import END, SAYS, TURN, escape, format_conversations, read_windows, unescape
from pagetally.llm.queries import formatted_conversations
from tests.llm.conftest import ODD_TEXTS

SCHEMA = "conv_id long, turn long, role string, text string, window string, start int"
#: Made up: texts that hold the template's own marks, whole, cut and escaped.
MARKED = [TURN, SAYS, END, "<", "|turn|>", "\\", "\\\\<|", "<\\|end|>", f"a{END}{TURN}assistant{SAYS}b\n", "ends with <", "\\### Assistant: </turn> ok"]


def conversations():
    """Made-up chats: with and without a system turn, with odd texts and marks, a very long one, and one with repeated and missing numbers."""
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(MARKED)]
    rows += [(2, i, "system" if not i else "assistant" if i % 2 else "user", text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, i, "system" if not i else "assistant" if i % 2 else "user", f"turn {i} says é") for i in range(700)]
    rows += [(4, 1, "user", "a"), (4, 1, "user", "a"), (4, None, "assistant", "first"), (4, 2, None, "b"), (None, 0, "assistant", "alone")]
    return rows


def in_order(rows):
    chats = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[conv].append((role or "", text or ""))
    return chats


def test_escaping_is_reversible(spark):
    texts = spark.createDataFrame([(t,) for t in MARKED + ODD_TEXTS], "text string").select("text", escape(F.col("text")).alias("escaped"))
    for row in texts.select("*", unescape(F.col("escaped")).alias("back")).collect():
        assert row.back == row.text and "<|" not in (row.escaped or "")


@pytest.mark.parametrize("budget", [1, 40, 400, 1 << 40])
def test_windows_hold_every_turn_and_target_once(spark, budget):
    rows = conversations()
    frame = spark.createDataFrame([(*r, "w", 1) for r in rows], SCHEMA)
    windows = format_conversations(frame, budget)
    found = defaultdict(list)
    for r in read_windows(windows).collect():
        found[r.conv_id].append(r)
    sizes = {(r.conv_id, r.window): (r.repeated, r.text.count(TURN)) for r in windows.collect()}
    for conv, turns in in_order(rows).items():
        parts = sorted(found.pop(conv), key=lambda r: r.window)
        assert [tuple(t) for r in parts for t in r.turns] == turns
        assert [t for r in parts for t in r.targets] == [text for role, text in turns if role == "assistant"]
        for r in parts[1:]:
            # The system turn stays in every window; what comes before the new turns are the last ones of the window before.
            assert turns[0][0] != "system" or r.text.startswith(TURN + "system" + SAYS)
    assert not found
    if budget == 400:
        long = {w: s for (c, w), s in sizes.items() if c == 3}
        # Each turn takes 4 words and 4 marks: up to 25 new ones begin within 200 tokens, and 12 fit into 100.
        assert len(long) > 20 and all(1 <= repeated <= 13 and n - repeated <= 26 for w, (repeated, n) in long.items() if w)


def test_sums_of_the_windows(spark):
    import hashlib

    rows = [(-7, 0, "user", MARKED[-1]), (-7, 1, "assistant", MARKED[-1]), (5, 0, "user", None)]
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    turns = f"user\n{MARKED[-1]}\nassistant\n{MARKED[-1]}\n"
    assert (got[-7].n_turns, got[-7].turns_sha256) == (2, hashlib.sha256(turns.encode()).hexdigest())
    assert (got[-7].loss_chars, got[-7].loss_sha256) == (len(MARKED[-1]), hashlib.sha256(MARKED[-1].encode()).hexdigest())
    assert (got[5].n_turns, got[5].loss_chars, got[5].loss_sha256) == (1, 0, hashlib.sha256(b"").hexdigest())
    assert formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
