"""Conversations as training texts: marked turns in windows of limited length, with a loss mask.

A turn is written as ``<|turn|>role<|says|>text<|end|>``.  Inside roles and texts a
backslash is doubled and ``<|`` becomes ``<\\|``, so a text that holds a mark can't be
taken for one, and the original comes back exactly.

A long conversation is cut between turns into several windows.  Each later window
begins with the system turn and the last turns before it, for context.  Only the
assistant's texts are under the loss mask, and each of them only in the window where
it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens that the marks and the role of a turn take.
MARK_TOKENS = 4
#: Turns of a conversation whose tokens are added up together, so that a very long one is dealt to many tasks.
TURNS_AT_ONCE = 256
#: A run of letters, a digit, or any other visible character.
TOKEN_PATTERN = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]"


def token_estimate(text: Column) -> Column:
    """About how many tokens a text takes."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _placed(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation and the tokens from its beginning to their ``start`` and ``end``."""
    turns = turns.withColumn("block", F.floor(F.col("turn") / TURNS_AT_ONCE))
    ahead = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*ahead)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("turns")).select(
        F.col("conv_id").alias("of"), F.col("block").alias("at"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("tokens", "turns")],
    )
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    summed = turns.withColumns({"place": F.row_number().over(within) - 1, "end": F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0))})
    placed = summed.join(blocks, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("block").eqNullSafe(F.col("at")))
    end = F.col("tokens_before") + F.col("end")
    return placed.select("conv_id", "role", "text", (F.col("turns_before") + F.col("place")).alias("place"), (end - F.col("tokens")).alias("start"), end.alias("end"))


def format_conversations(turns: DataFrame, budget: int = 1024, tokens: Column | None = None) -> DataFrame:
    """Windows of about ``budget`` tokens from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``text``, ``loss`` (start
    and length in characters of each stretch under the mask) and ``repeated``, the
    number of turns at the beginning that an earlier window has as well.

    The new turns of a window begin within half the budget, and up to a quarter
    goes to the turns repeated before them.  So the budget is kept unless the
    system turn and the last turn take more than the remaining quarter; a turn is
    never cut.  ``tokens`` is the length of a text, by default `token_estimate`.

    Rows without a text, role or conversation count as having an empty one, or as
    one conversation of their own.  Turns without a number come first.  Rows that
    repeat a number all stay, in order of role and text.
    """
    span, history = max(1, budget // 2), budget // 4
    size = F.coalesce(token_estimate(F.col("text")) if tokens is None else tokens, F.lit(0)) + MARK_TOKENS
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), size.cast("long").alias("tokens"))
    placed = _placed(rows).withColumn("window", F.floor(F.col("start") / span))
    # A window goes on until the next one's first turn.
    placed = placed.withColumn("next", F.max("end").over(Window.partitionBy("conv_id", "window")))
    is_system = (F.col("place") == 0) & (F.col("role") == "system")
    following = F.floor(F.col("next") / span)
    # The last window of a conversation may end within its own stretch.
    in_next = ~is_system & (following > F.col("window")) & (F.col("next") - F.col("start") <= history)
    new = F.struct("window", F.lit(False).alias("repeated"))
    again = F.struct(following.alias("window"), F.lit(True).alias("repeated"))
    shown = placed.withColumn("in", F.explode(F.when(in_next, F.array(new, again)).otherwise(F.array(new))))
    last = placed.groupBy(F.col("conv_id").alias("of")).agg(F.max("window").alias("last"))
    systems = placed.where(is_system).join(last, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("last") > 0))
    systems = systems.withColumn("in", F.explode(F.transform(F.sequence(F.lit(1).cast("long"), "last"), lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated")))))
    columns = ["conv_id", "in.window", "in.repeated", "place", "role", "text"]
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    parts = shown.select(*columns).union(systems.select(*columns)).select(
        "conv_id", "window", "repeated", "place", (F.col("role") == "assistant").alias("target"), head.alias("head"), escape(F.col("text")).alias("said"))
    by_place = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("said") + len(END)
    parts = parts.withColumn("start", F.coalesce(F.sum(length).over(by_place), F.lit(0)) + F.length("head"))
    masked = F.when(F.col("target") & ~F.col("repeated"), F.struct("start", F.length("said").cast("long").alias("length")))
    windows = parts.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("head", "said", F.lit(END)).alias("text")))).alias("parts"),
        F.array_sort(F.collect_list(masked)).alias("loss"), F.count_if("repeated").cast("int").alias("repeated"), F.count("*").alias("turns"))
    return windows.where("turns > repeated").select("conv_id", "window", F.array_join("parts.text", "").alias("text"), "loss", "repeated")


def read_windows(windows: DataFrame) -> DataFrame:
    """What the windows of `format_conversations` hold that is new there: ``turns`` (role and text) and ``targets``, the texts under the mask.

    ``conv_id``, ``window`` and ``text`` are kept.
    """
    marked = F.split("text", r"<\|turn\|>")
    new = F.slice(marked, F.col("repeated") + 2, F.greatest(F.size(marked), F.lit(1)))
    role = lambda turn: unescape(F.substring_index(turn, SAYS, 1)).alias("role")
    text = lambda turn: unescape(F.substring_index(F.substring_index(turn, SAYS, -1), END, 1)).alias("text")
    targets = F.transform("loss", lambda at: unescape(F.substring(F.col("text"), at["start"].cast("int") + 1, at["length"].cast("int"))))
    return windows.select("conv_id", "window", "text", F.transform(new, lambda turn: F.struct(role(turn), text(turn))).alias("turns"), targets.alias("targets"))
