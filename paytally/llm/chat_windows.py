"""Chat transcripts as training windows with a loss mask, in DataFrame operations only.

Turns are laid out as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with a line
feed.  A backslash inside a role or text is doubled and ``<|`` becomes ``<\\|``, so no text can
forge a marker and the original can be read back.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each span becomes a
window that starts with the conversation's system turn and repeats a limited stretch of history.
Only assistant turns that are new in a window carry loss, so every one is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = r"(?s)<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Text that holds no marker; null becomes empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def most_tokens(text: Column, letters_per_token: int = 2) -> Column:
    """An upper estimate of a byte-pair tokenizer's token count.

    Each piece of ``letters_per_token`` Latin letters or of two digits counts one, each other sign the
    number of its bytes.  Single spaces belong to the word after them.
    """
    pieces = F.regexp_count(text, F.lit(rf"[A-Za-z]{{1,{letters_per_token}}}|[0-9]{{1,2}}|[^A-Za-z0-9 ]|  "))
    return (pieces + F.octet_length(text) - F.char_length(text)).cast("long")


def _span() -> Column:
    """Number of the span a turn belongs to, from the tokens before and after it alone.

    Sums of tokens are cut into cells of three quarters of the room.  A turn across a border opens the
    later cell's span if at most a quarter of the room lies before the border, and else is a span of its
    own.  So no span of several turns exceeds the room.  The first turn shares its span with the system turn.
    """
    cell = F.greatest(F.floor(F.col("room") * 3 / 4), F.lit(1))
    first = F.floor(F.col("before") / cell)
    last = F.greatest(first, F.floor((F.col("after") - 1) / cell))
    opens = last * cell - F.col("before") <= F.floor(F.col("room") / 4)
    return F.when(F.col("before") == 0, 0).when(opens, last * 2).otherwise(first * 2 + 1)


def chat_windows(
    conversations: DataFrame, window_tokens: int = 2048, history_tokens: int = 512, letters_per_token: int = 2
) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as training windows.

    A window holds the system turn, up to ``history_tokens`` of the turns just before its new ones, and
    new turns.  All of it, markup included, is at most ``window_tokens`` by the estimate of
    ``most_tokens``.  A turn is never cut, so a window is longer only if a new turn and the system turn
    don't fit together, or if the system turn leaves less than an eighth of the window.  Set
    ``letters_per_token`` to 3 or 4 for plain prose, to fill windows better.

    Returns ``conv_id``, ``window_id`` (in order, not always consecutive), ``formatted``,
    ``repeated_turns`` (how many turns at its start are the system turn or history from earlier
    windows) and ``loss_spans`` (start, from 0, and length in characters of each text with loss).

    A null text or role is empty.  Rows with equal ``turn`` are ordered by role and text, and
    repeated rows are repeated turns.  A null ``conv_id`` is a conversation of its own.  The first
    row counts as the system turn if its role is ``system``.  Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    turns = conversations.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("target"),
    )
    turns = turns.withColumn("size", most_tokens(F.concat("head", "body", F.lit(END + "\n")), letters_per_token))
    turns = turns.withColumn("place", F.row_number().over(order))
    is_system = (F.col("place") == 1) & F.coalesce(F.col("role") == "system", F.lit(False))
    shown = F.struct("place", "head", "body", "target")
    # The system turn is part of every window, so it takes its share of all of them and none of the sums.
    turns = turns.select(
        "*",
        F.first(F.when(is_system, shown), ignorenulls=True).over(order).alias("system"),
        F.coalesce(F.first(F.when(is_system, F.col("size")), ignorenulls=True).over(order), F.lit(0)).alias("system_size"),
        F.when(is_system, 0).otherwise(F.col("size")).alias("tokens"),
    )
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("system_size"), F.lit(max(window_tokens // 8, 4)))
    turns = turns.withColumns({"room": room, "after": F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    turns = turns.withColumn("before", F.col("after") - F.col("tokens")).withColumn("span", _span())
    by_span = Window.partitionBy("conv_id").orderBy(F.desc("span"))
    turns = turns.withColumn("new_tokens", F.sum("tokens").over(by_span.rangeBetween(0, 0)))
    spare = F.lit(window_tokens) - F.col("system_size") - F.col("new_tokens")
    turns = turns.select(
        "conv_id",
        "place",
        "span",
        "before",
        shown.alias("shown"),
        "system",
        F.min(F.struct("span", "before", F.least(spare, F.lit(history_tokens)).alias("history")))
        .over(by_span.rangeBetween(Window.unboundedPreceding, -1))
        .alias("next"),
    )
    in_history = (F.col("next.before") - F.col("before") <= F.col("next.history")) & (F.col("system").isNull() | (F.col("place") > 1))
    dealt = turns.select(
        "conv_id",
        "system",
        "shown",
        F.explode(
            F.when(in_history, F.array(F.struct("span", F.lit(True).alias("new")), F.struct(F.col("next.span").alias("span"), F.lit(False).alias("new")))).otherwise(
                F.array(F.struct("span", F.lit(True).alias("new")))
            )
        ).alias("at"),
    )
    windows = dealt.groupBy("conv_id", F.col("at.span").alias("window_id")).agg(
        F.first("system").alias("system"),
        F.array_sort(F.collect_list(F.struct("shown.place", "at.new", "shown.head", "shown.body", "shown.target"))).alias("turns"),
    )
    lead = F.struct(
        F.col("system.place").alias("place"), F.lit(False).alias("new"), F.col("system.head").alias("head"), F.col("system.body").alias("body"), F.lit(False).alias("target")
    )
    windows = windows.withColumn(
        "turns", F.when(F.col("system").isNotNull() & (F.col("turns")[0]["place"] > 1), F.concat(F.array(lead), "turns")).otherwise(F.col("turns"))
    )
    length = lambda t: F.char_length(t["head"]) + F.char_length(t["body"]) + len(END) + 1
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + length(t)).alias("at"),
            F.when(
                t["new"] & t["target"],
                F.concat(
                    acc["spans"],
                    F.array(F.struct((acc["at"] + F.char_length(t["head"])).alias("start"), F.char_length(t["body"]).alias("length"))),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return windows.select(
        "conv_id",
        "window_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("repeated_turns"),
        spans.alias("loss_spans"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Recover each conversation from its windows.

    Returns ``conv_id``, ``n_turns``, ``transcript`` (role, line feed, text and line feed of each
    turn), ``loss_text`` (all text with loss, in order) and ``formatted_chars``.
    """
    turn = lambda group: F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(group))
    own = windows.select(
        "conv_id",
        "window_id",
        F.char_length("formatted").alias("chars"),
        F.slice(
            F.zip_with(turn(1), turn(2), lambda role, text: F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))),
            F.col("repeated_turns") + 1,
            F.greatest(F.lit(0), F.regexp_count("formatted", F.lit(r"<\|im_start\|>")) - F.col("repeated_turns")),
        ).alias("turns"),
        F.array_join(
            F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
        ).alias("loss"),
    )
    parts = F.array_sort(F.collect_list(F.struct("window_id", F.array_join("turns", "").alias("turns"), "loss")))
    return (
        own.groupBy("conv_id")
        .agg(F.sum(F.size("turns")).alias("n_turns"), parts.alias("parts"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            "n_turns",
            F.array_join("parts.turns", "").alias("transcript"),
            F.array_join("parts.loss", "").alias("loss_text"),
            "formatted_chars",
        )
    )
