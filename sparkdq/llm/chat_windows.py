"""Formatting conversations into training windows of limited length.

Each turn is rendered as ``<|role|>\\ntext</s>\\n``.  Where a text holds one of these control
strings, a backslash after its ``<`` keeps it apart from the real one; reading removes it.

Prefix sums of turn tokens lay the turns of a conversation end to end on a line that is cut
into spans of equal length.  Turns that lie within a span form a window, and a turn that
crosses a cut forms one of its own, so windows hold whole turns, in order, each exactly once.
A window starts with the conversation's system turn and with as many of the turns before it
as fit into the history allowance.  Repeated turns are context only: the loss mask covers
every assistant text once, in the window where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TURN = r"(?s)<\|(.*?)\|>\n(.*?)</s>\n"
_BLOCK_TURNS = 1000  # turn numbers summed together, so that a long conversation is shared out
_LAST = (1 << 62)


def escape(text: Column) -> Column:
    """Mark control strings inside a text with one more backslash."""
    return F.regexp_replace(text, r"<(\\*)(\||/s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)(\||/s>)", "<$1$2")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|\\(\\*)>", "|$1>"))


def chat_windows(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", budget: int = 2048,
                 history: int = 512, bytes_per_token: int = 4) -> DataFrame:
    """``conv_id, span, crossing, text, repeated, loss`` - one row per training window.

    ``span`` and ``crossing`` order the windows of a conversation.  ``repeated`` is how many
    leading turns of ``text`` are context from earlier windows; ``loss`` holds the start and
    length, in characters, of every text to learn from.  A turn's tokens are estimated from
    its rendered bytes.  A window exceeds ``budget`` only by a turn that is longer than its
    span, or by a very long system turn; nothing is cut.

    Null texts and roles count as empty.  Turns are ordered by turn number (null last), then
    role and text, and repeated rows are turns of their own.  Rows with a null conversation id
    form one conversation.  An empty table gives no rows.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    text = escape(F.coalesce(F.col(text_col), F.lit("")))
    head = F.concat(F.lit("<|"), _escape_role(role), F.lit("|>\n"))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.coalesce(F.col(turn_col), F.lit(_LAST)).alias("turn"),
        role.alias("role"), F.concat(head, text, F.lit("</s>\n")).alias("shown"),
        F.length(head).alias("skip"), F.length(text).alias("chars"))
    rows = (rows.withColumn("tokens", F.ceil(F.octet_length("shown") / bytes_per_token))
            .withColumn("block", F.floor(F.col("turn") / _BLOCK_TURNS)))

    order = F.struct("turn", "role", "shown")
    blocks = rows.groupBy("conv", "block").agg(
        F.sum("tokens").alias("total"),
        F.min_by(F.struct("role", "shown", "tokens"), order).alias("opening"))
    so_far = Window.partitionBy("conv").orderBy("block")
    system = F.first("opening").over(so_far)
    blocks = blocks.select(
        F.col("conv").alias("c"), F.col("block").alias("b"),
        (F.sum("total").over(so_far) - F.col("total")).alias("before"),
        F.when(system["role"] == "system", system).alias("system"))
    inside = Window.partitionBy("conv", "block").orderBy("turn", "role", "shown").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("end", F.sum("tokens").over(inside))
              .join(blocks, F.col("conv").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
              .withColumn("end", F.col("end") + F.col("before"))
              .withColumn("start", F.col("end") - F.col("tokens")))
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)),
                      F.lit(budget // 4))
    placed = (placed.withColumn("room", room)
              .withColumn("span", F.floor(F.col("start") / F.col("room")))
              .withColumn("crossing", F.floor((F.col("end") - 1) / F.col("room")) > F.col("span")))

    window = ["conv", "span", "crossing"]
    part = F.struct("start", F.lit(False).alias("again"), "role", "shown", "skip", "chars")
    opened = placed.groupBy(window).agg(F.min("start").alias("first"))
    is_system = (F.col("start") == 0) & F.col("system").isNotNull()
    earlier = (placed.filter(~is_system).withColumn("span", F.explode(F.sequence(
                   "span", F.floor((F.col("start") + history) / F.col("room")))))
               .drop("crossing").alias("t")
               .join(opened.alias("w"), F.expr(
                   "t.conv <=> w.conv and t.span = w.span and t.start < w.first "
                   f"and t.start >= w.first - {history}"))
               .select("w.conv", "w.span", "w.crossing", "t.system", F.struct(
                   "t.start", F.lit(True).alias("again"), "t.role", "t.shown", "t.skip",
                   "t.chars").alias("part")))
    parts = placed.select(*window, "system", part.alias("part")).unionByName(earlier)
    grouped = parts.groupBy(window).agg(F.sort_array(F.collect_list("part")).alias("parts"),
                                        F.first("system").alias("system"))
    lead = F.when(F.col("system").isNotNull() & (F.get("parts", F.lit(0))["start"] > 0),
                  F.col("system.shown"))
    grouped = grouped.withColumn("lead", lead)
    start = F.struct(F.coalesce(F.length("lead"), F.lit(0)).alias("at"),
                     F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        span = F.struct((state["at"] + turn["skip"]).alias("start"), turn["chars"].alias("length"))
        learn = ~turn["again"] & (turn["role"] == "assistant")
        return F.struct((state["at"] + F.length(turn["shown"])).alias("at"),
                        F.when(learn, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return grouped.select(
        F.col("conv").alias(conv_col), "span", "crossing",
        F.concat(F.coalesce("lead", F.lit("")),
                 F.array_join(F.transform("parts", lambda p: p["shown"]), "")).alias("text"),
        (F.size(F.filter("parts", lambda p: p["again"]))
         + F.col("lead").isNotNull().cast("int")).alias("repeated"),
        F.aggregate("parts", start, add, lambda s: s["spans"]).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, the new turns of each as (role, text), and ``learned``.

    ``learned`` holds the texts under the loss mask, in order.  Both are unescaped.
    """
    shown = F.regexp_extract_all("text", F.lit(_TURN), F.lit(0))
    new = F.slice(shown, F.col("repeated") + 1, F.greatest(F.size(shown), F.lit(1)))
    return windows.withColumn("turns", F.transform(new, lambda t: F.struct(
        _unescape_role(F.regexp_extract(t, _TURN, 1)).alias("role"),
        unescape(F.regexp_extract(t, _TURN, 2)).alias("text")))).withColumn(
        "learned", F.transform("loss", lambda s: unescape(
            F.substring(F.col("text"), s["start"] + 1, s["length"]))))


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a conversation's windows hold, read back from them: one row per conversation.

    ``turns_sha256`` digests role, newline, text, newline of every turn; ``loss_sha256`` all
    text under the loss mask.
    """
    flat = F.flatten(F.transform("all", lambda w: w["turns"]))
    learned = F.array_join(F.flatten(F.transform("all", lambda w: w["learned"])), "")
    read = (read_turns(windows).groupBy(conv_col).agg(
        F.sort_array(F.collect_list(F.struct("span", "crossing", "turns", "learned"))).alias("all"),
        F.sum(F.length("text")).alias("formatted_chars"))
        .select(conv_col, flat.alias("turns"), learned.alias("learned"), "formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conv_col, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
