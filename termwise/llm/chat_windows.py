"""Formats conversations as training texts that keep within a token budget.

Running totals of the turns' tokens cut a conversation into windows between two
turns. Each window starts with the conversation's system turn and repeats a few
turns of the window before, so that it can be understood; only assistant turns
that no earlier window has are marked for the loss.

A turn is written as ``<|role|>``, a line break, its text and ``<|end|>`` with a
line break. Control strings of common chat formats get a backslash after their
first character where they occur in a text, so nothing in a text can pass for a
mark. Reading a text back takes one backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.shared import text_or_empty
from termwise.operators.relational import bounded_broadcast

END = "<|end|>\n"
#: After their first character: <|, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
#: Tokens that the marks of a turn take, and bytes of text that make at least one token.
_MARKS, _BYTES = 8, 3


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _written(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(turn.role), F.lit("|>\n"), turn.text, F.lit(END))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    pieces = F.split(text, r"<\|end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, r"^<\|([^|]*)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|[^|]*\|>\n", "")).alias("text")))


def _loss_spans(turns: Column) -> Column:
    """Where the texts under the loss lie, in characters, from running totals of the lengths."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(sofar: Column, turn: Column) -> Column:
        end = sofar.at + F.char_length(_written(turn))
        last = end - len(END)
        span = F.struct((last - F.char_length(turn.text)).alias("start"), last.alias("end"))
        return F.struct(end.alias("at"), F.when(turn.loss, F.array_append(sofar.spans, span)).otherwise(sofar.spans).alias("spans"))

    return F.aggregate(turns, start, add, lambda sofar: sofar.spans)


def chat_windows(turns: DataFrame, budget: int = 4096, history_tokens: int = 512, history_turns: int = 4, tokens_col: str | None = None,
                 conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 section_turns: int = 1024) -> DataFrame:
    """One row for each window: the conversation's id, ``section`` and ``window``
    (in order, with gaps), ``text``, ``loss`` (spans of characters, end
    exclusive), ``repeated`` (for each turn, whether another window has it as
    its own) and ``sectioned`` (whether the conversation may have several sections).

    A conversation within ``budget`` tokens is one window. Windows of a longer
    one are within it too, unless a single turn or the system turn is too long.
    Up to ``history_turns`` turns and ``history_tokens`` tokens of the window before are repeated.
    ``tokens_col`` has the tokens of each turn; without it, or where it is null,
    three bytes count as one. Turns are ordered by ``turn``, null first, then by
    content; null roles and texts are empty, and repeated rows are turns of
    their own. Rows without a conversation are one conversation. Other columns
    are left out. An empty table gives no rows.

    Turns numbered from ``section_turns`` on form sections of their own, so a very
    long conversation is worked on by many tasks.
    """
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    estimate = F.ceil(F.octet_length(text) / _BYTES)
    tokens = F.coalesce(F.col(tokens_col), estimate) if tokens_col else estimate
    section = F.coalesce(F.floor(F.greatest(F.col(turn_col), F.lit(0)) / section_turns), F.lit(0)).cast("int")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), escape(text).alias("text"),
                        (tokens + _MARKS).cast("long").alias("tokens"), section.alias("home"))
    later = turns.where(F.col(turn_col) >= section_turns).groupBy(F.col(conv_col).alias("of")).agg(F.collect_set(section).alias("later"))
    rows = rows.join(bounded_broadcast(later), F.col("conv").eqNullSafe(F.col("of")), "left")
    # A system turn goes to all later sections, the last turns of a section to the next one.
    near = (F.col("turn") % section_turns >= section_turns - history_turns)
    goes_to = F.filter("later", lambda s: (s > F.col("home")) & ((F.col("role") == "system") | near & (s == F.col("home") + 1)))
    rows = rows.withColumn("section", F.explode(F.concat(F.array("home"), F.coalesce(goes_to, F.array().cast("array<int>")))))
    system = F.col("role") == "system"
    carried = system & (F.col("section") != F.col("home"))

    rows = rows.withColumn("content", F.xxhash64("role", "text"))
    order = Window.partitionBy("conv", "section").orderBy(F.asc_nulls_first("turn"), "content")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.when(carried, 0).otherwise(F.col("tokens"))
    rows = rows.select("conv", "section", "turn", "content", "role", "text", "tokens", (F.col("section") != F.col("home")).alias("copied"), carried.alias("carried"),
                       F.col("later").isNotNull().alias("sectioned"), F.row_number().over(order).alias("place"),
                       F.sum(own).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"), F.sum("tokens").over(everything).alias("total"),
                       F.first(F.when(system, F.col("tokens")), ignorenulls=True).over(everything).alias("system_tokens"))
    # A window has the turns that end in the same half of what the budget leaves; a turn longer than that is alone.
    half = F.greatest(F.floor((budget - history_tokens - F.coalesce("system_tokens", F.lit(0))) / 2), F.lit(1))
    alone = F.when(F.col("tokens") > half, 1).otherwise(0)
    window = F.when(F.col("total") <= budget, 0).otherwise(2 * F.floor((F.col("end") - 1) / half) + 1 - alone).cast("long")
    rows = rows.withColumn("window", window).withColumn("start", F.col("end") - F.col("tokens"))
    ahead = F.collect_list(F.struct("window", "start")).over(order.rowsBetween(1, history_turns))
    follows = F.get(F.filter(ahead, lambda a: a.window > F.col("window")), F.lit(0))
    rows = rows.withColumn("next", follows)
    here = F.struct("window", F.col("copied").alias("repeated"))
    again = F.struct(F.col("next.window").alias("window"), F.lit(True).alias("repeated"))
    repeats = (F.col("next.start") - F.col("start") <= history_tokens) & ~F.col("carried")
    rows = rows.withColumn("in", F.explode(F.when(repeats, F.array(here, again)).otherwise(F.array(here))))

    loss = (F.col("role") == "assistant") & ~F.col("in.repeated")
    turn = F.struct("place", "role", "text", F.col("in.repeated").alias("repeated"), loss.alias("loss"))
    first_system = F.min(F.when(system & (~F.col("in.repeated") | F.col("carried")), F.struct("place", "role", "text", F.lit(True).alias("repeated"), F.lit(False).alias("loss"))))
    made = rows.groupBy("conv", "section", F.col("in.window").alias("window")).agg(
        F.sort_array(F.collect_list(F.when(~F.col("carried"), turn))).alias("turns"), first_system.alias("system"), F.first("sectioned").alias("sectioned"))
    kept = F.first("system", ignorenulls=True).over(Window.partitionBy("conv", "section").orderBy("window"))
    made = made.withColumn("system", kept).where(F.exists("turns", lambda t: ~t.repeated))
    absent = F.col("system").isNotNull() & ~F.exists("turns", lambda t: t.place == F.col("system.place"))
    made = made.withColumn("turns", F.when(absent, F.concat(F.array("system"), "turns")).otherwise(F.col("turns")))
    return made.select(F.col("conv").alias(conv_col), "section", "window", F.array_join(F.transform("turns", _written), "").alias("text"),
                       _loss_spans(F.col("turns")).alias("loss"), F.col("turns.repeated").alias("repeated"), "sectioned")


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Reads formatted windows back: each conversation's turns and the text under
    its loss, as counts and SHA-256 digests, to compare with what went in.

    Conversations of one section are digested where they are; only the texts of
    longer ones are brought together."""
    turns = F.filter(F.arrays_zip(read_turns(F.col("text")).alias("turn"), F.col("repeated").alias("repeated")), lambda t: ~t.repeated)
    loss = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s.start + 1, s.end - s.start)))
    read = windows.select(
        F.col(conv_col).alias("conv"), "section", "window", "sectioned", F.size(turns).cast("long").alias("n"), F.char_length("text").cast("long").alias("size"),
        F.array_join(F.transform(turns, lambda t: F.concat(t.turn.role, F.lit("\n"), t.turn.text, F.lit("\n"))), "").alias("turns"),
        F.array_join(loss, "").alias("loss"))

    def in_order(by: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(by, "turns", "loss")))

    sections = read.groupBy("conv", "section", "sectioned").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), in_order("window").alias("p"))
    sections = sections.withColumns({c: F.array_join(f"p.{c}", "") for c in ("turns", "loss")})
    # What is digested here has no text left to send.
    digests = {f"{c}_sha256": F.when(~F.col("sectioned"), F.sha2(c, 256)) for c in ("turns", "loss")}
    texts = {c: F.when(F.col("sectioned"), F.col(c)) for c in ("turns", "loss")}
    light = sections.withColumns({"chars": F.char_length("loss").cast("long"), **digests}).withColumns(texts)
    whole = light.groupBy("conv").agg(*[F.sum(c).alias(c) for c in ("n", "size", "chars")], *[F.max(c).alias(c) for c in digests], in_order("section").alias("p"))
    digest = lambda c: F.coalesce(f"{c}_sha256", F.sha2(F.array_join(f"p.{c}", ""), 256)).alias(f"{c}_sha256")
    return whole.select(F.col("conv").alias(conv_col), F.col("n").alias("n_turns"), digest("turns"), F.col("chars").alias("loss_chars"), digest("loss"),
                        F.col("size").alias("formatted_chars"))
