"""Conversations as training text: windows of whole turns within a token budget, and what to learn from each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.tables import sized

# Tokens of a window, and how many of them may repeat the turns before it.
BUDGET = 2048
HISTORY = 512
# Turn numbers that are put into windows together: a longer conversation is shared out over several tasks.
SECTION = 1024

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash more between every ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text by its UTF-8 bytes, and what the template adds."""
    return F.ceil(F.octet_length(text) / 4) + 5


def _sectioned(turns: DataFrame) -> DataFrame:
    """Turns with their section; the system turn is repeated in all sections of its conversation."""
    section = F.floor(F.coalesce("turn", F.lit(0)) / SECTION)
    turns = turns.withColumn("section", section)
    # Null turns come first.
    first = F.min(F.coalesce("turn", F.lit(-(1 << 63))))
    long = turns.groupBy("conv_id").agg(F.min("section").alias("from"), F.max("section").alias("to"), first.alias("first")).filter("from < to")
    long = sized(long.withColumnRenamed("conv_id", "long_id"))
    opening = (F.col("role") == "system") & (F.coalesce("turn", F.lit(-(1 << 63))) == F.col("first"))
    places = F.when(opening, F.sequence("from", "to")).otherwise(F.array("section"))
    placed = turns.join(long, F.col("conv_id") == F.col("long_id"), "left").withColumn("place", F.explode(places))
    copied = F.col("place") != F.col("section")
    return placed.select("conv_id", F.col("place").alias("section"), (~copied).alias("own"), "turn", "role", "text")


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=estimated_tokens) -> DataFrame:
    """Training windows: ``conv_id``, ``section``, ``window``, ``text``, ``repeated``, ``targets`` and ``tokens``.

    A window is a span of whole turns (``conv_id``, ``turn``, ``role``, ``text``) in turn order, null first;
    equal turn numbers go by role and text.  It begins with the conversation's system turn, if its first turn is
    one, and with the last turns before the span, as many as ``history`` tokens hold.  ``repeated`` counts the
    turns that an earlier window has already shown.  ``targets`` lists the places (``start`` from 1 and ``length``, in
    characters) of what to learn: the text of each assistant turn, in the first window that shows it.

    Sums of the turns' tokens decide where a span ends: before the turn that would exceed the ``budget``.
    A turn that is longer than a window is not cut but has a span of its own; ``tokens`` of that window exceed the budget.
    Null roles and texts are empty.  Repeated rows are turns of their own, rows without
    conv_id form one conversation, and an empty table gives no rows.

    Conversations of more than ``SECTION`` turn numbers are formatted in sections, which only share the system turn.
    """
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    row = F.struct(F.col("own"), "turn", "role", "text", tokens(F.col("text")).cast("long").alias("tokens"))
    grouped = _sectioned(turns).groupBy("conv_id", "section").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    # Tokens of all turns before each one, and of all turns.
    sums = F.aggregate("turns", F.array(F.lit(0).cast("long")), lambda all_, t: F.array_append(all_, F.element_at(all_, -1) + t["tokens"]))
    opens = (F.element_at("turns", 1)["role"] == "system").cast("int")
    measured = grouped.select("conv_id", "section", "turns", sums.alias("sums"), opens.alias("opens"))
    spans = measured.select("*", F.posexplode(_spans(budget, history)).alias("window", "span"))
    later = (F.col("span.start") > 1).cast("int") * F.col("opens")
    repeated = F.when(F.col("span.start") == 1, (~F.element_at("turns", 1)["own"]).cast("int")).otherwise(later + F.col("span.start") - F.col("span.from"))
    shown = F.concat(F.slice("turns", F.lit(1), later), F.slice("turns", F.col("span.from"), F.col("span.end") - F.col("span.from") + 1))
    shown = F.transform(shown, lambda t: F.struct(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn"), t["tokens"].alias("tokens")))
    windows = spans.select("conv_id", "section", "window", repeated.alias("repeated"), shown.alias("shown"))
    size = lambda t: F.char_length(t["head"]) + F.char_length(t["body"]) + len(CLOSE) + 1
    ends = F.aggregate("shown", F.array(F.lit(0)), lambda all_, t: F.array_append(all_, F.element_at(all_, -1) + size(t)))
    windows = windows.withColumn("ends", ends)
    places = F.transform("shown", lambda t, k: F.struct((F.element_at("ends", k + 1) + F.char_length(t["head"]) + 1).alias("start"), F.char_length(t["body"]).alias("length"), (t["learn"] & (k >= F.col("repeated"))).alias("learn")))
    targets = F.transform(F.filter(places, lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    text = F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE + "\n"))), "")
    total = F.aggregate("shown", F.lit(0).cast("long"), lambda n, t: n + t["tokens"])
    return windows.select("conv_id", "section", "window", text.alias("text"), "repeated", targets.alias("targets"), total.alias("tokens"))


def _spans(budget: int, history: int) -> Column:
    """Spans of turns, counted from 1: the first repeated turn (``from``), the first new one (``start``) and the last (``end``)."""
    n = F.size("turns")
    system = F.when(F.col("opens") == 1, F.element_at("sums", 2)).otherwise(F.lit(0).cast("long"))
    before = lambda i: F.element_at("sums", i)
    first = F.array(F.struct(F.lit(1).alias("from"), F.lit(1).alias("start")))

    def repeats(i: Column) -> Column:
        """The first of the turns before turn ``i`` that still fit, with it, into a new window."""
        fits = lambda h: (h == i) | ((before(i) - before(h) <= history) & (before(i + 1) - before(h) + system <= budget))
        return F.element_at(F.filter(F.sequence(F.least(F.col("opens") + 1, i), i), fits), 1)

    def add(spans: Column, i: Column) -> Column:
        last = F.element_at(spans, -1)
        used = before(i + 1) - before(last["from"]) + F.when(last["start"] > 1, system).otherwise(F.lit(0))
        return F.when(used > budget, F.array_append(spans, F.struct(repeats(i).alias("from"), i.alias("start")))).otherwise(spans)

    rest = F.filter(F.sequence(F.lit(1), n), lambda i: i > 1)
    cut = F.aggregate(rest, first, add)
    closed = lambda spans: F.transform(spans, lambda s, k: F.struct(s["from"].alias("from"), s["start"].alias("start"), F.coalesce(F.get(spans, k + 1)["start"] - 1, n).alias("end")))
    # The spans are found once, then closed.
    return F.element_at(F.transform(F.array(cut), closed), 1)


def read_turns(text: Column) -> Column:
    """``role`` and ``text`` of every turn of a formatted window."""
    # The last piece lies behind the last turn.
    pieces = F.split(text, r"<\|im_end\|>\n", -1)
    heads = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: p.substr(F.lit(len(OPEN) + 1), F.char_length(p)))
    role = lambda p: F.url_decode(F.substring_index(p, "\n", 1))
    body = lambda p: unescaped(p.substr(F.instr(p, "\n") + 1, F.char_length(p)))
    return F.transform(heads, lambda p: F.struct(role(p).alias("role"), body(p).alias("text")))


def formatted_digests(conversations: DataFrame, **options) -> DataFrame:
    """What the formatted windows say of each conversation, to compare with the conversation itself.

    ``n_turns`` and ``turns_sha256`` (of role, line break, text and line break of every turn) are read back from
    the text of all windows, without repeated turns; ``loss_chars`` and ``loss_sha256`` from the
    targets; ``formatted_chars`` is the length of all windows.

    A digest needs the conversation as one value, so a conversation must fit into a row here.
    """
    # Dealt out once: both groupings below find their rows together.
    windows = format_conversations(conversations.repartition("conv_id"), **options)
    turns = read_turns(F.col("text"))
    new = F.slice(turns, F.col("repeated") + 1, F.size(turns))
    said = F.array_join(F.transform("new", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("targets", lambda t: unescaped(F.col("text").substr(t["start"], t["length"]))), "")
    read = windows.withColumn("new", new).select("conv_id", F.struct("section", "window", F.size("new").alias("n"), said.alias("said"), learnt.alias("learnt"), F.char_length("text").alias("chars")).alias("w"))
    whole = read.groupBy("conv_id").agg(
        F.sum("w.n").alias("n_turns"), F.sum("w.chars").alias("formatted_chars"), F.sum(F.char_length("w.learnt")).alias("loss_chars"), F.array_sort(F.collect_list("w")).alias("ws")
    )
    digest = lambda field: F.sha2(F.array_join(F.col(f"ws.{field}"), ""), 256)
    return whole.select("conv_id", "n_turns", digest("said").alias("turns_sha256"), "loss_chars", digest("learnt").alias("loss_sha256"), "formatted_chars")
