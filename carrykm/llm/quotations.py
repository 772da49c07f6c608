"""Links replies to the messages that they quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrykm.session import materialize


def parsed_lines(text: Column) -> Column:
    """Each line's quote level (the number of ``>`` before it) and what follows."""
    marks = r"^((?:[ \t]*>)*)[ \t]?(.*)$"
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, marks, 1), "[^>]", "")).alias("level"),
        F.regexp_extract(line, marks, 2).alias("body"),
    ))


def normalised(line: Column) -> Column:
    """Lower case, with letters, digits and single spaces only."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def latest_sources(held: DataFrame, quotes: DataFrame) -> DataFrame:
    """``quotes`` with ``source``: the latest earlier message of the conversation
    that has the passage at ``depth``, if any. Turns are searched in blocks of
    1024, so a line that a long conversation repeats isn't one task's work."""
    place = ["conv_id", "passage", "depth", "block"]
    rows = held.withColumn("held", F.col("turn")).unionByName(quotes, allowMissingColumns=True).withColumn("block", F.shiftright(F.col("turn").cast("long"), 10))
    blocks = rows.groupBy(place).agg(F.max("held").alias("latest"))
    before = F.max("latest").over(Window.partitionBy(place[:3]).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    within = F.max("held").over(Window.partitionBy(place).orderBy(F.col("turn").cast("long")).rangeBetween(Window.unboundedPreceding, -1))
    found = rows.withColumn("within", within).filter("size IS NOT NULL").join(blocks.select(*place, before.alias("before")), place)
    return found.select(*quotes.columns, F.coalesce("within", "before").alias("source"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """The message that each message replies to, and its text without quotes.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Each quoted line is hashed
    without regard to case and signs, and joined to the latest earlier message of
    the conversation that has it one level further out. A reply belongs to the
    message that it quotes most characters of; ties go to the later one. Only the
    outermost level with such a message counts. Where no level has one, as when
    the message between is missing, nested lines are joined to the latest message
    that has them as its own. A message without any of these starts a thread.

    ``position`` counts the messages above one in its thread, so messages sorted
    by conv_id, thread and position are in reply order. Rows that repeat a
    conv_id and turn are one message, the one with the smallest text. Rows
    without conv_id or turn start threads of their own. A null text is empty.

    Columns: conv_id, turn, role, content (its own lines), quote_levels (depth of
    quoting), reply_to, thread (turns of the message above and of the first one),
    position.
    """
    chosen = messages.groupBy("conv_id", "turn").agg(F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role")).alias("message"))
    parsed = materialize(chosen.select("conv_id", "turn", "message.role", parsed_lines(F.col("message.text")).alias("lines")), "messages", spread=False)

    lines = parsed.filter("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", F.explode("lines").alias("line")).select("conv_id", "turn", "line.level", normalised(F.col("line.body")).alias("body")).filter("body != ''")
    hashed = lines.groupBy("conv_id", "turn", "level", F.xxhash64("body").alias("passage")).agg(F.sum(F.length("body")).alias("size"))
    held = hashed.select("conv_id", "turn", "passage", F.col("level").alias("depth"))
    own_line = F.struct(F.lit(True).alias("skips"), F.lit(0).alias("depth"))
    next_level = F.struct(F.lit(False).alias("skips"), (F.col("level") - 1).alias("depth"))
    targets = F.when(F.col("level") > 1, F.array(next_level, own_line)).otherwise(F.array(next_level))
    quotes = hashed.filter("level > 0").withColumn("target", F.explode(targets)).select("conv_id", "turn", "passage", "level", "size", "target.*")
    found = latest_sources(held, quotes).filter("source IS NOT NULL").groupBy("conv_id", "turn", "skips", "level", "source").agg(F.sum("size").alias("size"))
    parents = found.groupBy("conv_id", "turn").agg(F.max(F.struct(~F.col("skips"), -F.col("level"), "size", "source"))["source"].alias("reply_to"))

    threads = thread_positions(parents)
    own = F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["body"]), "\n")
    levels = F.array_max(F.transform("lines", lambda line: line["level"]))
    joined = parsed.join(threads, ["conv_id", "turn"], "left")
    return joined.select("conv_id", "turn", "role", F.trim(own).alias("content"), levels.alias("quote_levels"), "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("position", F.lit(0)).cast("long").alias("position"))


def thread_positions(parents: DataFrame) -> DataFrame:
    """The first message above each reply and how many there are. Each round
    doubles the number of steps taken, and is written to the shared folder.
    Columns: conv_id, turn, reply_to, thread, position."""
    state = parents.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("position"), F.lit(True).alias("moved"))
    state = materialize(state, "threads", spread=False)
    while not state.filter("moved").isEmpty():
        above = state.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("position").alias("steps"))
        joined = state.filter("moved").join(above, ["conv_id", "thread"], "left")
        further = joined.select("conv_id", "turn", "reply_to", F.coalesce("higher", "thread").alias("thread"), (F.col("position") + F.coalesce("steps", F.lit(0))).alias("position"), F.col("higher").isNotNull().alias("moved"))
        state = materialize(state.filter("NOT moved").union(further), "threads", spread=False)
    return state.drop("moved")
