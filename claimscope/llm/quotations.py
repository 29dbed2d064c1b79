"""Turn messages that quote each other into conversations without quotes.

A quoted line starts with one ``>`` for each level of quoting. Lines of one
level are joined into passages, brought to a normal form and hashed, and a quoted
passage or line is traced to the latest earlier message of its conversation that
says it in its own words. The message found by most passages and lines of the
outermost quotes is the one replied to. Following these links gives each message
its thread and its depth, so that replies come after what they answer. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.stores import stored

MARKS = r"^(?:[ \t]*>)+[ \t]?"
NEW_LINE = r"\r\n|\r|\n"
# Stand around and between lines while they are joined; those in a text become hyphens.
OPEN, CLOSE, BREAK = "\x01", "\x02", "\x03"


def message_passages(messages: DataFrame) -> DataFrame:
    """(conv, turn, level, said) for ``messages`` (conv, turn, text): the hash of
    each passage, and of each of its lines, with its quote level.

    A passage is a run of lines of one quote level; a blank line ends it. It is
    joined before hashing, so it matches however its lines were wrapped. Words
    count in lower case, marks and white space do not."""
    def tagged(line: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))
        text = F.regexp_replace(line, MARKS, "")
        return F.when(F.trim(text) == "", "").otherwise(F.concat(level, F.lit(OPEN), text, F.lit(CLOSE), level))

    lines = F.transform(F.split(F.translate("text", OPEN + CLOSE + BREAK, "---"), NEW_LINE), tagged)
    same_level = f"{CLOSE}([0-9]+){BREAK}\\1{OPEN}"
    passages = F.split(F.regexp_replace(F.array_join(lines, BREAK), same_level, "\n"), BREAK)
    body = F.split_part(F.split_part("passage", F.lit(OPEN), F.lit(2)), F.lit(CLOSE), F.lit(1))
    words = F.split(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}\n]+", " "), "\n")
    words = F.filter(F.transform(words, lambda line: F.trim(line)), lambda line: line != "")
    return (messages.select("conv", "turn", F.explode(passages).alias("passage")).where("passage <> ''")
            .select("conv", "turn", F.split_part("passage", F.lit(OPEN), F.lit(1)).cast("int").alias("level"),
                    words.alias("lines"))
            .select("conv", "turn", "level", F.explode(F.array_distinct(
                F.array_append("lines", F.array_join("lines", " ")))).alias("said")).where("said <> ''")
            .select("conv", "turn", "level", F.xxhash64("said").alias("said")))


def reply_links(messages: DataFrame) -> DataFrame:
    """(conv, turn, reply_to) for messages that quote an earlier one.

    Each passage looks back through the messages that hold it in order of turn,
    so passages said over and over make no pairs."""
    passages = message_passages(messages.where("conv is not null and turn is not null"))
    passages = passages.groupBy("conv", "turn", "said", "level").agg(F.count("*").alias("times"))
    before = (Window.partitionBy("conv", "said").orderBy("turn")
              .rangeBetween(Window.unboundedPreceding, -1))
    traced = (passages.withColumn("source", F.last(F.when(F.col("level") == 0, F.col("turn")), True).over(before))
              .where("level > 0 and source is not null"))
    votes = traced.groupBy("conv", "turn", "level", "source").agg(F.sum("times").alias("votes"))
    return votes.groupBy("conv", "turn").agg(
        F.max(F.struct(-F.col("level"), "votes", "source")).getField("source").alias("reply_to"))


def threads(links: DataFrame) -> DataFrame:
    """(conv, turn, reply_to, thread, depth) for ``links``: the first message of
    the chain of replies and the number of steps to it.

    Each round doubles the steps that are followed, for those messages only whose
    first one is not found yet, and is stored in the shared work folder."""
    moving = stored(links.select("*", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"),
                                 F.lit(True).alias("moving")), "reply-threads")
    found = []
    while True:
        above = reduce(DataFrame.unionByName, [*found, moving]).select(
            "conv", F.col("turn").alias("thread"), F.col("thread").alias("next"),
            F.col("depth").alias("steps"), F.col("moving").alias("on"))
        followed = stored(moving.join(above, ["conv", "thread"], "left").select(
            "conv", "turn", "reply_to", F.coalesce("next", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
            F.coalesce("on", F.lit(False)).alias("moving")), "reply-threads")
        found.append(followed.where("not moving"))
        moving = followed.where("moving")
        if moving.isEmpty():
            return reduce(DataFrame.unionByName, found).drop("moving")


def conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per row of ``messages``: conv_id, thread, depth, turn, reply_to,
    role, content and chat.

    Sorted by conv_id, thread, depth and turn, messages follow what they
    answer. ``content`` is the message without quoted lines, ``chat`` the same
    under a header with its role. A message that quotes nothing known starts a
    thread: reply_to is null and depth 0. So does one without a conversation or
    turn. Of messages that share a turn, each gets the same place. Null texts
    have empty content; a null role becomes ``user``."""
    rows = messages.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
                           F.coalesce(F.col(f"`{role_col}`"), F.lit("user")).alias("role"),
                           F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    own = F.filter(F.split("text", NEW_LINE), lambda line: ~line.rlike(r"^[ \t]*>"))
    placed = threads(reply_links(rows.select("conv", "turn", "text")))
    return (rows.withColumn("content", F.trim(F.array_join(own, "\n"))).drop("text")
            .join(placed, ["conv", "turn"], "left")
            .select(F.col("conv").alias("conv_id"), F.coalesce("thread", "turn").alias("thread"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "reply_to", "role", "content",
                    F.concat(F.lit("<|"), "role", F.lit("|>\n"), "content", F.lit("\n")).alias("chat")))
