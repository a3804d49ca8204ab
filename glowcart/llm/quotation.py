"""Conversations in reply order, rebuilt from what messages quote of each other.

Lines that start with ``>`` quote another message, and quote marks add up where quotes are quoted. Each
line, without its marks and with white space and case evened out, is hashed. A quoted line belongs to the
latest earlier message of the conversation that wrote it itself. A message answers the one that most of
its outermost quotes belong to. The messages that hang together by answers form a thread.

The search for the latest writer sorts equal lines of a conversation by turn instead of pairing them, so a
line that everybody repeats costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart.session import cut_lineage

QUOTE_MARKS = r"^\s*((?:>\s*)+)"


def message_lines(messages: DataFrame) -> DataFrame:
    """(conversation, turn, level, hash) of each line that isn't blank; level 0 is the message's own."""
    lines = messages.select("conversation", "turn", F.explode(F.split("text", r"\r?\n")).alias("line"))
    marks = F.regexp_extract("line", QUOTE_MARKS, 1)
    plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", QUOTE_MARKS, ""), r"\s+", " ")))
    lines = lines.select("conversation", "turn", F.length(F.regexp_replace(marks, r"\s", "")).alias("level"), plain.alias("plain"))
    return lines.where("plain != ''").select("conversation", "turn", "level", F.xxhash64("plain").alias("hash"))


def answers(lines: DataFrame) -> DataFrame:
    """(conversation, turn, reply_to, lines): the message that each message's outermost quotes come from."""
    own_first = Window.partitionBy("conversation", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    writers = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(own_first)
    linked = lines.distinct().withColumn("source", writers).where((F.col("level") == 1) & F.col("source").isNotNull())
    votes = linked.groupBy("conversation", "turn", "source").agg(F.count("*").alias("lines"))
    most = votes.groupBy("conversation", "turn").agg(F.max(F.struct("lines", "source")).alias("m"))
    return most.select("conversation", "turn", F.col("m.source").alias("reply_to"), F.col("m.lines").alias("lines"))


def thread_starts(found: DataFrame) -> DataFrame:
    """(conversation, turn, thread) for messages that answer another: the turn that the chain of answers
    starts with. Each step doubles how far a message looks back along its chain; those at its start
    are done and only looked up from then on."""
    open_links, done = found.select("conversation", "turn", F.col("reply_to").alias("thread")), None
    while True:
        known = open_links if done is None else open_links.union(done)
        further = known.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        step = cut_lineage(open_links.join(further, ["conversation", "thread"], "left").select(
            "conversation", "turn", F.coalesce("further", "thread").alias("thread"), F.col("further").isNotNull().alias("moved")))
        ended, open_links = step.where("not moved").drop("moved"), step.where("moved").drop("moved")
        done = ended if done is None else done.union(ended)
        if open_links.isEmpty():
            return done


def reply_ordered(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """(conversation, thread, turn, role, reply_to, n_quoted, text) for each message, without quotes.

    ``thread`` is the turn that the thread starts with. Sorted by conversation, thread and turn, each
    message follows the one it answers. ``reply_to`` is null where nothing is quoted or no earlier
    message wrote it. Null texts are empty. Messages with a null conversation or turn stand alone,
    and rows that repeat a turn are answered together. Other columns are ignored.
    """
    messages = messages.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                               F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = messages.where(F.col("conversation").isNotNull() & F.col("turn").isNotNull())
    found = cut_lineage(answers(message_lines(keyed)))
    threads = thread_starts(found)
    own = F.array_join(F.filter(F.split("text", r"\r?\n"), lambda line: ~line.rlike(QUOTE_MARKS)), "\n")
    ordered = messages.join(found, ["conversation", "turn"], "left").join(threads, ["conversation", "turn"], "left")
    return ordered.select(F.col("conversation").alias(conversation), F.coalesce("thread", "turn").alias("thread"),
                          F.col("turn").alias(turn), F.col("role").alias(role), "reply_to",
                          F.coalesce("lines", F.lit(0)).alias("n_quoted"), F.trim(own).alias(text))
