"""Conversations from messages that quote each other.

In mail and forum archives a reply quotes what it answers: a line starts with
one ``>`` for every message it has passed through. The level-one lines of a
message are what it answers directly, deeper ones what that quoted itself. All
of them together are looked up among the messages first, so that an answer given
in many conversations is found in the right one. Where only parts are quoted,
single level-one lines link a reply to its original. Replies
then find the message that started their conversation by doubling steps, so
long threads take few passes, and are returned in reply order without quotes.

Everything is built-in expressions; no Python runs on rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.common import saved


def _lines(text: Column) -> Column:
    """Lines as structs of ``level`` (quote marks in front) and ``line`` (what follows them)."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n", -1), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, r"^(?:\s?>)*", 0), r"\s", "")).alias("level"),
        F.regexp_replace(line, r"^(?:\s?>)+ ?", "").alias("line")))


def _key(line: Column) -> Column:
    """Hash of a line's letters and digits in lower case; null if it has none."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def link_replies(messages: DataFrame) -> DataFrame:
    """The message that each reply answers: ``message_id``, ``reply_to``.

    ``messages`` has ``message_id`` (long, rising with time) and ``text``. The
    original is the earliest message that reads like the whole quoted passage,
    down to the deepest level quoted. Without one, it is the earlier message
    whose own lines cover most of the level-one text, by characters; of equals,
    the earliest. There, a line that several messages wrote counts for the first
    of them. Messages without quotes, or whose quotes nobody wrote, are not in
    the result.
    """
    keyed = F.transform(_lines(F.col("text")), lambda l: F.struct(l["level"].alias("level"), _key(l["line"]).alias("key"), F.length(l["line"]).alias("chars")))
    lines = saved(messages.where(F.col("message_id").isNotNull()).select("message_id", F.filter(keyed, lambda l: l["key"].isNotNull()).alias("lines"))
                  .withColumn("deepest", F.array_max(F.transform("lines", lambda l: l["level"]))), "message-lines")
    # A message can be quoted with all, some or none of its own quotes.
    passages = (lines.where("exists(lines, l -> l.level = 0)").select("message_id", "lines", F.explode(F.sequence(F.lit(0), "deepest")).alias("depth"))
                .groupBy(F.expr("xxhash64(transform(filter(lines, l -> l.level <= depth), l -> struct(l.level, l.key)))").alias("passage"))
                .agg(F.min("message_id").alias("reply_to")))
    quoted = lines.where("exists(lines, l -> l.level = 1)").select("message_id", F.expr(
        "xxhash64(transform(filter(lines, l -> l.level > 0), l -> struct(l.level - 1, l.key)))").alias("passage"))
    whole = saved(quoted.join(passages, "passage").where(F.col("reply_to") < F.col("message_id")).select("message_id", "reply_to"), "whole-quotes")
    single = lines.select("message_id", F.explode("lines").alias("l")).select("message_id", "l.*")
    written = single.where("level = 0").groupBy("key").agg(F.min("message_id").alias("original"))
    votes = (single.where("level = 1").join(whole, "message_id", "left_anti").join(written, "key").where(F.col("original") < F.col("message_id"))
             .groupBy("message_id", "original").agg(F.sum("chars").alias("chars")))
    best = F.max(F.struct("chars", (-F.col("original")).alias("back")))
    return whole.unionByName(votes.groupBy("message_id").agg(best.alias("best")).select("message_id", (-F.col("best.back")).alias("reply_to")))


def _threads(ids: DataFrame, replies: DataFrame) -> DataFrame:
    """``message_id``, ``conversation_id`` (its first message), ``depth`` and ``reply_to`` of every message.

    Every pass replaces the message a thread points at by what that one points at, and adds their distances.
    """
    state = saved(ids.join(replies, "message_id", "left").select(
        "message_id", F.coalesce("reply_to", "message_id").alias("top"),
        F.col("reply_to").isNotNull().cast("long").alias("depth"), "reply_to"), "threads")
    while True:
        above = state.where("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("__top"), F.col("depth").alias("__depth"))
        if above.join(state.where("depth > 0").select("top").distinct(), "top", "left_semi").isEmpty():
            return state.withColumnRenamed("top", "conversation_id")
        state = saved(state.join(above, "top", "left").select(
            "message_id", F.coalesce("__top", "top").alias("top"),
            (F.col("depth") + F.coalesce("__depth", F.lit(0))).alias("depth"), "reply_to"), "threads")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Every message in its conversation, without what it quotes.

    ``messages`` has ``message_id``, ``role`` and ``text``; other columns are
    ignored. Returns ``conversation_id`` (the id of the first message),
    ``depth`` (replies between both), ``message_id``, ``reply_to`` (null for a
    first message), ``role`` and ``text``, sorted by conversation, depth and
    message, one row a message, so no conversation has to fit into one task. A
    null text is empty; rows without an id are left out; of rows with the same
    id, which must be copies, one stays.
    """
    messages = messages.where(F.col("message_id").isNotNull()).select("message_id", "role", "text").dropDuplicates(["message_id"])
    own = F.array_join(F.transform(F.filter(_lines(F.col("text")), lambda l: l["level"] == 0), lambda l: l["line"]), "\n")
    threads = _threads(messages.select("message_id"), link_replies(messages))
    order = ["conversation_id", "depth", "message_id"]
    return (messages.withColumn("text", F.btrim(own, F.lit(" \t\r\n"))).join(threads, "message_id").select(*order, "reply_to", "role", "text")
            .repartitionByRange(*order).sortWithinPartitions(*order))
