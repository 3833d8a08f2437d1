"""Conversations rebuilt from messages that quote each other.

Each message is split by quote level (leading `>` marks). What a reply quotes
at the first level is looked up, normalised and hashed, among the texts of
other messages: its whole quote as a message's whole body, the quoted text together
with what it quotes itself, or single paragraphs. The message found is the parent; chains of parents give the
conversation and the order of replies. The same words may occur in many
messages, as greetings do: a reply belongs to the latest one before it.
Everything is built-in functions, windows and joins.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.joins import join_values
from salesflow.operators.materialize import CheckpointTables

_MARKS = r"^((?:>[ \t]?)*)"
_ATTRIBUTION = r"(?i)^\S.*\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _lines(text: Column) -> Column:
    """Lines with their quote level; attribution lines are dropped."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", "")).alias("level"),
            F.regexp_replace(line, _MARKS, "").alias("words"),
        ),
    )
    return F.filter(lines, lambda line: ~line["words"].rlike(_ATTRIBUTION))


def _at_level(lines: Column, level: int) -> Column:
    """The text of one level; other levels leave empty lines."""
    return F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["words"]).otherwise("")), "\n")


def _paragraphs(lines: Column, level: int) -> Column:
    parts = F.transform(F.split(_at_level(lines, level), r"\n[ \t]*\n"), _normal)
    return F.array_distinct(F.filter(parts, lambda part: part != ""))


def _body(lines: Column, strip: int) -> Column:
    """A whole message, or with `strip` 1 what it quotes, as the one quoted wrote it."""
    inner = F.filter(lines, lambda line: line["level"] >= strip)
    return _normal(F.array_join(F.transform(inner, lambda line: F.concat(F.repeat(F.lit(">"), line["level"] - strip), line["words"])), "\n"))


def _letters(lines: Column, first: int, last: int | None = None) -> Column:
    """How many characters other than spaces the levels from `first` to `last` have."""
    inner = F.filter(lines, lambda line: (line["level"] >= first) & (line["level"] <= last if last is not None else F.lit(True)))
    return F.length(F.regexp_replace(F.array_join(F.transform(inner, lambda line: line["words"]), ""), r"\s", ""))


def _keys(lines: Column, level: int) -> Column:
    """Hashes under which a text is found: its body, its text with the next level, and its paragraphs.

    Replies often repeat fewer levels than the message they answer has; the next
    level still tells apart messages of the same words, such as thanks. Each key
    has the number of letters it covers and whether it is more than a paragraph.
    Nothing is found by an empty text.
    """
    entry = lambda text, letters, whole: F.struct(F.unhex(F.sha2(text, 256)).alias("key"), letters.alias("letters"), F.lit(whole).alias("whole"))
    body = entry(F.concat(F.lit("body "), _body(lines, level)), _letters(lines, level), True)
    nested = F.concat(F.lit("text "), _normal(_at_level(lines, level)), F.lit("\n> "), _normal(_at_level(lines, level + 1)))
    parts = F.transform(_paragraphs(lines, level), lambda p: entry(p, F.length(F.regexp_replace(p, r"\s", "")), False))
    return F.filter(F.concat(F.array(body, entry(nested, _letters(lines, level, level + 1), True)), parts), lambda k: k["letters"] > 0)


def _latest_before(quoted: DataFrame, held: DataFrame, width: int) -> DataFrame:
    """Add to each quoted key `found`, the latest message before the quoting one that holds the key.

    A text may be so common that its messages would fill a task. They are
    looked through in blocks of `width` ids, and what the blocks before hold is
    carried over as one id a block.
    """
    rows = quoted.select("key", "message_id", "letters", "whole", F.lit(None).cast("long").alias("holder")).unionByName(
        held.select("key", "message_id", F.col("message_id").alias("holder")), allowMissingColumns=True
    ).withColumn("block", F.floor(F.col("message_id") / width))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # A message that quotes what it says itself comes before itself, so it isn't found.
    inside = rows.withColumn("near", F.max("holder").over(earlier("key", "block").orderBy("message_id", F.col("holder").isNotNull())))
    blocks = rows.groupBy("key", "block").agg(F.max("holder").alias("last"))
    carried = blocks.select("key", "block", F.max("last").over(earlier("key").orderBy("block")).alias("far"))
    return inside.where("holder is null").join(carried, ["key", "block"]).withColumn("found", F.coalesce("near", "far")).where("found is not null")


def link_replies(messages: DataFrame) -> DataFrame:
    """message_id, parent_id, role and text without quotes of every message.

    message_id is a whole number that grows with time. The parent is an earlier
    message that holds what the reply quotes: the one that accounts for most of
    the quoted letters; if equal, one that matches as a whole rather than by a
    paragraph; then the latest. Without such a message parent_id is NULL.
    Missing and empty texts quote nothing and aren't found. Rows without
    message_id are left out; of rows with one message_id the greatest text stays.
    role is NULL if `messages` has no such column; other columns are ignored.
    """
    save = CheckpointTables(messages.sparkSession, "replies")
    role = F.col("role") if "role" in messages.columns else F.lit(None)
    rows = messages.where(F.col("message_id").isNotNull()).select(F.col("message_id").cast("long"), F.struct("text", role.cast("string").alias("role")).alias("said"))
    split = save(rows.groupBy("message_id").agg(F.max("said").alias("said")).select("message_id", "said.role", _lines(F.col("said.text")).alias("lines")))
    first, last = split.agg(F.min("message_id"), F.max("message_id")).first()
    # With blocks as long as there are blocks, neither gets long.
    width = isqrt((last or 0) - (first or 0)) + 1
    held = split.select("message_id", F.explode(_keys(F.col("lines"), 0)).alias("k")).select("message_id", "k.key")
    quoted = split.where(F.exists("lines", lambda line: line["level"] > 0)).select("message_id", F.explode(_keys(F.col("lines"), 1)).alias("k")).select("message_id", "k.*")
    parents = _latest_before(quoted, held, width).groupBy("message_id").agg(F.max(F.struct("letters", "whole", "found")).getField("found").alias("parent_id"))
    own = F.regexp_replace(F.regexp_replace(_at_level(F.col("lines"), 0), r"\n{3,}", "\n\n"), r"^\s+|\s+$", "")
    return split.select("message_id", "role", own.alias("text")).join(parents, "message_id", "left").select("message_id", "parent_id", "role", "text")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Every message with its conversation and its place in it.

    Adds to `link_replies` conversation_id, the first message's id, and depth,
    the number of replies above. In order of (conversation_id, depth,
    message_id) each message follows the one it answers.
    """
    save = CheckpointTables(messages.sparkSession, "quotations")
    linked = save(link_replies(messages))
    root = F.col("parent_id").isNull()
    above = save(linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), (~root).cast("int").alias("depth"), root.alias("done")))
    # Each round doubles the distance looked back, for messages whose beginning isn't found yet.
    while size := (pending := above.where("not done").drop("done")).count():
        further = above.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), "done")
        answered = pending.groupBy("top").agg(F.count(F.lit(1)).alias("n")).join(further, "top")
        hop = join_values(pending, answered, "top", size).select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "done")
        above = save(above.where("done").union(hop))
    return linked.join(above, "message_id").select("message_id", F.col("top").alias("conversation_id"), "parent_id", "depth", "role", "text")
