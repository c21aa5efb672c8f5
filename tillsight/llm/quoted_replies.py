"""Conversations rebuilt from messages that quote each other.

Mail and forum replies repeat what they answer, with one ``>`` per level. Each
message is cut into passages of one quote level, passages are normalised and
hashed, and a quoted passage leads to the latest earlier message that wrote it;
where several did, the quotes within the quote tell them apart. The
nearest level that can be linked gives the message answered; following these
links gives the conversation and the depth of each reply. The quotes themselves
are dropped.

All of it is DataFrame operations, and no step gathers a conversation: a text
quoted by very many messages is one row on the side it is looked up in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.texts import stored

QUOTE_MARKS = r"^[ \t]*((?:>[ \t]?)+)"


def quote_lines(body):
    """The lines of a message as an array of (level, text), quote marks taken off."""
    return F.transform(
        F.split(F.coalesce(body, F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 1), r"[ \t]", "")).alias("level"),
            F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"[\x00-\x1F]", " ").alias("text"),
        ),
    )


def passages_of(lines):
    """The passages of a message as an array of (level, text): runs of lines with the same quote level.

    Blank lines separate passages. Lines of one passage are joined by spaces, so
    re-wrapped quotes stay equal.
    """
    levels = F.transform(lines, lambda line: F.when(F.trim(line["text"]) != "", line["level"]))
    before = F.concat(F.array(F.lit(None).cast("int")), levels)
    # control characters, which the lines no longer hold, mark where a new passage starts
    joined = F.zip_with(
        lines,
        F.slice(before, 1, F.size(lines)),
        lambda line, last: F.concat(
            F.when(line["level"] == last, " ").otherwise(
                F.concat(F.lit("\x01"), line["level"].cast("string"), F.lit("\x02"))
            ),
            line["text"],
        ),
    )
    parts = F.transform(
        F.filter(F.split(F.array_join(joined, ""), "\x01"), lambda part: part != ""),
        lambda part: F.struct(
            F.substring_index(part, "\x02", 1).cast("int").alias("level"),
            F.trim(F.regexp_replace(F.substring_index(part, "\x02", -1), " +", " ")).alias("text"),
        ),
    )
    return F.filter(parts, lambda part: part["text"] != "")


def passage_keys(passages: DataFrame) -> DataFrame:
    """Each passage under up to four keys: its text alone, with its whole level, with the next level, with both.

    A quote and its writer share more of them, the more they agree; ``closeness`` is higher for the later ones.
    """
    level_hash = F.transform(
        F.array_distinct(F.transform("passages", lambda part: part["level"])),
        lambda level: F.struct(
            level,
            F.xxhash64(F.transform(F.filter("passages", lambda part: part["level"] == level), lambda part: F.lower(part["text"]))),
        ),
    )
    parts = passages.withColumn("levels", F.map_from_entries(level_hash))
    parts = parts.select("scope", "id", "sent", "levels", F.inline("passages"))
    whole, deeper = F.col("levels")[F.col("level")], F.col("levels")[F.col("level") + 1]

    def key(closeness, *context):
        hashed = F.xxhash64("scope", F.lower("text"), F.lit(closeness), *context)
        return F.struct(F.lit(closeness).alias("closeness"), hashed.alias("key"))

    keys = F.array(key(0), key(1, whole))
    keys = F.when(deeper.isNull(), keys).otherwise(F.concat(keys, F.array(key(2, deeper), key(3, whole, deeper))))
    return parts.select("scope", "id", "sent", "level", F.inline(keys))


def latest_writers(keys: DataFrame) -> DataFrame:
    """The quoted keys that were written before, each with its latest earlier ``writer`` (sent, id).

    Keys are sorted by time and looked up within a stretch of time first, so
    that a text written very often is spread over many tasks.
    """
    order = ["sent", "writes", "id"]
    # stored before the sort, which reads its input twice
    events = stored(keys.withColumn("writes", F.col("level") == 0))
    # at the same time quotes come first, as they can't quote what is sent just then
    events = events.orderBy("key", *order)
    events = stored(events.withColumn("stretch", F.spark_partition_id()))
    writer = F.when(F.col("writes"), F.struct("sent", "id"))
    before = Window.partitionBy("key", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    quotes = events.withColumn("near", F.last(writer, ignorenulls=True).over(before)).where("not writes")
    stretches = events.groupBy("key", "stretch").agg(F.max(writer).alias("last"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("key", "stretch", F.max("last").over(earlier).alias("far")).where("far is not null")
    found = quotes.join(stretches, ["key", "stretch"], "left").withColumn("writer", F.coalesce("near", "far"))
    return found.where("writer is not null").select("scope", "id", "level", "closeness", "writer")


def link_quotes(
    messages: DataFrame, id_column: str, order_column: str, body_column: str, scope_column: str | None = None
) -> DataFrame:
    """One row per message: scope, id, sent, text without quotes, and the message it answers, ``levels`` up.

    A quoted passage belongs to the latest message sent before that wrote it
    itself, within the scope if one is given. Of several candidates at a level,
    the one that quotes what is quoted one level deeper wins, then the one whose
    whole text is quoted, the one with most passages, and the latest. Messages
    that answer none have a null ``answers``.
    """
    scope = F.col(scope_column) if scope_column else F.lit(None).cast("string")
    rows = messages.select(
        scope.alias("scope"),
        F.col(id_column).alias("id"),
        F.col(order_column).alias("sent"),
        F.col(body_column).alias("body"),
    )
    # repeated ids are one message; which body counts doesn't depend on the order of rows
    rows = rows.groupBy("scope", "id").agg(F.min(F.struct("sent", "body")).alias("m"))
    rows = stored(rows.select("scope", "id", "m.sent", quote_lines(F.col("m.body")).alias("lines")))
    own = F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["text"])
    texts = rows.select("scope", "id", "sent", F.trim(F.array_join(own, "\n"), F.lit(" \n")).alias("text"))

    passages = rows.where("sent is not null").select("scope", "id", "sent", passages_of(F.col("lines")).alias("passages"))
    linked = latest_writers(passage_keys(passages))
    votes = linked.groupBy("scope", "id", "level", "writer")
    votes = votes.agg(F.max("closeness").alias("closeness"), F.count(F.lit(1)).alias("votes"))
    best = F.max(F.struct((-F.col("level")).alias("up"), "closeness", "votes", "writer")).alias("best")
    nearest = votes.groupBy("scope", "id").agg(best)
    nearest = nearest.select(
        F.col("scope").alias("_scope"),
        F.col("id").alias("_id"),
        F.col("best.writer.id").alias("answers"),
        (-F.col("best.up")).alias("levels"),
    )
    both = F.col("scope").eqNullSafe(F.col("_scope")) & F.col("id").eqNullSafe(F.col("_id"))
    return texts.join(nearest, both, "left").drop("_scope", "_id")


def reply_conversations(
    messages: DataFrame,
    id_column: str = "message_id",
    order_column: str = "sent",
    body_column: str = "body",
    scope_column: str | None = None,
) -> DataFrame:
    """Messages without quotes, in conversations: scope, conversation_id, depth, sent, message_id, answers, text.

    ``conversation_id`` is the message at the start of the chain of answers and
    ``depth`` the replies between; sorting by ``conversation_id``, ``depth`` and
    ``sent`` reads a conversation in reply order. Messages that quote nothing
    known start a conversation. Null and empty bodies give an empty text.
    Repeated ids within a scope are one message, null ids too. Other columns of
    the input are left out.
    """
    linked = stored(link_quotes(messages, id_column, order_column, body_column, scope_column))
    # each round doubles the length of the chains followed; answers are always older, so chains end
    chains = linked.select("scope", "id", F.col("answers").alias("start"), F.col("levels").cast("int").alias("depth"))
    open_chains = chains = stored(chains.where("start is not null"))
    ended = open_chains.limit(0)
    while not open_chains.isEmpty():
        further = chains.select(
            F.col("scope").alias("_scope"), F.col("id").alias("_id"), F.col("start").alias("_start"), F.col("depth").alias("_depth")
        )
        same = F.col("scope").eqNullSafe(F.col("_scope")) & (F.col("start") == F.col("_id"))
        longer = stored(
            open_chains.join(further, same, "left").select(
                "scope",
                "id",
                F.coalesce("_start", "start").alias("start"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
                F.col("_start").isNotNull().alias("moved"),
            )
        )
        # chains that have reached their first message take no part in further rounds
        ended = ended.union(longer.where("not moved").drop("moved"))
        open_chains = longer.where("moved").drop("moved")
        chains = ended.union(open_chains)
    chains = ended
    chains = chains.select(F.col("scope").alias("_scope"), F.col("id").alias("_id"), "start", "depth")
    both = F.col("scope").eqNullSafe(F.col("_scope")) & F.col("id").eqNullSafe(F.col("_id"))
    return linked.join(chains, both, "left").select(
        "scope",
        F.coalesce("start", "id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent",
        F.col("id").alias("message_id"),
        "answers",
        "text",
    )
