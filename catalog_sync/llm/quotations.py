"""Reply-ordered conversations from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` marks, one for
each level.  The quoted passages are hashed without their line breaks and
linked to the messages that last wrote them before.  These links order the
messages, so the quotes themselves can go.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_sync.llm.storage import stored

_MARKS = re.compile(r"(?:[ \t]?>)+")
#: A line that names the writer of the quote below it.
_ATTRIBUTION = re.compile(r"\b(?:wrote|schrieb|a écrit|escribió)\s?:\s*\Z")


def parsed_quotes(text: str | None) -> tuple[str | None, list[tuple[int, str]]]:
    """A message's own text, and all its passages as ``(level, text)``; level 0 is its own.

    A passage ends at an empty line or where the level changes.
    """
    if text is None:
        return None, []
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    last = None
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if level and last == 0 and own and _ATTRIBUTION.search(own[-1]):
            own.pop()
            passages[-1][1].pop()
        if not level:
            own.append(line)
        words = line[marks.end() if marks else 0 :].split()
        if not words or level != last:
            passages.append((level, []))
        if words:
            passages[-1][1].append(" ".join(words))
        last = level
    return "\n".join(own).strip(), [(level, " ".join(lines)) for level, lines in passages if lines]


def _signs(passages: list[tuple[int, str]]) -> set[tuple[int, str]]:
    """What a message can be known by: its passages, all those of a level, and these with the next level's.

    The longer signs tell messages apart that share short passages ("Yes.").
    """
    levels: dict[int, list[str]] = {}
    for level, passage in passages:
        levels.setdefault(level, []).append(passage)
    whole = {level: "\n".join(found) for level, found in levels.items()}
    answering = {(level, f"{text}\n\n{whole[level + 1]}") for level, text in whole.items() if level + 1 in whole}
    return {*passages, *whole.items(), *answering}


def _parsed(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for own, passages in map(parsed_quotes, texts):
        hashed = {(level, blake2b(p.lower().encode("utf-8", "replace"), digest_size=16).digest()) for level, p in _signs(passages)}
        rows.append((own, [{"level": level, "hash": h} for level, h in sorted(hashed)]))
    return pd.DataFrame(rows, columns=["own", "passages"])


def _last_writers(passages: DataFrame) -> DataFrame:
    """``id, level, writers, latest`` for each quote that an earlier message wrote.

    ``latest`` is the last such message's ``sent`` and ``id``, ``writers`` how
    many there are.  All rows are sorted and cut into even parts, so a frequent
    passage may span many; each part then takes over what the ones before it found.
    """
    key = ["within", "hash"]
    order = ["sent", F.col("level") == 0, "id"]  # quotes come before what is written at the same time
    parts = stored(passages.where("within IS NOT NULL").repartitionByRange(*key, *order).withColumn("part", F.spark_partition_id()), "passages")
    written = F.when(F.col("level") == 0, F.struct("sent", "id"))
    so_far = Window.partitionBy("part", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = parts.select("part", *key, "id", "level", F.last(written, True).over(so_far).alias("own"), F.count(written).over(so_far).alias("n")).where("level > 0")

    # Only the last passage of a part can go on in the next.
    spanning = parts.groupBy("part").agg(F.max(F.struct(*key)).alias("key")).select("key.*").distinct()
    ends = parts.join(F.broadcast(spanning), key, "left_semi").groupBy("part", *key).agg(F.max(written).alias("last"), F.count(written).alias("n"))
    before = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", *key, F.max("last").over(before).alias("earlier"), F.sum("n").over(before).alias("more")).where("earlier IS NOT NULL")
    return (
        quotes.join(F.broadcast(carried), ["part", *key], "left")
        .select("id", "level", (F.col("n") + F.coalesce("more", F.lit(0))).alias("writers"), F.coalesce("own", "earlier").alias("latest"))
        .where("latest IS NOT NULL")
    )


def reply_ordered(
    messages: DataFrame, id_col: str = "message_id", order_col: str = "sent", text_col: str = "text", within_col: str | None = None
) -> DataFrame:
    """``messages`` with ``reply_to``, ``conversation``, ``depth`` and the text freed of quotes.

    A message answers the last one before it that wrote a passage it quotes; the
    least nested quotes decide, then those that the fewest messages wrote, then
    the latest such message.  It must come earlier by
    ``order_col`` and, with ``within_col``, have the same value there (a mailing
    list, say).  ``conversation`` is the opening message's id and ``depth`` the
    number of replies since, so ``conversation, depth, order_col`` sorts every
    reply behind what it answers.  A message that quotes nothing known opens a
    conversation.  A null text stays null.  Rows that repeat an id share their
    links; rows without an id or order have none and get a null conversation.
    """
    parse = F.pandas_udf(_parsed, "own string, passages array<struct<level:int,hash:binary>>").asNondeterministic()
    within = F.col(within_col) if within_col else F.lit(0)
    own = ("reply_to", "conversation", "depth")
    kept = [F.col(f"`{c}`") for c in messages.columns if c not in (*own, text_col)]
    parsed = stored(
        messages.select(
            F.struct(*kept).alias("row"),
            F.col(id_col).alias("id"),
            F.col(order_col).alias("sent"),
            within.alias("within"),
            parse(F.col(text_col).cast("string")).alias("parsed"),
        ),
        "parsed-messages",
    )
    known = parsed.where("id IS NOT NULL AND sent IS NOT NULL")
    passages = known.select("id", "sent", "within", F.explode("parsed.passages").alias("p")).select("id", "sent", "within", "p.level", "p.hash")
    best = F.max(F.struct(-F.col("level"), -F.col("writers"), "latest.sent", "latest.id"))
    answers = _last_writers(passages).groupBy("id").agg(best.getField("id").alias("reply_to"))
    links = stored(known.select("id").distinct().join(answers, "id", "left"), "replies")

    # Pointer doubling: in each turn every message looks twice as far back.
    above = links.select("id", F.coalesce("reply_to", "id").alias("top"), F.col("reply_to").isNotNull().cast("long").alias("depth"))
    while True:
        further = above.where("depth > 0").select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        above = stored(
            above.join(further, "top", "left").select(
                "id", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("more").isNotNull().alias("moved")
            ),
            "openings",
        )
        if above.where("moved").isEmpty():
            break
        above = above.drop("moved")
    placed = links.join(above, "id").select("id", "reply_to", F.col("top").alias("conversation"), "depth")
    return (
        parsed.withColumn("id", F.when(F.col("sent").isNotNull(), F.col("id")))
        .join(placed, "id", "left")
        .select("row.*", *own, F.col("parsed.own").alias(text_col))
    )
