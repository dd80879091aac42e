"""Passages that several texts share, by sparse suffixes.

A full suffix array would hold a suffix for every word.  Here only those at
minimisers stay: of each stretch of words, the place whose next words have the
smallest hash.  Equal stretches pick the same place, so any two passages of
``min_words`` equal words share a suffix.

1. Suffixes that start alike, by a hash of their first words, mark possible
   repeats.
2. There the match is extended: the passages of ``min_words`` words around the
   shared place, from the furthest to the left to the furthest to the right, are
   compared with those around all others.  The neighbour in sorted order would
   not do: it has the longest match to the right, while another suffix may share
   more to the left.
3. Passages found twice join to spans of any length.

Suffixes with equal surroundings, as copies have them, are compared as one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_sync.llm.slots import in_marked, marked_slots
from catalog_sync.llm.storage import stored
from catalog_sync.llm.words import hashed_words, mixed, text_blocks

_BASE = 0xD6E8FEB86659FD93
SPANS = "array<struct<start:int,end:int>>"


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hashes of ``size`` words, put together from runs of powers of two."""
    whole, length, power, width = None, 0, words, 1
    while True:
        if size & width:
            part = power[length : len(words) - size + 1 + length]
            whole = part if whole is None else whole * np.uint64(pow(_BASE, width, 1 << 64)) + part
            length += width
        if width * 2 > size:
            return mixed(whole)
        power = power[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + power[width:]
        width *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` neighbouring values, the first of equal ones."""
    places, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        span += step
    return places


class _Suffixes:
    """The suffixes of one batch of texts and the passages around them."""

    def __init__(self, texts: pa.Array, min_words: int):
        words = hashed_words(texts)
        starts = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes)) >= min_words
        self.key = np.zeros(0, np.uint64)
        if not starts.any():
            return
        ahead = min_words // 2 + 1  # words compared in the first step
        begins = _runs(words.hashes, ahead)
        chosen = _least(begins, min_words - ahead + 1)
        at = np.flatnonzero(starts)  # a passage starts at each of these words
        chosen = chosen[at]
        text = np.searchsorted(words.first, at, side="right") - 1
        new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]))
        self.first = np.flatnonzero(new)  # of each suffix's passages
        self.key = begins[chosen[self.first]]
        self.passages = _runs(words.hashes, min_words)[at]
        self.text = text[self.first]
        self.start = (at - words.first[text])[self.first]
        self.n = np.diff(np.append(self.first, len(at)))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``id_col, repeated, surplus``: the repeated spans of each text that has some.

    A span is repeated when each of its words lies in a passage of ``min_words``
    words that stands elsewhere too, in the same text or another.  It is surplus
    where the passage is not the first one, by id and place.  Spans count words
    from 0; ``end`` lies behind the last.  Null texts and texts of fewer than
    ``min_words`` words have none.  Rows without an id take no part; rows that
    repeat an id are taken together as one text with the spans of all.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")

    def suffixes(batches):
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_Suffixes(batch["text"], min_words).key.view(np.int64))], names=["key"])

    alike = texts.select("text").mapInArrow(suffixes, "key long").groupBy("key").count().where("count > 1")
    hashed = texts.select("*", F.xxhash64("id").alias("id_hash"))
    places = stored(_places(hashed, marked_slots(alike, F.col("key")), min_words), "passage-places")

    # Equal surroundings are one block, known by its first place.
    first = F.min(F.struct("id", "start", "place")).alias("first")
    blocks = stored(places.groupBy("key", "block").agg(F.count("*").alias("n"), first), "passage-blocks")
    several = blocks.groupBy("key").agg(F.count("*").alias("blocks"), F.sum("n").alias("places")).where("places > 1")
    blocks = stored(blocks.join(several.drop("places"), "key"), "repeated-blocks")

    # Only blocks of one suffix that differ are compared passage by passage.
    differing = blocks.where("blocks > 1").select("key", "block", "n", "first")
    opened = (
        _passages(hashed, marked_slots(differing, F.col("first.place")), min_words)
        .join(differing, ["key", "block"])
        .where("id = first.id AND start = first.start")
        .dropDuplicates(["key", "block"])
        .select("key", "block", "n", "id", "start", F.posexplode("passages").alias("offset", "passage"))
    )
    opened = stored(opened, "opened-passages")
    place = F.struct("id", (F.col("start") + F.col("offset")).alias("at"))
    twice = opened.groupBy("passage").agg(F.sum("n").alias("times"), F.min(place).alias("earliest")).where("times > 1")
    offsets = (
        opened.join(twice, "passage")
        .groupBy("key", "block")
        .agg(F.collect_list("offset").alias("repeated"), F.collect_list(F.when(place == F.col("earliest"), F.col("offset"))).alias("kept"))
    )
    none = F.lit(None).cast("array<int>")
    whole = blocks.where("blocks = 1").select("key", "block", "first", none.alias("repeated"), none.alias("kept"))
    parts = differing.join(offsets, ["key", "block"]).select("key", "block", "first", "repeated", "kept")
    own = (F.col("id") == F.col("first.id")) & (F.col("start") == F.col("first.start"))
    found = places.join(whole.union(parts), ["key", "block"]).select(
        "id", F.struct("start", "passages", "repeated", F.when(own, F.col("kept")).otherwise(F.array().cast("array<int>")).alias("kept")).alias("block")
    )

    @F.pandas_udf(f"repeated {SPANS}, surplus {SPANS}")
    def joined(blocks: pd.Series) -> pd.DataFrame:
        rows = []
        for found in blocks:
            repeated = {at for b in found for at in _starts(b, "repeated")}
            kept = {at for b in found for at in _starts(b, "kept")}
            rows.append((_spans(repeated, min_words), _without(_spans(repeated - kept, min_words), _spans(kept, min_words))))
        return pd.DataFrame(rows, columns=["repeated", "surplus"])

    spans = found.groupBy("id").agg(F.collect_list("block").alias("blocks")).select("id", joined("blocks").alias("spans"))
    return spans.select(F.col("id").alias(id_col), "spans.repeated", "spans.surplus")


def _starts(block, which: str):
    """Where the passages of a block start; without a list, all of them count."""
    offsets = block[which]
    return (block["start"] + i for i in (range(block["passages"]) if offsets is None else offsets))


def _place_marks(id_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mixed(id_hashes + mixed(starts.astype(np.uint64) + np.uint64(1)))


def _places(texts: DataFrame, shared: Broadcast, min_words: int) -> DataFrame:
    """A narrow row for each suffix with a marked key: its place, and one hash for all passages around it."""

    def run(batches):
        for batch in text_blocks(batches):
            found = _Suffixes(batch["text"], min_words)
            if not len(found.key):
                continue
            kept = np.flatnonzero(in_marked(shared.value, found.key))
            text, start = found.text[kept], found.start[kept]
            sums = np.add.reduceat(mixed(found.passages + np.repeat(found.key, found.n)), found.first)[kept]
            marks = _place_marks(batch["id_hash"].to_numpy().view(np.uint64)[text], start)
            longs = [pa.array(x.view(np.int64)) for x in (found.key[kept], sums, marks)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(found.n[kept].astype(np.int32)), *longs],
                names=["id", "start", "passages", "key", "block", "place"],
            )

    ints = [T.StructField(c, T.IntegerType()) for c in ("start", "passages")]
    longs = [T.StructField(c, T.LongType()) for c in ("key", "block", "place")]
    return texts.mapInArrow(run, T.StructType([texts.schema["id"], *ints, *longs]))


def _passages(texts: DataFrame, wanted: Broadcast, min_words: int) -> DataFrame:
    """The hashes of all passages around each suffix whose place is marked."""

    def run(batches):
        for batch in text_blocks(batches):
            found = _Suffixes(batch["text"], min_words)
            if not len(found.key):
                continue
            marks = _place_marks(batch["id_hash"].to_numpy().view(np.uint64)[found.text], found.start)
            kept = np.flatnonzero(in_marked(wanted.value, marks))
            n = found.n[kept]
            ends = np.append(0, np.cumsum(n))
            flat = found.passages[np.repeat(found.first[kept] - ends[:-1], n) + np.arange(n.sum())]
            sums = np.add.reduceat(mixed(found.passages + np.repeat(found.key, found.n)), found.first)[kept]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(found.text[kept])),
                    pa.array(found.start[kept].astype(np.int32)),
                    pa.array(found.key[kept].view(np.int64)),
                    pa.array(sums.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.view(np.int64))),
                ],
                names=["id", "start", "key", "block", "passages"],
            )

    longs = [T.StructField(c, T.LongType()) for c in ("key", "block")]
    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("start", T.IntegerType()),
            *longs,
            T.StructField("passages", T.ArrayType(T.LongType())),
        ]
    )
    return texts.mapInArrow(run, schema)


def _spans(starts: set[int], width: int) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for at in sorted(starts):
        if out and at <= out[-1]["end"]:
            out[-1]["end"] = at + width
        else:
            out.append({"start": at, "end": at + width})
    return out


def _without(spans: list[dict[str, int]], kept: list[dict[str, int]]) -> list[dict[str, int]]:
    """What of ``spans`` lies outside of ``kept``: words of a first passage stay."""
    out = []
    for span in spans:
        at = span["start"]
        for other in kept:
            if other["end"] > at and other["start"] < span["end"]:
                if other["start"] > at:
                    out.append({"start": at, "end": other["start"]})
                at = max(at, other["end"])
        if at < span["end"]:
            out.append({"start": at, "end": span["end"]})
    return out


def cut_words(text: str | None, spans) -> str | None:
    """``text`` without the words of ``spans`` and the white space behind them."""
    if text is None or spans is None or not len(spans):
        return text
    data = text.encode("utf-8", "surrogatepass")
    words = hashed_words(pa.array([data]).cast(pa.string()))
    edges = np.append(words.starts, len(data))
    out, at = [], 0
    for span in spans:
        out.append(data[at : edges[span["start"]]])
        at = edges[min(span["end"], len(words.starts))]
    return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")
