"""Benchmark decontamination by greedy string tiling.

A text leaks a benchmark item when non-overlapping word runs that both share
cover enough of the item, in whatever order they stand.  Runs are found by
rolling (Karp-Rabin) hashes of ``min_match`` words: texts and items meet on
shared hashes, and consecutive shared hashes make longer runs.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_sync.llm.slots import in_marked, marked_slots
from catalog_sync.llm.storage import stored
from catalog_sync.llm.words import hashed_words, shingle_hashes, text_blocks


def greedy_tiles(places: np.ndarray, hashes: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(text word, item word, words)``: always the longest match that overlaps no earlier tile.

    ``places`` and ``hashes`` are the text's runs of ``min_match`` words that any
    item has too, ``item`` all runs of the item.  Equally long matches are
    taken in text order.
    """
    order = np.argsort(item, kind="stable")
    low, high = (np.searchsorted(item[order], hashes, side=side) for side in ("left", "right"))
    n = high - low
    text = np.repeat(places, n)
    other = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
    along = np.lexsort((text, text - other))  # matches that go on lie next to each other
    text, other = text[along], other[along]
    fresh = np.flatnonzero(np.append(True, (np.diff(text) != 1) | (np.diff(other) != 1))) if len(text) else np.zeros(0, int)
    lengths = np.diff(np.append(fresh, len(text))) + min_match - 1
    heap = [(-int(k), int(a), int(b)) for k, a, b in zip(lengths, text[fresh], other[fresh], strict=True)]
    heapq.heapify(heap)
    in_text, in_item, tiles = set(), set(), []
    while heap:
        k, a, b = heapq.heappop(heap)
        free = [i for i in range(-k) if a + i not in in_text and b + i not in in_item]
        if len(free) == -k:
            tiles.append((a, b, -k))
            in_text.update(range(a, a - k))
            in_item.update(range(b, b - k))
            continue
        start = 0
        for stop in range(1, len(free) + 1):  # what earlier tiles left of it
            if stop == len(free) or free[stop] != free[stop - 1] + 1:
                if stop - start >= min_match:
                    heapq.heappush(heap, (start - stop, a + free[start], b + free[start]))
                start = stop
    return tiles


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = 4,
    min_coverage: float = 0.6,
) -> DataFrame:
    """``id_col, item_col, coverage, tiles`` for each text and each benchmark item it leaks.

    ``coverage`` is the share of the item's words under the tiles, each a struct
    of ``text_word``, ``item_word`` and ``words``.  In a reordered item, a sentence
    of fewer than ``min_match`` words counts only with its neighbours.  Null texts and texts or items
    of fewer than ``min_match`` words leak nothing.  Rows that repeat an id give
    a row each.
    """

    def item_runs(batches):
        for batch in text_blocks(batches):
            words = hashed_words(batch["text"])
            runs = [shingle_hashes(words.of(i), min_match).view(np.int64) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch["item"], pa.array(np.diff(words.first)), pa.array(runs, pa.list_(pa.int64()))], names=["item", "n_words", "runs"])

    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    schema = T.StructType([items.schema["item"], T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(T.LongType()))])
    items = stored(items.mapInArrow(item_runs, schema).where(F.col("n_words") >= min_match).withColumn("key", F.monotonically_increasing_id()), "benchmark-runs")
    seeds = items.select("key", "n_words", F.explode("runs").alias("run")).groupBy("key", "n_words", "run").agg(F.count("*").alias("places"))
    shared = marked_slots(seeds, F.col("run"))

    def text_runs(batches):
        for batch in text_blocks(batches):
            words = hashed_words(batch["text"])
            rows, places, runs = [], [], []
            for i in range(batch.num_rows):
                found = words.of(i)
                if len(found) >= min_match:
                    hashes = shingle_hashes(found, min_match)
                    at = np.flatnonzero(in_marked(shared.value, hashes))
                    if len(at):
                        rows.append(i)
                        places.append(at)
                        runs.append(hashes[at].view(np.int64))
            columns = [batch["id"].take(pa.array(rows, pa.int64())), pa.array(places, pa.list_(pa.int64())), pa.array(runs, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "places", "hashes"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([texts.schema["id"], T.StructField("places", longs), T.StructField("hashes", longs)])
    texts = stored(texts.mapInArrow(text_runs, schema).withColumn("row", F.monotonically_increasing_id()), "text-runs")
    pairs = (
        texts.select("row", F.explode(F.array_distinct("hashes")).alias("run"))
        .join(seeds, "run")
        .groupBy("row", "key", "n_words")
        .agg(F.sum("places").alias("places"))
        .where(F.col("places") * min_match >= F.col("n_words") * min_coverage)  # a run covers so many words at most in each place
        .select("row", "key")
    )

    def tile(batches):
        for batch in batches:
            found = [
                greedy_tiles(*(np.array(x.as_py(), dtype=np.int64) for x in row), min_match)
                for row in zip(batch["places"], batch["hashes"], batch["runs"], strict=True)
            ]
            covered = np.array([sum(n for _, _, n in tiles) for tiles in found]) / batch["n_words"].to_numpy()
            tiles = pa.array([[dict(zip(("text_word", "item_word", "words"), t, strict=True)) for t in tiles] for tiles in found], _TILES)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["item"], pa.array(covered), tiles], names=["id", "item", "coverage", "tiles"])

    joined = pairs.join(texts, "row").join(items, "key").select("id", "item", "n_words", "places", "hashes", "runs")
    schema = T.StructType([texts.schema["id"], items.schema["item"], *T._parse_datatype_string(f"coverage double, tiles {_TILES_SQL}").fields])
    tiled = joined.mapInArrow(tile, schema).where(F.col("coverage") >= min_coverage)
    return tiled.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "tiles")


_TILES = pa.list_(pa.struct([("text_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))
_TILES_SQL = "array<struct<text_word:bigint,item_word:bigint,words:bigint>>"
