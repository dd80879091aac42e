"""Phrases whose words stand together more often than their parts suggest.

Texts are stored as chunks of word codes.  Words that occur often enough get
ids; each chunk's runs of ids are counted in a counting quotient filter, and the
filters of all chunks are split by quotient and merged until each range of
quotients has one.  Only phrases and words that occur often enough are joined
with their parts, so nothing grows with the square of anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_sync.llm.quotient_filter import Packed, PhraseLayout
from catalog_sync.llm.storage import stored
from catalog_sync.operators.ids import assign_ids

#: A phrase never crosses one of these characters.
SEPARATORS = r"[.,;:!?\n-\r]"
BLANKS = r"[ \t]+"

_CHUNK_BYTES = 1 << 23
#: Entries that one task merges at a time, about.
_MERGED_BITS = 20
#: Quotient bits by which one exchange splits the filters.
_STEP = 12
#: Of all words, the share from which a part counts as common; there are at most 1,000 for each number of words.
_COMMON = 1000

_CHUNKS = pa.schema(
    [("group", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("length", pa.int64()), ("codes", pa.binary())]
)
_FILTER = "range long, part long, known int, size long, places binary, rests binary, counts binary"


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of rows of about ``_CHUNK_BYTES`` each."""
    chunk = np.cumsum(sizes) // _CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(sizes)]
    yield from map(slice, cuts[:-1], cuts[1:])


def _chunk(group: str, texts: pa.Array) -> pa.RecordBatch:
    """The distinct words of some texts, commonest first, and the texts as their numbers (0 between pieces)."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS).flatten()
    words = pc.split_pattern_regex(pieces, BLANKS)
    piece, words = pc.list_parent_indices(words), words.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    piece, coded = piece.filter(filled).to_numpy(), words.filter(filled).dictionary_encode()
    codes = coded.indices.to_numpy()
    counts = np.bincount(codes, minlength=len(coded.dictionary))
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(1, len(order) + 1)
    at = np.arange(len(codes)) + np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)
    out = np.zeros(at[-1] + 1 if len(at) else 0, dtype="<u4")
    out[at] = rank[codes]
    # Byte by byte, as the upper ones are mostly zero.
    packed = pa.compress(out.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
    row = [[group], [coded.dictionary.take(order)], [counts[order]], [len(out)], [packed]]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, _CHUNKS.types, strict=True)], schema=_CHUNKS)


def _codes(packed: bytes, length: int) -> np.ndarray:
    data = pa.decompress(packed, decompressed_size=4 * length, codec="zstd", asbytes=True)
    return np.frombuffer(data, dtype=np.uint8).reshape(4, length).T.copy().view("<u4").ravel()


def _chunks(docs: DataFrame, text: Column, group: Column) -> DataFrame:
    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            for rows in _slices(sizes) if batch.num_rows else []:
                part = batch.slice(rows.start, rows.stop - rows.start)
                for name in part["group"].unique().to_pylist():
                    texts = part["text"].filter(pc.equal(part["group"], name)).drop_null()
                    if len(texts):
                        yield _chunk(name, texts)

    schema = "group string, words array<string>, counts array<long>, length long, codes binary"
    rows = docs.select(F.coalesce(group.cast("string"), F.lit("und")).alias("group"), text.alias("text")).mapInArrow(chunked, schema)
    return stored(rows.select(F.monotonically_increasing_id().alias("chunk"), "*"), "phrase-chunks")


def _as_rows(found: Iterator[tuple[int, Packed]], part: int, known: int) -> pa.RecordBatch:
    rows = [(first, part, known, *packed) for first, packed in found]
    names = ["range", "part", "known", "size", "places", "rests", "counts"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names=names
    )


def _frequent_phrases(chunks: DataFrame, known_words: DataFrame, total: int, max_words: int, min_count: int) -> DataFrame:
    """``ids, n`` of all phrases of 2 to ``max_words`` words that occur often enough."""
    most = known_words.agg(F.max("id")).first()[0] or 1
    layout = PhraseLayout(max(1, int(most).bit_length()), max_words)
    depth = min(layout.high_bits, max(0, (total * (max_words - 1) >> _MERGED_BITS).bit_length()))
    first = step = min(_STEP, depth)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = _codes(row["codes"], row["length"])
                id_of = np.zeros(row["distinct"] + 1, dtype=np.uint32)
                for x in row["ids"]:
                    id_of[x >> 32] = x & 0xFFFFFFFF
                for size in range(2, max_words + 1):
                    part = row["source"] & ((1 << (depth - first)) - 1)
                    yield _as_rows(layout.split(layout.counted(id_of[codes], size), first), part, first)

    def entries_of(rows: pa.Table):
        return layout.merged(
            layout.unpacked(Packed(r["size"], r["places"], r["rests"], r["counts"]), r["range"], r["known"])
            for r in rows.to_pylist()
        )

    ids = (
        chunks.select("chunk", "group", F.posexplode("words").alias("code", "word"))
        .join(known_words.select("group", "word", "id"), ["group", "word"])
        .groupBy("chunk")
        .agg(F.collect_list(F.shiftleft(F.col("code").cast("long") + 1, 32).bitwiseOR(F.col("id"))).alias("ids"))
    )
    sized = chunks.select("chunk", F.xxhash64("chunk").alias("source"), F.size("words").alias("distinct"), "length", "codes")
    filters = sized.join(ids, "chunk").mapInArrow(counted, _FILTER)
    def narrowed(known: int, taken: int) -> Callable[[pa.Table], pa.Table]:
        """Merge filters and split the result by ``taken`` more bits, ``known`` in all."""

        def narrow(rows: pa.Table) -> pa.Table:
            part = rows["part"][0].as_py() >> taken
            return pa.Table.from_batches([_as_rows(layout.split(entries_of(rows), known), part, known)])

        return narrow

    while step < depth:
        taken = min(_STEP, depth - step)
        step += taken
        filters = filters.groupBy("range", "part").applyInArrow(narrowed(step, taken), _FILTER)

    def frequent(rows: pa.Table) -> pa.Table:
        found = entries_of(rows)
        often = found.counts >= min_count
        ids = layout.phrases(type(found)(*(x[often] for x in found))).astype(np.int64)
        return pa.table({"ids": pa.array(list(ids), pa.list_(pa.int64())), "n": found.counts[often].astype(np.int64)})

    merged = filters.groupBy("range", "part").applyInArrow(frequent, "ids array<long>, n long")
    return merged.select(F.array_remove("ids", 0).alias("ids"), "n")


def _with_part(cuts: DataFrame, known: DataFrame, name: str, total: int) -> DataFrame:
    """Join the part in column ``name``; common parts, few by definition, are sent to all tasks."""
    parts = known.select(F.col("ids").alias(name), F.struct("group", "phrase", "n").alias(f"{name}_found"))
    often = F.col(f"{name}_found.n") * _COMMON >= total
    common = F.broadcast(parts.where(often))
    return cuts.join(common, name).unionByName(cuts.join(common, name, "left_anti").join(parts.where(~often), name))


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    group_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
) -> DataFrame:
    """Phrases of 2 to ``max_words`` (four at most) words that occur ``min_count`` times or more in a group of texts.

    Returns ``group, phrase, a, l, r, n, score``.  ``a`` counts the phrase, ``l``
    and ``r`` the two parts of the cut that scores lowest (the earliest of equal
    ones), ``n`` all words of the group.  The score is ``1000000 * a * a / (l *
    r)``, rounded down.  A phrase is left out if a longer one that holds it
    reaches ``covered_percent`` of its count.

    A-Z count as a-z.  Words are parted by blanks and tabs, and no phrase
    crosses a punctuation mark or line break.  A null text has no words, a null
    group is ``und``.  Repeated rows count each time; other columns are ignored;
    an empty table gives an empty one.
    """
    chunks = _chunks(docs, F.col(text_col), F.col(group_col))
    words = chunks.select("group", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("group", F.col("w.words").alias("word"))
    words = stored(words.agg(F.sum("w.counts").alias("n")), "phrase-words")
    totals = words.groupBy("group").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    known_words = stored(assign_ids(words.where(F.col("n") >= min_count), ["group", "word"], "id"), "phrase-ids")
    known = known_words.select(F.array("id").alias("ids"), "group", F.col("word").alias("phrase"), "n")
    phrases = stored(_frequent_phrases(chunks, known_words, total, max_words, min_count), "phrase-counts")

    scored = None
    for size in range(2, max_words + 1):
        cuts = phrases.where(F.size("ids") == size).select("ids", "n", F.explode(F.sequence(F.lit(1), F.lit(size - 1))).alias("k"))
        cuts = cuts.withColumns({"l": F.slice("ids", 1, F.col("k")), "r": F.slice("ids", F.col("k") + 1, size)})
        cuts = _with_part(_with_part(cuts, known, "l", total), known, "r", total)
        exact = "CAST((1000000 * CAST(n AS DECIMAL(16, 0)) * n) DIV (CAST(l_found.n AS DECIMAL(19, 0)) * r_found.n) AS LONG)"
        best = F.min(F.struct(F.expr(exact).alias("score"), "k", F.col("l_found.n").alias("l"), F.col("r_found.n").alias("r"))).alias("cut")
        phrase = F.first(F.concat_ws(" ", "l_found.phrase", "r_found.phrase")).alias("phrase")
        found = stored(cuts.groupBy("ids", "n").agg(best, F.first("l_found.group").alias("group"), phrase), "phrase-scores")
        known = known.unionByName(found.select("ids", "group", "phrase", "n"))
        scored = found if scored is None else scored.unionByName(found)

    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), s -> transform(sequence(1, size(ids) - s + 1), i -> slice(ids, i, s))))")
    longer = phrases.where("size(ids) > 2").select(F.explode(inner).alias("ids"), "n").groupBy("ids").agg(F.max("n").alias("longer"))
    left = scored.join(longer, "ids", "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered_percent} * n"))
    return left.select("group", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score").join(
        totals, "group"
    ).select("group", "phrase", "a", "l", "r", "n", "score")


def best_phrases(scored: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each group with their ``rank``: by score, then by ``a``, then by name.

    Each task ranks its own first, so a large group isn't sorted in one place.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    own = scored.withColumn("_dealt", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    own = own.withColumn("rank", F.row_number().over(Window.partitionBy("group", "_dealt").orderBy(*order))).where(F.col("rank") <= count)
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= count).drop("_dealt")
