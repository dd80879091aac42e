"""Similarity join of documents on word shingles, through a token-group matrix.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` hundredths.  The join finds the connected components of those
links without writing out the pairs inside a group of copies:

1. Equal sets become one set.
2. Each set names the shingles that any partner must share with it: the rarest
   ones, by a fixed-size table of shingle counts over the whole corpus.  Any
   order of the shingles gives the same links; rarest first makes sets meet
   where they are alike, not in a passage that half the corpus quotes.
3. Sets are partitioned into groups of similar ones: each is compared with the
   most central set that shares its shingles, and links gather in components.
4. The token-group matrix keeps, for each shingle and group, the best overlap
   that any member could still reach.  A set opens another group only where
   that bound allows a link, and is then compared with the members behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_sync.llm.components import components
from catalog_sync.llm.slots import in_marked, marked_slots
from catalog_sync.llm.storage import stored
from catalog_sync.llm.words import hashed_words, mixed, shingle_hashes, text_blocks

#: Counters of the shingle-count table (4 bytes each on the driver, whatever the corpus holds).
COUNTER_BITS = 20
_PIECE_BITS = 14
#: A shingle counted more often than this is dealt out over ``_SALTS`` tasks.
_HOT = 20_000
_SALTS = 64


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words = hashed_words(texts)
    for i in range(len(texts)):
        yield np.unique(shingle_hashes(words.of(i), size))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _described(docs: DataFrame, size: int) -> DataFrame:
    """A row per document with its set's size and two fingerprints, and the shingle counts in pieces."""
    id_type = docs.schema["id"].dataType

    def run(batches):
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        kind = None
        for batch in text_blocks(batches):
            sets = list(_sets(batch["text"], size))
            counts += np.bincount(np.concatenate([_slots(x) for x in sets]), minlength=len(counts))
            n = [len(x) for x in sets]
            a = [x.sum(dtype=np.uint64) for x in sets]
            b = [mixed(x + np.uint64(1)).sum(dtype=np.uint64) for x in sets]
            kind = batch["id"].type
            none = pa.nulls(len(n))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(n, pa.int64()),
                    pa.array(np.array(a, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(b, dtype=np.uint64).view(np.int64)),
                    none.cast(pa.int32()),
                    none.cast(pa.binary()),
                ],
                names=["id", "n_shingles", "mark_a", "mark_b", "piece", "counts"],
            )
        if kind is not None:
            pieces = counts.astype(np.int32).reshape(-1, 1 << _PIECE_BITS)
            none = pa.nulls(len(pieces))
            yield pa.RecordBatch.from_arrays(
                [none.cast(kind), *[none.cast(pa.int64())] * 3, pa.array(range(len(pieces)), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
                names=["id", "n_shingles", "mark_a", "mark_b", "piece", "counts"],
            )

    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("mark_a", T.LongType()),
            T.StructField("mark_b", T.LongType()),
            T.StructField("piece", T.IntegerType()),
            T.StructField("counts", T.BinaryType()),
        ]
    )
    return stored(docs.mapInArrow(run, schema), "shingle-sets")


def _shingle_counts(described: DataFrame) -> np.ndarray:
    """Add up the tasks' counts piece by piece; the sum has a fixed size."""

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"], strict=True):
                got = np.frombuffer(counts.as_buffer(), dtype=np.int32)
                sums[piece] = sums.get(piece, 0) + got.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([np.minimum(x, 2**31 - 1).astype(np.int32).tobytes() for x in sums.values()], pa.binary())],
            names=["piece", "counts"],
        )

    pieces = 1 << (COUNTER_BITS - _PIECE_BITS)
    rows = described.where("piece IS NOT NULL").select("piece", "counts").repartition(pieces // 4, "piece")
    out = np.zeros((pieces, 1 << _PIECE_BITS), dtype=np.int32)
    for row in rows.mapInArrow(run, "piece int, counts binary").toLocalIterator():
        out[row.piece] = np.frombuffer(row.counts, dtype=np.int32)
    return out.ravel()


def _rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """A set's rarest shingles, rarest first, as many as make sure that a partner shares one of them."""
    n = len(shingles)
    often = counts[_slots(shingles)]
    take = n - -(-percent * n // 100) + 1 if n else 0
    if not 0 < take < n:
        return shingles[np.argsort(often, kind="stable")[:take]]
    edge = np.partition(often, take - 1)[take - 1]  # ``shingles`` are sorted, so equal counts keep the order of the hashes
    near = np.flatnonzero(often <= edge)
    return shingles[near[np.argsort(often[near], kind="stable")][:take]]


def _probes(docs: DataFrame, first: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of each set in ``first`` that another set has among its rarest too.

    Most of them stand in one set only.  A first pass ships the bare hashes to
    find the others, so that only those take a whole row along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    chosen = marked_slots(first, F.xxhash64("first_id"))
    hashed = docs.where("id IS NOT NULL").select("*", F.xxhash64("id").alias("hash"))

    def own(batch):
        return batch.filter(pa.array(in_marked(chosen.value, batch["hash"].to_numpy().view(np.uint64))))

    def bare(batches):
        for batch in text_blocks(batches):
            found = [_rarest(x, shared.value, percent) for x in _sets(own(batch)["text"], size)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], names=["token"])

    several = hashed.select("text", "hash").mapInArrow(bare, "token long").groupBy("token").count().where("count > 1")
    common = marked_slots(several, F.col("token"))

    def run(batches):
        for batch in text_blocks(batches):
            batch = own(batch)
            sizes, tokens, places = [], [], []
            for shingles in _sets(batch["text"], size):
                found = _rarest(shingles, shared.value, percent)
                at = np.flatnonzero(in_marked(common.value, found))
                sizes.append(len(shingles))
                tokens.append(found[at])
                places.append(at)
            ends = pa.array(np.cumsum([0, *map(len, tokens)]).astype(np.int32))
            flat = np.concatenate([np.zeros(0, np.uint64), *tokens])
            at = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int32)
            lists = [pa.array(flat.view(np.int64)), pa.array(at), pa.array(shared.value[_slots(flat)] > _HOT)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int32()), *[pa.ListArray.from_arrays(ends, x) for x in lists]],
                names=["id", "n", "tokens", "places", "hot"],
            )

    lists = {"tokens": T.LongType(), "places": T.IntegerType(), "hot": T.BooleanType()}
    schema = T.StructType(
        [docs.schema["id"], T.StructField("n", T.IntegerType()), *(T.StructField(c, T.ArrayType(kind)) for c, kind in lists.items())]
    )
    return hashed.mapInArrow(run, schema).where("size(tokens) > 0")


def _with_sets(pairs: DataFrame, docs: DataFrame, size: int, packed: Callable[[list[np.ndarray]], pa.Array], kind: T.DataType) -> DataFrame:
    """``a, b, set_a, set_b``: the pairs with the sets of both ends, as ``packed`` writes them."""
    ends_a, ends_b = (marked_slots(pairs, F.xxhash64(end)) for end in ("a", "b"))

    def run(batches):
        for batch in text_blocks(batches):
            hashes = batch["hash"].to_numpy().view(np.uint64)
            is_a, is_b = in_marked(ends_a.value, hashes), in_marked(ends_b.value, hashes)
            batch = batch.filter(pa.array(is_a | is_b))
            roles = [pa.array(x[is_a | is_b]) for x in (is_a, is_b)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], packed(list(_sets(batch["text"], size))), *roles], names=["id", "set", "is_a", "is_b"]
            )

    schema = T.StructType([docs.schema["id"], T.StructField("set", kind), *(T.StructField(c, T.BooleanType()) for c in ("is_a", "is_b"))])
    # The slots let few texts through but the wanted ones; the joins below leave those few out.
    sets = docs.where("id IS NOT NULL").select("*", F.xxhash64("id").alias("hash")).mapInArrow(run, schema)
    sets = stored(sets, "opened-sets")
    # Few sets lead a group, so each side takes only the sets that stand on it.
    left = sets.where("is_a").select(F.col("id").alias("a"), F.col("set").alias("set_a"))
    right = sets.where("is_b").select(F.col("id").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(right, "b").join(left, "a")


def _whole(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _brief(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([x.astype(np.uint16).tobytes() for x in sets], pa.binary())


def _brief_verdict(a: np.ndarray, b: np.ndarray, percent: int) -> bool | None:
    """Whether two sets link, judged by 16 bits of each shingle; None if that is too close to tell.

    Shingles that both sets have always agree in these bits, so the overlap is never
    taken for less than it is.  Others agree by chance: a link counts as sure only if the
    overlap exceeds the least one needed by far more than chance gives.
    """
    seen = np.zeros(1 << 16, dtype=bool)
    seen[b] = True
    both = int(np.count_nonzero(seen[a]))
    needed = -(-percent * (len(a) + len(b)) // (100 + percent))
    if both < needed:
        return False
    by_chance = (len(a) - needed + 1) * len(b) / (1 << 16)
    sure = len(b) < 1 << 15 and both - needed >= by_chance + 8 * by_chance**0.5 + 8
    return True if sure else None


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole sets are similar enough.

    A quarter of each shingle's hash settles most pairs; only close calls take whole hashes along.
    """

    @F.pandas_udf("boolean")
    def verdict(a: pd.Series, b: pd.Series) -> pd.Series:
        ends = ([np.frombuffer(x, np.uint16) for x in end] for end in (a, b))
        return pd.Series([_brief_verdict(x, y, percent) for x, y in zip(*ends, strict=True)], dtype=object)

    briefs = _with_sets(stored(pairs, "set-pairs"), docs, size, _brief, T.BinaryType())
    judged = stored(briefs.select("a", "b", verdict("set_a", "set_b").alias("links")), "judged-pairs")
    links, close = judged.where("links").select("a", "b"), judged.where("links IS NULL").select("a", "b")
    if close.isEmpty():
        return links
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    whole = _with_sets(close, docs, size, _whole, T.ArrayType(T.LongType()))
    return links.union(stored(whole.where(100 * both >= percent * union).select("a", "b"), "links"))


def _reach(left: str, other_left: str, n: str, other_n: str, percent: int):
    """Whether two sets that first meet here can still overlap enough: ``left`` counts the shingles from here on."""
    return F.least(left, other_left) * (100 + percent) >= percent * (F.col(n) + F.col(other_n))


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  A text with fewer than ``shingle_words`` words is one shingle; a
    null text or one without words has none and links with nothing.  Rows that
    repeat an id each get a row, judged by their own text.  A row without an id
    links with nothing and gets a null component.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    described = _described(named, shingle_words)
    counts = _shingle_counts(described)
    rows = described.where("piece IS NULL").select("id", "n_shingles", "mark_a", "mark_b")
    marks = ["n_shingles", "mark_a", "mark_b"]
    first = rows.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*marks).agg(F.min("id").alias("first_id"))
    first = stored(first, "set-classes")

    sets = _probes(named, first, shingle_words, percent, counts)
    sets = sets.join(first.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    posted = sets.select("id", "n", F.explode(F.arrays_zip("tokens", "places", "hot"))).select(
        F.col("col.tokens").alias("token"),
        F.when(F.col("col.hot"), F.pmod(F.xxhash64("id"), F.lit(_SALTS))).otherwise(0).cast("int").alias("salt"),
        "id",
        "n",
        (F.col("n") - F.col("col.places")).alias("left"),
        F.col("col.hot").alias("hot"),
    )
    # The most central set of a shingle: few rarer shingles stand before it.
    place = Window.partitionBy("token", "salt").orderBy(F.col("n") - F.col("left"), "id")
    posted = posted.select(
        "*",
        F.first(F.struct("id", "n", "left")).over(place).alias("centre"),
        F.lead("id").over(place).isNotNull().alias("more"),
    ).where("more OR hot OR centre.id <> id")
    posted = stored(posted.drop("more"), "shared-shingles")
    across = Window.partitionBy("token").orderBy(F.col("n") - F.col("left"), "id")
    centres = (
        posted.where("hot AND centre.id = id")
        .select("id", "n", "left", F.first(F.struct("id", "n", "left")).over(across).alias("centre"))
    )
    leaders = (
        posted.select("id", "n", "left", "centre")
        .union(centres)
        .where("centre.id <> id")
        .where(_reach("left", "centre.left", "n", "centre.n", percent))
        .groupBy("id", F.col("centre.id").alias("leader"))
        .count()
        .groupBy("id")
        .agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    )
    links = _linked(leaders.select(F.col("id").alias("a"), F.col("leader").alias("b")), named, shingle_words, percent)
    groups = components(links)

    grouped = posted.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "token", "id", "n", "left", F.coalesce("component", "id").alias("group")
    )
    mixed_tokens = grouped.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    grouped = stored(grouped.join(mixed_tokens.select("token"), "token", "left_semi"), "open-shingles")
    matrix = grouped.groupBy("token", "group").agg(F.max("left").alias("most_left"), F.min("n").alias("least_n"))
    opened = (
        grouped.select("token", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("left").alias("left_a"), F.col("group").alias("own"))
        .join(matrix, "token")
        .where("own < group")
        .where(_reach("left_a", "most_left", "n_a", "least_n", percent))
        .select("token", "group", "a", "n_a", "left_a")
    )
    pairs = (
        opened.join(grouped, ["token", "group"])
        .where(_reach("left_a", "left", "n_a", "n", percent))
        .select("a", F.col("id").alias("b"))
        .distinct()
    )
    more = _linked(pairs, named, shingle_words, percent)
    if not more.isEmpty():
        groups = components(links.union(more))
    component = F.coalesce("component", "first_id", "id")
    return (
        rows.join(first, marks, "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
    )
