"""Text likelihood over the subword lattice of an existing vocabulary.

Every way to cut a word into pieces of the vocabulary is a path through a
lattice; the word's probability is the sum over all paths of the product of the
pieces' probabilities.  A forward recursion in log space gives it for many
words at a time.  The pieces start with the weights of their ranks in the
vocabulary and are re-estimated from the corpus (a few turns of expectation
maximisation over its word counts).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_sync.llm.byte_pairs import _byte_of_character
from catalog_sync.llm.storage import stored
from catalog_sync.llm.words import hashed_words, mixed, text_blocks

#: The few pieces of more bytes than this are looked for only where their first bytes stand.
LONGEST = 16
#: Words that make up more than this share of all tokens go to every worker: at most 2 million.
FREQUENT_SHARE = 1 / (1 << 21)

_TABLE_BITS = 18
_CELLS = 1 << 21  # characters of padded words handled at a time


class Lattice(NamedTuple):
    """Pieces in hash tables: ``keys`` holds their hashes, ``ids`` their places in ``logs``."""

    keys: np.ndarray  #: (tables, slots)
    ids: np.ndarray
    logs: np.ndarray  #: natural log-probability of each piece; the last two: the text's end, and no piece
    long: dict[int, list[tuple[bytes, int]]]  #: pieces of more than ``LONGEST`` bytes and their places, by the hash of their first bytes


class Jumps(NamedTuple):
    """Where long pieces stand in the rows of a matrix of words."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


def _piece_hashes(padded: np.ndarray) -> list[np.ndarray]:
    """For each length, the hash of the piece that starts at each column."""
    out, key = [], np.zeros(padded.shape, dtype=np.uint64)
    for n in range(min(LONGEST, padded.shape[1])):
        key = key[:, : padded.shape[1] - n]
        key = (key + padded[:, n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
        out.append(key)
    return out


def read_lattice(tokenizer_path: str) -> Lattice:
    """The pieces of a byte-level tokenizer file that can occur in lower-cased words, by rank.

    A piece's first weight is one over its rank, as in Zipf's law.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    byte_of = _byte_of_character()
    pieces = [bytes(byte_of[c] for c in token) for token in sorted(vocabulary, key=vocabulary.get)]
    pieces = [p for p in pieces if p == p.lower() and len(p.split()) <= 1 and p[1:].find(b" ") < 0]
    hashes = np.zeros(len(pieces), dtype=np.uint64)
    for n in range(1, LONGEST + 1):
        of_length = [i for i, p in enumerate(pieces) if len(p) == n]
        if of_length:
            padded = np.frombuffer(b"".join(pieces[i] for i in of_length), dtype=np.uint8).reshape(-1, n)
            hashes[of_length] = _piece_hashes(padded)[-1][:, 0]
    long: dict[int, list[tuple[bytes, int]]] = {}
    for i, piece in enumerate(pieces):
        if len(piece) > LONGEST:
            start = np.frombuffer(piece[:LONGEST], dtype=np.uint8).reshape(1, -1)
            long.setdefault(int(_piece_hashes(start)[-1][0, 0]), []).append((piece, i))
    keys, ids, rest = [], [], np.array([i for i, p in enumerate(pieces) if len(p) <= LONGEST])
    while len(rest):  # what finds its slot taken goes to the next table
        slots = (hashes[rest] >> np.uint64(64 - _TABLE_BITS)) if not keys else mixed(hashes[rest] + np.uint64(len(keys))) >> np.uint64(64 - _TABLE_BITS)
        slots = slots.astype(np.int64)
        table, places = np.zeros(1 << _TABLE_BITS, dtype=np.uint64), np.full(1 << _TABLE_BITS, len(pieces) + 1, dtype=np.int32)
        places[slots], table[slots] = rest, hashes[rest]
        placed = places[slots] == rest
        table[slots[placed]] = hashes[rest[placed]]
        rest = rest[~placed]
        keys.append(table)
        ids.append(places)
    weights = 1 / np.arange(1, len(pieces) + 2)
    return Lattice(np.array(keys), np.array(ids), np.append(np.log(weights / weights.sum()), -np.inf), long)


def _found(lattice: Lattice, hashes: np.ndarray) -> np.ndarray:
    """The piece of each hash, or the place of no piece."""
    out = np.full(hashes.shape, len(lattice.logs) - 1, dtype=np.int32)
    for i, (table, places) in enumerate(zip(lattice.keys, lattice.ids, strict=True)):
        slots = ((hashes if not i else mixed(hashes + np.uint64(i))) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        out = np.where(table[slots] == hashes, places[slots], out)
    return out


def _long_pieces(lattice: Lattice, padded: np.ndarray, hashes: list[np.ndarray]) -> Jumps:
    """Every place of a long piece, by where it ends."""
    found = []
    if lattice.long and padded.shape[1] > LONGEST:
        keys = np.sort(np.array(list(lattice.long), dtype=np.uint64))
        starting = hashes[-1]
        likely = keys[np.minimum(np.searchsorted(keys, starting), len(keys) - 1)] == starting
        for row, at in zip(*np.nonzero(likely), strict=True):
            for piece, place in lattice.long[int(starting[row, at])]:
                if padded[row, at : at + len(piece)].tobytes() == piece:
                    found.append((row, at, at + len(piece), place))
    table = np.array(found, dtype=np.int64).reshape(-1, 4)
    return Jumps(*table[np.argsort(table[:, 2], kind="stable")].T)


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length, each behind a blank, as the rows of a matrix; and their places."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        length = int(lengths[order[start]])
        step = max(1, _CELLS // (length + 1))
        for at in range(start, stop, step):
            places = order[at : min(at + step, stop)]
            yield np.frombuffer(b"".join(b" " + words[i].lower() for i in places), dtype=np.uint8).reshape(len(places), length + 1), places


def _forward(logs: list[np.ndarray], size: int, jumps: Jumps | None = None, jump_logs: np.ndarray | None = None) -> np.ndarray:
    """``out[:, i]``: log of the summed weight of all ways to cut the first ``i`` characters.

    ``jumps`` are further pieces, by where they end, and ``jump_logs`` their weights.
    """
    ending = None if jumps is None or not len(jumps.ends) else np.searchsorted(jumps.ends, np.arange(size + 2))
    out = np.full((len(logs[0]), size + 1), -np.inf)
    out[:, 0] = 0
    for i in range(1, size + 1):
        into = np.stack([out[:, i - n] + logs[n - 1][:, i - n] for n in range(1, min(len(logs), i) + 1)])
        most = into.max(axis=0)
        out[:, i] = most + np.log(np.exp(into - most).sum(axis=0))
        if ending is not None and ending[i] < ending[i + 1]:
            here = slice(ending[i], ending[i + 1])
            rows = jumps.rows[here]
            np.logaddexp.at(out[:, i], rows, out[rows, jumps.starts[here]] + jump_logs[here])
    return out


def word_likelihoods(lattice: Lattice, words: list[bytes]) -> np.ndarray:
    """Natural log of each word's probability, summed over all its segmentations."""
    out = np.zeros(len(words))
    for padded, places in _by_length(words):
        hashes = _piece_hashes(padded)
        logs = [lattice.logs[_found(lattice, h)] for h in hashes]
        jumps = _long_pieces(lattice, padded, hashes)
        out[places] = _forward(logs, padded.shape[1], jumps, lattice.logs[jumps.pieces])[:, -1]
    return out


def expected_pieces(lattice: Lattice, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``counts`` times."""
    out = np.zeros(len(lattice.logs))
    for padded, places in _by_length(words):
        size = padded.shape[1]
        hashes = _piece_hashes(padded)
        ids = [_found(lattice, h) for h in hashes]
        logs = [lattice.logs[x] for x in ids]
        jumps = _long_pieces(lattice, padded, hashes)
        jump_logs = lattice.logs[jumps.pieces]
        back = np.argsort(-jumps.starts, kind="stable")
        turned = Jumps(jumps.rows[back], size - jumps.ends[back], size - jumps.starts[back], jumps.pieces[back])
        ahead = _forward(logs, size, jumps, jump_logs)
        behind = _forward([x[:, ::-1] for x in logs], size, turned, jump_logs[back])[:, ::-1]
        for n, (piece, log) in enumerate(zip(ids, logs, strict=True), 1):
            share = np.exp(ahead[:, : size - n + 1] + log + behind[:, n:] - ahead[:, -1:])
            out += np.bincount(piece.ravel(), (share * counts[places][:, None]).ravel(), len(out))
        share = np.exp(ahead[jumps.rows, jumps.starts] + jump_logs + behind[jumps.rows, jumps.ends] - ahead[jumps.rows, -1])
        out += np.bincount(jumps.pieces, share * counts[places][jumps.rows], len(out))
    return out


class WordCounts(NamedTuple):
    table: DataFrame  #: ``word, hash, count``
    texts: int
    tokens: int  #: words and one end for each text
    distinct: int


def count_words(texts: DataFrame, text_col: str = "text") -> WordCounts:
    """Count the words of whole texts, A-Z lower-cased, and the texts' ends."""

    def run(batches):
        for batch in text_blocks(batches, 2048):
            words = hashed_words(batch["text"])
            _, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            row = np.searchsorted(words.first, first, side="right") - 1
            texts = [(x or "").encode() for x in batch["text"].to_pylist()]
            found = [texts[r][a:b].lower() for r, a, b in zip(row, words.starts[first], words.ends[first], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *found], pa.binary()), pa.array(np.append(0, words.hashes[first].view(np.int64))), pa.array(np.append(batch.num_rows, counts))],
                names=["word", "hash", "count"],
            )

    rows = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word binary, hash long, count long")
    table = stored(rows.groupBy("word", "hash").agg(F.sum("count").alias("count")), "word-counts")
    sums = table.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("distinct"), F.sum(F.when(F.col("word").isNull(), F.col("count"))).alias("texts")
    ).first()
    return WordCounts(table, sums.texts or 0, sums.tokens or 0, sums.distinct)


def fit_lattice(lattice: Lattice, counts: WordCounts, turns: int = 4) -> Lattice:
    """Re-estimate the pieces' probabilities from all counted words, ``turns`` times."""
    words = counts.table.where("word IS NOT NULL").select("word", "count")
    shared = words.sparkSession.sparkContext.broadcast(lattice)  # the tables stay as they are
    for _ in range(turns):
        found = words.mapInArrow(_expected(shared, lattice.logs), "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        weights = np.full(len(lattice.logs) - 1, 0.1)  # ``found`` has at most a row for each piece
        weights[found["piece"].to_numpy()] += found["n"].to_numpy()
        weights[-1] += counts.texts
        lattice = lattice._replace(logs=np.append(np.log(weights / weights.sum()), -np.inf))
    return lattice


def _expected(shared, logs: np.ndarray):
    def run(batches):
        lattice = shared.value._replace(logs=logs)
        sums = np.zeros(len(logs))
        for batch in batches:
            sums += expected_pieces(lattice, batch["word"].to_pylist(), batch["count"].to_numpy())
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["piece", "n"])

    return run


def text_likelihoods(docs: DataFrame, counts: WordCounts, lattice: Lattice, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, base_score, score`` for every row; both scores are log10 probabilities.

    ``score`` is the lattice's probability of the text's words and end.
    ``base_score`` is that of the counted words with 0.1 added to each count;
    ``n_known`` tokens have a count.  A null text counts as empty: its one token
    is the end.  Rows that repeat an id each get their own row.
    """
    spark = docs.sparkSession
    frequent = F.col("count") > FREQUENT_SHARE * counts.tokens
    top = counts.table.where(frequent & F.col("word").isNotNull()).select("hash", "count").toArrow()
    order = np.argsort(top["hash"].to_numpy())
    shared = spark.sparkContext.broadcast((lattice, top["hash"].to_numpy()[order], top["count"].to_numpy()[order]))
    whole = np.log10(counts.tokens + 0.1 * (counts.distinct + 1)) if counts.tokens else -1.0
    rows = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
            _scorer(shared), f"row long, id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, known long, base double, score double, rare array<long>"
        ),
        "text-scores",
    )
    rest = counts.table.where(~frequent & F.col("word").isNotNull()).select("hash", "count")
    rare = (
        rows.select("row", F.explode("rare").alias("hash"))
        .join(rest, "hash", "left")
        .groupBy("row")
        .agg(F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("more_base"))
    )
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(counts.texts > 0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + F.lit(float(np.log10(counts.texts + 0.1))) - F.col("n_tokens") * F.lit(float(whole))).alias("base_score"),
        "score",
    )


def _scorer(shared):
    def run(batches):
        lattice, hashes, counts = shared.value
        for batch in text_blocks(batches, 1024):
            words = hashed_words(batch["text"])
            distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            row = np.searchsorted(words.first, first, side="right") - 1
            texts = [(x or "").encode() for x in batch["text"].to_pylist()]
            logs = word_likelihoods(lattice, [texts[r][a:b] for r, a, b in zip(row, words.starts[first], words.ends[first], strict=True)])
            keys = distinct.view(np.int64)
            place = np.minimum(np.searchsorted(hashes, keys), max(len(hashes) - 1, 0))
            known = hashes[place] == keys if len(hashes) else np.zeros(len(keys), dtype=bool)
            base = np.where(known, np.log10((counts[place] if len(hashes) else 0) + 0.1), 0.0)
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            total = lambda x: np.bincount(text_of, x[inverse], batch.num_rows)
            missing = ~known[inverse]
            ends = np.append(0, np.cumsum(np.bincount(text_of[missing], minlength=batch.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    batch["id"],
                    pa.array(np.diff(words.first) + 1),
                    pa.array(total(known).astype(np.int64)),
                    pa.array(total(base)),
                    pa.array((total(logs) + lattice.logs[-2]) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(words.hashes[missing].view(np.int64))),
                ],
                names=["row", "id", "n_tokens", "known", "base", "score", "rare"],
            )

    return run
