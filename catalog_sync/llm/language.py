"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest n-gram, and buckets that the n-grams are hashed to.
LONGEST = 3
BUCKETS = 1 << 16
SMOOTHING = 0.1
UNKNOWN = "und"

_BLOCK = 1 << 19  # characters handled at a time
_BLANK = 32


class LanguageModel(NamedTuple):
    """``weights[language, bucket]`` are log-probabilities; 512 KB for each language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


class _Block(NamedTuple):
    rows: np.ndarray  #: the text of each piece
    starts: np.ndarray  #: where each piece's n-grams begin in ``buckets``
    letters: np.ndarray  #: whether the piece has a letter
    buckets: list[np.ndarray]  #: of the n-grams of each length


def _blocks(texts: list[str | None]) -> Iterator[_Block]:
    """Hashed n-grams of whole texts, a bounded number of characters at a time."""
    pieces: list[tuple[int, str, int]] = []
    size = 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), _BLOCK):
            own = min(_BLOCK, len(text) - at)
            pieces.append((row, text[at : at + own + LONGEST - 1].lower(), own))
            size += own
            if size >= _BLOCK:
                yield _hashed(pieces)
                pieces, size = [], 0
    if pieces:
        yield _hashed(pieces)


def _hashed(pieces: list[tuple[int, str, int]]) -> _Block:
    # Blanks between the pieces keep the n-grams of one out of the next.
    joined = (" " * LONGEST).join(text for _, text, _ in pieces) + " " * LONGEST
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letters()[codes]
    codes = np.where(letters, codes, _BLANK).astype(np.uint64)
    lengths = np.array([len(text) for _, text, _ in pieces])
    begins = np.cumsum([0, *(lengths + LONGEST)[:-1]])
    own = np.minimum(lengths, [own for _, _, own in pieces])
    chosen = np.repeat(begins - np.cumsum([0, *own[:-1]]), own) + np.arange(own.sum())
    buckets, key = [], np.zeros(len(chosen), dtype=np.uint64)
    for n in range(LONGEST):
        key = (key + codes[chosen + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
        buckets.append((key * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64))
    starts = np.cumsum([0, *own[:-1]])
    return _Block(np.array([row for row, _, _ in pieces]), starts, np.logical_or.reduceat(letters, begins), buckets)


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts_per_language: int = 2000
) -> LanguageModel:
    """Count the n-grams of each language in a sample of its labelled texts.

    The sample has about ``max_texts_per_language`` different texts of each
    language, chosen by a hash of the text, whatever the table's size.  Rows
    without a text or label teach nothing; without any labelled row the model
    knows no language and answers ``und`` throughout.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    counted = rows.groupBy("lang").agg(F.count("*").alias("n"), F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    totals, different = ({r.lang: r[name] for r in counted} for name in ("n", "texts"))
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS), dtype=np.float32))
    steps = 1_000_000
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, steps * max_texts_per_language // different[lang])))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < share[F.col("lang")]).distinct()

    def run(batches):
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist())
            texts = batch["text"].to_pylist()
            for lang in np.unique(langs):
                counts = np.zeros(BUCKETS, dtype=np.int64)
                for block in _blocks([texts[i] for i in np.flatnonzero(langs == lang)]):
                    counts += np.bincount(np.concatenate(block.buckets), minlength=BUCKETS)
                found = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(counts[found])],
                    names=["lang", "bucket", "n"],
                )

    counted = sample.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    table = counted.toArrow()
    place = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, ([place[x] for x in table["lang"].to_pylist()], table["bucket"].to_numpy()), table["n"].to_numpy())
    seen = np.array([totals[lang] for lang in languages], dtype=float)
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, np.log(seen / seen.sum()), weights)


def predicted(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text, and its posterior probability."""
    scores = np.tile(model.priors, (len(texts), 1))
    known = np.zeros(len(texts), dtype=bool)
    for block in _blocks(texts):
        np.logical_or.at(known, block.rows, block.letters)
        for i, weights in enumerate(model.weights):
            for buckets in block.buckets:
                np.add.at(scores[:, i], block.rows, np.add.reduceat(weights[buckets], block.starts, dtype=np.float64))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = scores.argmax(axis=1)
    share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)], np.where(known, share, 0.0)


def language_of(df: DataFrame, model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column of ``df`` to a struct of ``language`` and ``score``.

    Whole texts are scored.  A null text, or one without a letter, gets ``und``
    and the score 0; equally probable languages are decided by name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows, found = texts.tolist(), []
        for at in range(0, len(rows), 512):
            found.append(pd.DataFrame(dict(zip(("language", "score"), predicted(shared.value, rows[at : at + 512]), strict=True))))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"language": [], "score": []})

    # Not repeated for each field that is read, nor moved below other filters.
    return identify.asNondeterministic()
