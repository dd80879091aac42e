"""Words that are one edit apart, and the common spelling that each rare one belongs to.

Two words of which one edit makes the other share their first or their second half.
Words are dealt out by their halves.  In each such block, the minimised acceptor
of the words is composed with a transducer of one edit and with itself: a walk
over pairs of states that starts where the shared half ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.llm.storage import stored

#: A larger block, or one with longer middles, is dealt out once more.
_BLOCK_WORDS = 20_000
_MIDDLE = 64

_BLOCK = ["short", "head", "tail", "before", "prefix", "suffix"]


class Acceptor:
    """Minimised acceptor of sets of words: states that accept the same rests are one state.

    All words that one state accepts have one length.  State 0 accepts the empty rest.
    """

    def __init__(self):
        self.arcs: list[tuple[tuple[str, int], ...]] = [()]
        self._states = {(): 0}
        self._both: dict[tuple[int, int], list[str]] = {}

    def state(self, words: list[str], at: int = 0) -> int:
        """The state that accepts ``words`` (sorted, of one length) from character ``at`` on."""
        if at == len(words[0]):
            return 0
        arcs = tuple((c, self.state(list(some), at + 1)) for c, some in groupby(words, itemgetter(at)))
        if arcs not in self._states:
            self._states[arcs] = len(self.arcs)
            self.arcs.append(arcs)
        return self._states[arcs]

    def both(self, s: int, t: int) -> list[str]:
        """The rests that both states accept."""
        if s == 0 or t == 0:
            return [""] if s == t else []
        if (s, t) not in self._both:
            to = dict(self.arcs[t])
            self._both[s, t] = [c + rest for c, s2 in self.arcs[s] if c in to for rest in self.both(s2, to[c])]
        return self._both[s, t]

    def one_edit(self, short: int, long: int | None, before: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that one edit parts, each once.

        Both words are from ``short``, or the second is from ``long`` and has one
        character more.  They part within their first ``before`` characters.
        """
        open_ = [("", short, long)] if before > 0 else []
        while open_:
            done, s, t = open_.pop()
            arcs, longer = self.arcs[s], self.arcs[t] if t is not None else ()
            for i, (c, s2) in enumerate(arcs):
                for d, s3 in arcs[i + 1 :]:
                    for rest in self.both(s2, s3):
                        yield done + c + rest, done + d + rest
            for c, t2 in longer:
                for rest in self.both(s, t2):
                    if rest[:1] != c:  # of equal characters in a row, the last is the inserted one
                        yield done + rest, done + c + rest
            if len(done) + 1 < before:
                to = dict(longer)
                open_ += [(done + c, s2, to.get(c)) for c, s2 in arcs]


def _near_in_block(block: dict, words: list[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """``word, near words, count of the commonest, that word`` within a block."""
    head, size = block["head"], block["short"]
    middles: dict[int, dict[str, tuple[str, int]]] = {0: {}, 1: {}}
    for word, n in words:
        middles[len(word) - size][word[head : len(word) - block["tail"]]] = (word, n)
    if not middles[0]:
        return
    acceptor = Acceptor()
    states = [acceptor.state(sorted(m)) if m else None for m in middles.values()]
    near: dict[str, tuple[int, int, str]] = {}
    for a, b in acceptor.one_edit(states[0], states[1], block["before"] - head):
        one, other = middles[0][a], middles[len(b) - len(a)][b]
        for (word, _), (found, n) in ((one, other), (other, one)):
            count, least, name = near.get(word, (0, 0, ""))
            near[word] = (count + 1, *min((least, name), (-n, found)))
    for word, (count, least, name) in near.items():
        yield word, count, -least, name


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    names = ["word", "n_near", "near_n", "near"]
    out: list[tuple] = []
    for key, some in groupby(rows(), itemgetter(*_BLOCK)):
        out += _near_in_block(dict(zip(_BLOCK, key, strict=True)), [(r["word"], r["n"]) for r in some])
        if len(out) > 10_000:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out])
            out = []
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out])


def _halved(blocks: DataFrame) -> DataFrame:
    """Each word in the block of those that share the middle's first half, and in that for the second half.

    ``head`` and ``tail`` count the characters known to be shared; a pair that
    shares both halves parts from character ``before`` on, so only the first
    block has it.
    """
    middle = F.col("short") - F.col("head") - F.col("tail")
    half = F.floor(middle / 2).cast("int")
    ways = F.array(
        F.struct((F.col("head") + half).alias("head"), F.col("tail"), F.col("before")),
        F.struct(F.col("head"), (F.col("tail") + middle - half).alias("tail"), (F.col("head") + half).alias("before")),
    )
    dealt = blocks.select("word", "n", "short", F.explode(ways).alias("way")).select("word", "n", "short", "way.*")
    prefix, suffix = F.substring("word", F.lit(1), F.col("head")), F.expr("right(word, tail)")
    return dealt.withColumns({"prefix": prefix, "suffix": suffix})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near``: how many words one edit away there are, and the commonest.

    ``words`` has distinct words of two characters or more in ``word`` and their
    counts in ``n``.  Of equally common ones, ``near`` is the first by code
    points.  Words without a near one are left out.
    """
    size = F.length("word").cast("int")
    lengths = F.explode(F.array(size, size - 1)).alias("short")
    open_ = words.select("word", "n", lengths).withColumns({"head": F.lit(0), "tail": F.lit(0), "before": F.col("short") + 1})
    ready = None
    while ready is None or not open_.isEmpty():
        dealt = _halved(open_)
        sizes = dealt.groupBy(*_BLOCK).agg(F.count(F.lit(1)).alias("held")).where("held > 1")
        dealt = stored(dealt.join(sizes, _BLOCK), "spelling-blocks")
        small = F.expr(f"held <= {_BLOCK_WORDS} AND short - head - tail <= {_MIDDLE} OR short - head - tail <= 1")
        ready = dealt.where(small) if ready is None else ready.unionByName(dealt.where(small))
        open_ = dealt.where(~small)
    found = (
        ready.select("word", "n", *_BLOCK)
        .repartition(*_BLOCK)
        .sortWithinPartitions(*_BLOCK)
        .mapInArrow(_near_in_blocks, "word string, n_near long, near_n long, near string")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return best.select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where ``form`` leads in the end.  Each turn doubles the steps."""
    at = forms.select("word", F.col("form").alias("root"))
    while True:
        up = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(at.join(up, "root", "left"), "spelling-roots")
        at = further.select("word", F.coalesce("further", "root").alias("root"))
        if further.where("further IS NOT NULL").isEmpty():
            return at


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of ``words`` (``word, n``).

    ``form`` is the commonest word one edit away if it occurs ``times`` times as
    often or more, else null; ``root`` is the last in the chain of forms, or the
    word itself.  An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    near = words.join(near_words(words), "word", "left")
    common = F.col("near_n") >= times * F.col("n")
    near = stored(
        near.select(
            "word",
            F.when(common, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    rooted = near.join(_roots(near.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text, with A-Z as a-z; a null text has none."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"[a-z\u00C0-\u00FF]+"), F.lit(0))
