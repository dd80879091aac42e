"""Rules that tell junk from text, learnt as an ordered list of conditions.

``text_statistics`` measures texts.  ``learn_rules`` covers the labelled junk rule by
rule: a rule grows by the threshold that sets junk apart best, is cut back on
rows held out from growing, and takes the rows it covers out of the next rule's
sight.  Every count is an aggregate over the labelled statistics, so the driver
sees tables of a fixed size only.  The result is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.llm.storage import stored

SYMBOLS = r"[#*$%&|<>]"

#: What rules may test: counts of ``text_statistics``, and one count for each of another.
MEASURES = {
    "n_words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that the text holds twice or more.

    Windows are sorted by a 64-bit hash, so that equal ones are neighbours.
    """
    windows = _with(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("hash"), i.alias("at")),
        ),
    )
    repeated = _with(
        F.sort_array(windows),
        lambda s: F.filter(s, lambda x, i: (x.hash == F.get(s, i + 1).hash) | (x.hash == F.get(s, i - 1).hash)),
    )
    # Each window adds the words behind the last one's.
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x.at)),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen.words + F.least(F.lit(3), at - seen.last)).alias("words"), at.alias("last")),
        lambda seen: seen.words,
    )


def text_statistics(docs: DataFrame, *keys: str, text_col: str = "text") -> DataFrame:
    """``keys`` and the counts of each whole text, one row per row of ``docs``.

    Words are parted by blanks and the ASCII controls from tab to carriage
    return.  ``word_chars`` counts their characters, ``n_dup_lines`` the lines
    with a word that equal an earlier one, ``n_repeat_words`` the words in
    three-word windows that occur twice or more.  A null text has no words;
    columns other than ``keys`` are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    kept = [F.col(k) for k in keys]
    parts = docs.select(*kept, text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    return parts.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        count(r"[!?]").alias("n_marks"),
        count(r"\p{Nd}").alias("n_digits"),
        count(r"\p{Lu}").alias("n_capitals"),
    )


def measures() -> list[Column]:
    """The columns that rules test; a share of nothing is 0."""
    return [
        F.coalesce(F.try_divide(F.col(count), F.col(of) if of else F.lit(1)), F.lit(0.0)).alias(name)
        for name, (count, of) in MEASURES.items()
    ]


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each a conjunction of conditions; the first that holds rejects a text."""

    rules: tuple[tuple[Condition, ...], ...]

    def rejected_by(self) -> Column:
        """The first rule that holds, as text; null if none does."""
        out = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            out = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
        return out


def _all(conditions: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition.column()
    return out


def _gain(junk: int, good: int, before: float) -> float:
    return junk * (log2(junk / (junk + good)) - before) if junk else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition that sets the junk among ``rows`` apart best, and how many good rows it lets in."""
    binned = [
        F.struct(F.lit(m).alias("measure"), sum((F.col(m) > c).cast("int") for c in at).alias("bin")) for m, at in cuts.items() if at
    ]
    if not binned:
        return None, 0
    counts = (
        rows.select("junk", F.explode(F.array(*binned)).alias("x"))
        .groupBy("x.measure", "x.bin")
        .agg(F.sum("junk").alias("junk"), F.sum(1 - F.col("junk")).alias("good"))
        .collect()
    )
    best = (0.0, None, 0)
    for measure, at in cuts.items():
        own = {r["bin"]: (r["junk"], r["good"]) for r in counts if r["measure"] == measure}
        junk, good = (sum(x[i] for x in own.values()) for i in (0, 1))
        if not junk or not good:
            continue
        before, below = log2(junk / (junk + good)), [0, 0]
        for i, cut in enumerate(at):
            below = [b + x for b, x in zip(below, own.get(i, (0, 0)), strict=True)]
            for above, j, g in ((False, *below), (True, junk - below[0], good - below[1])):
                found = (_gain(j, g, before), Condition(measure, above, cut), g)
                if found[0] > best[0] + 1e-9:
                    best = found
    return best[1], best[2]


def learn_rules(
    labelled: DataFrame,
    junk: Column,
    fold: Column,
    max_rules: int = 8,
    max_conditions: int = 4,
    min_precision: float = 0.9,
    n_cuts: int = 64,
) -> DecisionList:
    """A decision list from rows of ``text_statistics``.

    ``junk`` says which rows are junk (rows where it is null are left out).
    ``fold`` is any integer: rows where it divides by 3 judge the rules that the
    others grow.  Thresholds are taken from ``n_cuts`` quantiles of each
    measure.  Learning ends with the first rule of which less than
    ``min_precision`` of the judging rows are junk.  Without junk, or without
    good rows, there are no rules.
    """
    rows = labelled.select(junk.cast("int").alias("junk"), (fold % 3 == 0).alias("judging"), *measures()).where("junk IS NOT NULL")
    rows = stored(rows, "labelled-statistics")
    steps = [i / n_cuts for i in range(1, n_cuts)]
    found = rows.where("NOT judging").agg(*[F.percentile_approx(m, steps, 10000).alias(m) for m in MEASURES]).first()
    cuts = {m: sorted(set(found[m] or [])) for m in MEASURES}

    rules: list[tuple[Condition, ...]] = []
    left = rows
    while len(rules) < max_rules:
        rule: tuple[Condition, ...] = ()
        growing = left.where("NOT judging")
        while len(rule) < max_conditions:
            condition, good = _best_condition(growing.where(_all(rule)), cuts)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        judged = left.where("judging").agg(
            *[F.count_if(_all(r) & (F.col("junk") == j)).alias(f"{n}_{j}") for n, r in enumerate(shorter) for j in (0, 1)]
        ).first()
        value, n = max(((judged[f"{n}_1"] - judged[f"{n}_0"]) / max(1, judged[f"{n}_1"] + judged[f"{n}_0"]), -n) for n in range(len(shorter)))
        if (value + 1) / 2 < min_precision:
            break
        rules.append(shorter[-n])
        left = left.where(~_all(shorter[-n]))
    return DecisionList(tuple(rules))
