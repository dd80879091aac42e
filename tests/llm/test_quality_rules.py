"""Text statistics against plain Python, and rules on held-out rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from catalog_sync.llm.quality_rules import MEASURES, DecisionList, learn_rules, measures, text_statistics

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_counts(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a ", "b ", "é# ", "a b c ", "\n", "\t\x0b", "x|y\n"]) for _ in range(rng.choice([3, 30, 300]))) for _ in range(60)]
    texts += [None, "", " \n", "a", "a a", "a a a", "a a a a", "a b c\n" * 5, "x " * 20_000, "   "]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id long, text string, n_words int").repartition(3)
    got = {r["id"]: tuple(r[n] for n in NAMES) for r in text_statistics(docs, "id").collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def labelled(spark):
    """Made-up labelled texts: junk is shouted or full of symbols."""
    rng = random.Random(9)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(20, 80))]
        kind = rng.choice(["clean", "clean", "clean", "loud", "symbols"])
        change = {"clean": lambda w: w, "loud": lambda w: w.upper() + "!!", "symbols": lambda w: w + rng.choice(["#", "$$", ""])}[kind]
        rows.append((i, " ".join(map(change, words)), int(kind != "clean")))
    return spark.createDataFrame(rows, "id long, text string, junk int")


def test_rules_hold_on_unseen_rows(spark):
    docs = labelled(spark)
    rows = text_statistics(docs, "id", "junk")
    rules = learn_rules(rows.where("id % 4 <> 0"), F.col("junk") == 1, F.crc32(F.col("id").cast("string")))
    unseen = rows.where("id % 4 = 0").select("junk", *measures()).select("junk", rules.rejected_by().isNotNull().alias("rejected"))
    wrong = unseen.where("rejected <> (junk = 1)").count()
    assert 2 <= len(rules.rules) and wrong <= 3


def test_rules_need_both_labels(spark):
    rows = text_statistics(labelled(spark), "id", "junk")
    none = DecisionList(())
    fold = F.col("id")
    assert learn_rules(rows.where("junk = 0"), F.col("junk") == 1, fold) == none
    assert learn_rules(rows.where("junk = 1"), F.col("junk") == 1, fold) == none
    assert learn_rules(rows.limit(0), F.col("junk") == 1, fold) == none
    assert learn_rules(rows, F.lit(None).cast("boolean"), fold) == none
    assert rows.select(*measures()).columns == list(MEASURES)
    assert rows.select(*measures()).select(none.rejected_by().alias("x")).where("x IS NOT NULL").count() == 0
