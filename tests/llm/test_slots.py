"""The table of wanted hashes: it holds none of them back and is no larger than they need."""

import numpy as np
from pyspark.sql import functions as F

from catalog_sync.llm.slots import SLOT_BITS, in_marked, marked_slots


def test_table_grows_with_the_marked_hashes(spark):
    sizes = []
    for n in (0, 1, 1000, 100_000):
        df = spark.range(n).select(F.xxhash64("id").alias("hash"))
        marked = marked_slots(df, F.col("hash")).value
        wanted = np.array([r.hash for r in df.collect()], dtype=np.int64).view(np.uint64)
        assert in_marked(marked, wanted).all()
        others = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2)
        assert in_marked(marked, others).mean() < 0.03
        assert len(marked) <= 16 * n + 8
        sizes.append(len(marked))
    assert sizes == sorted(sizes) and sizes[-1] < 1 << (SLOT_BITS - 3)
