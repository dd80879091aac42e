"""Dense, repeatable surrogate IDs and first-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_sync.session import checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_ids(new: DataFrame, order: Sequence[str], id_col: str, start: Column | int = 0,
               partitions: int | None = None) -> DataFrame:
    """Number ``new`` rows ``start + 1, start + 2, ...`` in the order of ``order``.

    ``order`` must be unique over ``new``.  The rows are range-partitioned on
    ``order`` and sorted inside each partition, so partition ``k`` holds the
    ``k``-th slice of the order.  A row's ID is ``start`` + the rows in earlier
    partitions (a running sum over one small row per partition) + its
    position in its own partition.  Nothing is gathered into one task, and
    the IDs depend only on the keys, never on file or partition layout.

    Range bounds come from a sample whose rows depend on the upstream row
    order, so the partitioned rows are checkpointed before they are
    numbered: the counts and the numbering then read the same partitions,
    and a lost executor recomputes from the checkpoint, not from a new
    sample.  This needs the session's checkpoint folder.
    """
    spark = new.sparkSession
    if checkpoint_dir(spark) is None:
        raise RuntimeError("assign_ids needs spark.checkpoint.dir (a folder every executor can read)")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = new.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _POS_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    out = tagged.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(id_col, (base + F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_mid", "_part", "_pos", "_offset"
    )


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the one whose ``order`` tuple is greatest.

    Remaining columns break ties, so the choice is total and repeatable.
    NULL sorts lowest.  Planned as a hash aggregate of ``max(struct)``, which
    combines map-side: a hot key never lands whole in one task.
    """
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in rest]
    )
    return df.groupBy(*keys).agg(F.max(ordered).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in rest]
    )
