"""Telling rows whose key occurs once from those that share it, without moving whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import fits_broadcast, max_broadcast_rows
from orderlens.sources.storage import freeze


def split_repeats(df: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that are alone with their key, and the others, whole groups of them.

    Steps that compare the rows of a key need only the second part, which is small where few
    keys repeat.  Only a hash of the key is counted; null counts as a value, and a row whose hash
    is shared by chance lands in the second part.  The repeated hashes are broadcast if they are
    few.  Otherwise rows meet them in one shuffle, still without sorting whole rows.

    ``df`` is read once here and once for each part, so it must give the same rows every time.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = freeze(counts.where("_n > 1").select("_hash"))
    # One number each, so twice the rows of an ordinary small table are still small.
    few = fits_broadcast(repeated, 2 * max_broadcast_rows(df))
    repeated = F.broadcast(repeated) if few else repeated.hint("shuffle_hash")
    alone, others = (hashed.join(repeated, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return alone, others
