"""Sampling the enriched log.

Bernoulli sampling keeps each row independently with the same chance, so a stratum's
sample size is binomial around ``fraction x n`` without any per-stratum counting,
sorting or shuffling: it is one filter, applied where the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.joins import ENRICHED_COLUMNS, enrich

_UNIT = float(1 << 53)


def _row_key(seed: int) -> Column:
    """Seeded hash of where a row lies: its file's name and its place in that file."""
    return F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))


def stratified_play_sample(plays: DataFrame, songs: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of enriched plays, drawn within each genre (NULL is a genre).

    ``plays`` and ``songs`` are read from Parquet files. Every row of both gets a seeded
    hash of its file name and its place in the file; an enriched row is kept when the hash
    of its two numbers, scaled to [0, 1), is below ``fraction``. Rows of a genre are
    therefore kept independently with equal chance, identical rows included, and the same
    seed over the same files gives the same rows, however the scan is split.
    """
    p = plays.withColumn("_u", _row_key(seed))
    s = songs.withColumn("_v", _row_key(seed + 1))
    joined = enrich(p, s, keep=("_u",), keep_catalog=("_v",))
    draw = F.pmod(F.xxhash64(F.col("_u"), F.col("_v")), F.lit(1 << 53)) / F.lit(_UNIT)
    return joined.where(draw < F.lit(fraction)).select(*ENRICHED_COLUMNS)
