"""Held-out splits and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = 1_000_000


def id_remainder(divisor: int) -> Column:
    """A document's part of a fixed split: CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def bounded_sample(rows: DataFrame, size: int, total: int) -> DataFrame:
    """About ``size`` of ``total`` rows, chosen by a hash of ``doc_id``; never over twice as many."""
    share = min(1.0, size / max(1, total))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(GRAINS)) < int(share * GRAINS) + 1
    return rows.where(chosen).limit(2 * size)
