"""A reproducible uniform draw per key, independent of partitioning.

``hash_u(seed, key)`` reads the first 8 hex digits of ``md5(seed + ':' + key)`` as
an unsigned integer and divides by 2^32, giving a value in [0, 1).  Because it
depends only on the key, samples and splits built from it are the same on any
cluster and in any engine with MD5.  Sampling and splitting must use different
seeds, or the sample would hold only small draws and land in one side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_u(seed: str, key: Column) -> Column:
    """Uniform value in [0, 1) from the MD5 of ``seed:key``."""
    digest = F.md5(F.concat(F.lit(seed + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
