"""Randomness drawn from a row's key, so that it is the same after a retry or a repartition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(key: Column, seed: int) -> Column:
    """The first 32 bits of the MD5 of ``<seed>:<key>``, which any other tool can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def random_bits(key: Sequence[Column | str], seed: int) -> Column:
    """64 random bits per key and seed."""
    return F.xxhash64(F.lit(seed), *key)


def standard_normal(bits: Column) -> Column:
    """Turn ``random_bits`` into a standard normal draw, by the Box-Muller transform of their two halves."""
    above_zero = (F.shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32
    angle = bits.bitwiseAND(2**32 - 1) * (math.tau * 2.0**-32)
    return F.sqrt(F.log(above_zero) * -2.0) * F.cos(angle)


def multiplicative_noise(value: Column, level: float, bits: Column) -> Column:
    """``value * (1 + level * z)`` for a standard normal ``z``."""
    return value * (standard_normal(bits) * level + 1.0)
