"""Hashes that give the same answer on every run and cluster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, md5, pmod, shiftrightunsigned, xxhash64


def digest_number(text: Column) -> Column:
    """The first 32 bits of the text's MD5 digest, as a number that any other tool can reproduce."""
    return conv(md5(text).substr(1, 8), 16, 10).cast("bigint")


def draw(key: Column | str, seed: int) -> Column:
    """A pseudo-random 64-bit number that depends on nothing but the key and the seed."""
    return xxhash64(lit(seed), key)


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Like :func:`draw`, but spread evenly between 0 and 1, both excluded."""
    return (shiftrightunsigned(draw(key, seed), 12) + 0.5) / float(2**52)


def hash_bucket(key: Column | str, buckets: Column | int) -> Column:
    """Which of ``buckets`` equally likely buckets a key falls into."""
    return pmod(xxhash64(key), buckets).cast("int")
