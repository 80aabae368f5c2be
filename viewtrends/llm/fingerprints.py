"""Short fingerprints of texts that tell how alike two texts are.

A fingerprint holds the least ``SKETCH`` hashes of a text's distinct word
shingles.  Fingerprints of parts merge into that of the whole, and two of them
give estimates of resemblance, containment and the number of distinct
shingles.  All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrends.operators.ranking import top_k

SKETCH = 128  # the standard error of a resemblance r is the root of r (1 - r) / SKETCH
SHINGLE_WORDS = 5


def _once(value: Column, use) -> Column:
    """``use`` of a value that is computed one time only."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, size: int = SKETCH, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text: at most ``size`` hashes in ascending order.
    Words are parted by white space and compared without regard to case; a
    text of fewer than ``words`` words is one shingle.  Null, empty and blank
    texts have an empty fingerprint."""
    hashes = F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    shingles = _once(
        hashes,
        lambda h: F.when(
            F.size(h) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - words + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(h, i, words)))
        ),
    )
    return F.coalesce(F.slice(F.sort_array(F.array_distinct(shingles)), 1, size), F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_sketches(parts: DataFrame, keys: list[str], sketch_col: str, size: int = SKETCH) -> DataFrame:
    """One merged fingerprint per value of ``keys``.  Each task sends at most
    ``size`` hashes per key."""
    hashes = parts.select(*keys, F.explode(sketch_col).alias("_hash")).distinct()
    least = top_k(hashes, keys, [F.col("_hash")], size)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col))


def resemblance(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Estimated share of the shingles of either text that both have; exact
    while both texts have fewer than ``size`` shingles together, and 1 for
    two texts without words."""
    both = F.array_intersect(a, b)
    return _once(
        merged(a, b, size), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(F.size(F.array_intersect(union, both)) / F.size(union))
    )


def distinct_shingles(sketched: Column, size: int = SKETCH) -> Column:
    """Estimated number of distinct shingles, exact below ``size``."""
    spread = (F.element_at(sketched, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise((size - 1) / spread)


def containment(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(sketched: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")
