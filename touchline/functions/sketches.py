"""Mergeable HyperLogLog (HLL) sketches for approximate distinct counts."""

# Sketches with 2**14 registers have a standard error below 1%.
_HLL_PRECISION = 14


def distinct_sketch(value: str) -> str:
    """Aggregate non-null values of any type into an HLL sketch.

    Values are hashed first because sketches do not support dates and ignore empty strings.
    """
    return f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {_HLL_PRECISION})"
