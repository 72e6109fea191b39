"""64-bit SimHash fingerprints and their Hamming-radius join, as Spark expressions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bit_count, col, explode, inline

from tallymill.llm.corpus import array_literal
from tallymill.operators.joins import broadcast_if_small

# Lane k packs two 32-bit counters into one sum: the weights for bit k and for bit k + 32.
_LANES = range(32)
_BIT_MASKS = [*(2**bit for bit in range(63)), -(2**63)]


def build_bit_counters(feature: str, weight: str, over: str = "") -> list[Column]:
    """Build the aggregates that ``fingerprint`` needs from a feature hash and its integer weight.

    The result includes ``total_weight``. With an ``OVER`` clause the aggregates are running sums,
    and a negative weight removes a previously added feature.
    """
    sum_inputs = {
        f"lane_{lane}": f"(shiftrightunsigned({feature}, {lane}) & {2**32 + 1}) * {weight}"
        for lane in _LANES
    }
    sum_inputs["total_weight"] = weight
    return [
        F.expr(f"sum({expr}) {over} AS {name}") for name, expr in sum_inputs.items()
    ]


def fingerprint() -> Column:
    """Return the SimHash, setting each bit whose counter exceeds half of the total weight."""
    lanes = ", ".join(f"lane_{lane}" for lane in reversed(_LANES))
    low_bit = f"bigint((lane & {2**32 - 1}) * 2 > total_weight)"
    high_bit = "shiftleft(bigint(shiftright(lane, 32) * 2 > total_weight), 32)"
    merge_expr = f"(bits, lane) -> shiftleft(bits, 1) | {low_bit} | {high_bit}"
    return F.expr(f"aggregate(array({lanes}), 0L, {merge_expr})")


def join_within_hamming_radius(
    probes: DataFrame,
    indexed: DataFrame,
    join_keys: Sequence[str],
    radius: int,
    num_blocks: int,
) -> DataFrame:
    """Join rows with equal ``join_keys`` whose ``fingerprint`` differs in at most ``radius`` bits.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): when the bits are partitioned into
    blocks, at least one block of a matching pair differs in at most ``radius // num_blocks`` bits.
    The ``indexed`` side is exploded to every such variant of each block, so an equi-join finds all
    matches. Adds a ``distance`` column.
    """
    bits_by_block = [_BIT_MASKS[block::num_blocks] for block in range(num_blocks)]
    block_variants = [
        (sum(bits), sum(flipped))
        for bits in bits_by_block
        for num_flips in range(radius // num_blocks + 1)
        for flipped in combinations(bits, num_flips)
    ]
    masks, flips = (array_literal(values, "bigint") for values in zip(*block_variants))
    block_value = col("fingerprint").bitwiseAND(col("mask"))
    index = (
        indexed.select("*", inline(arrays_zip(masks, flips)).alias("mask", "flips"))
        .withColumn("block_value", block_value.bitwiseXOR(col("flips")))
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
        .drop("flips")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("indexed_fingerprint")))
    return (
        probes.withColumn(
            "mask", explode(array_literal(map(sum, bits_by_block), "bigint"))
        )
        .withColumn("block_value", block_value)
        .join(broadcast_if_small(index), [*join_keys, "mask", "block_value"])
        .withColumn("distance", distance)
        .filter(col("distance") <= radius)
        .drop("mask", "block_value", "fingerprint", "indexed_fingerprint")
        .distinct()
    )
