"""SimHash fingerprints of word windows and a Hamming-distance join, as compiled DataFrame expressions."""

from itertools import combinations, count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    shiftrightunsigned,
    transform,
)

from trophylake.operators.joins import lookup
from trophylake.operators.rows import select_once

# More inputs would make the generated method too long for the JVM to compile.
MAX_WIDTH = 31


def with_simhash(windows: DataFrame, max_width: int) -> DataFrame:
    """Replace ``hashes`` with the ``fingerprint`` of the ``width`` hashes from ``start``; widths must be odd.

    Each bit of a SimHash is the majority value of that bit across the hashes. A tree of bitwise full adders
    counts all 64 in parallel. Its ``2^n - 1`` inputs sum to ``n`` bits, of which the highest is the majority.
    Unused inputs are padded alternately with all zeros and all ones, so they cancel out.
    """
    other_columns = [column for column in windows.columns if column != "hashes"]
    aliases = (f"_bits_{i}" for i in count())
    n_inputs = 2 ** max_width.bit_length() - 1
    inputs = {
        next(aliases): f"coalesce(get(hashes, {n}), {-(n % 2)}L)"
        for n in range(n_inputs)
    }
    windows = windows.withColumn("hashes", F.expr("slice(hashes, start + 1, width)"))
    windows, level = windows.selectExpr(
        *other_columns, *(f"{expr} AS {name}" for name, expr in inputs.items())
    ), list(inputs)
    while len(level) > 1:
        carries = []
        while len(level) > 1:
            adders, sums = [], []
            while len(level) >= 3:
                a, b, c, *level = level
                sums.append(next(aliases))
                carries.append(next(aliases))
                adders += [
                    f"{a} ^ {b} ^ {c} AS {sums[-1]}",
                    f"({a} & {b}) | (({a} ^ {b}) & {c}) AS {carries[-1]}",
                ]
            windows, level = windows.selectExpr("*", *adders), level + sums
        level = carries
    # Predicate pushdown through the adders would inline them into an expression of exponential size. Passing
    # every column through the optimizer barrier also lets Spark compile downstream operators as a separate method.
    return select_once(
        windows,
        **{name: col(name) for name in other_columns},
        fingerprint=col(level[0]),
    )


def _generate_bit_masks(n_bits: int, max_set_bits: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``max_set_bits`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_set_bits + 1)
        for bits in combinations(range(n_bits), n)
    ]


class HammingBlocks:
    """Multi-index hashing, based on Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing".

    Fingerprints within ``radius`` bits differ by at most ``radius // n_blocks`` bits in at least one block. The
    indexed side enumerates every such variant of each block, so an equi-join on blocks has no false negatives.
    """

    def __init__(self, radius: int, n_blocks: int) -> None:
        if radius < 0 or not 2 <= n_blocks <= 64:
            raise ValueError(
                f"Fingerprints can't be searched within {radius} bits by {n_blocks} blocks"
            )
        self._radius = radius
        self._edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
        self._flips = [
            _generate_bit_masks(high - low, radius // n_blocks)
            for low, high in pairwise(self._edges)
        ]

    @property
    def keys_per_fingerprint(self) -> int:
        return sum(map(len, self._flips))

    def _blocks(self, fingerprint: str) -> list[Column]:
        """Return one join key per block, prefixed with the block index so that different blocks never collide."""
        max_width = self._edges[-1] - self._edges[-2]
        blocks = [
            shiftrightunsigned(fingerprint, low)
            .bitwiseAND(2 ** (high - low) - 1)
            .bitwiseOR(i << max_width)
            for i, (low, high) in enumerate(pairwise(self._edges))
        ]
        return [block.cast("int" if max_width <= 24 else "long") for block in blocks]

    def join(self, probes: DataFrame, indexed: DataFrame, broadcast: bool) -> DataFrame:
        """Join rows whose ``fingerprint`` is within the Hamming radius. A pair appears once per matching block."""
        variants = [
            transform(lit(masks), block.bitwiseXOR)
            for block, masks in zip(self._blocks("wanted"), self._flips)
        ]
        index = indexed.withColumnRenamed("fingerprint", "wanted").withColumn(
            "block", explode(concat(*variants))
        )
        keyed_probes = probes.withColumn(
            "block", explode(array(*self._blocks("fingerprint")))
        )
        is_within_radius = F.expr(f"bit_count(fingerprint ^ wanted) <= {self._radius}")
        joined = (
            keyed_probes.join(F.broadcast(index), "block")
            if broadcast
            else lookup(keyed_probes, index, ["block"])
        )
        return joined.where(is_within_radius).drop("block", "fingerprint", "wanted")
