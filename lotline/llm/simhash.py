"""SimHash document fingerprints (Charikar, 2002), searched with permuted block tables (Manku et al., 2007).

Each term adds its weight to the bit positions where its 64-bit hash is 1 and subtracts it where the hash is 0.
Texts that share most of their term weight get fingerprints with a small Hamming distance.

The search splits the bits into blocks. Fingerprints within ``radius`` bits differ in at most ``radius`` blocks, so
one table is built for each combination of ``blocks - radius`` blocks, which form its prefix. Probing a table by
prefix is an equi-join on those blocks. Everything here runs in the JVM.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import let
from lotline.llm.frames import text_or_empty
from lotline.operators.joins import lookup_join
from lotline.workspace import materialize_as_parquet

BITS = 64

# Term weight is frequency times length, each capped at these limits. Frequency saturates and long words tend to be
# rare, so stop words do not dominate and no corpus statistics are needed.
MAX_FREQUENCY = 2
MAX_LENGTH = 12

# Large buckets are searched in pages of roughly this many fingerprints.
PAGE_ROWS = 512


def compute_fingerprints(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id, fingerprint`` (a long) per distinct id and text. Fingerprints depend only on the full text.

    Terms are lowercased runs of letters and digits. Tied weights give a 0 bit, so text that is null, empty or has no
    terms gets fingerprint 0. Duplicate rows produce one output row; ids may be null, non-unique, or a struct of
    several columns. Empty input gives an empty result, and other columns are ignored.
    """

    def cap_term_frequency(sorted_terms: Column) -> Column:
        return F.filter(
            sorted_terms,
            lambda term, index: ~term.eqNullSafe(
                F.get(sorted_terms, index - MAX_FREQUENCY)
            ),
        )

    text = text_or_empty(text_column)
    capped_terms = let(
        F.sort_array(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), cap_term_frequency
    )
    tokenized = docs.select(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        capped_terms.alias("terms"),
    )
    terms = tokenized.select(
        "doc_id", "text_hash", F.explode_outer("terms").alias("term")
    )
    weighted_terms = terms.withColumns(
        {
            "hash": F.xxhash64("term"),
            "weight": F.least(F.length("term"), F.lit(MAX_LENGTH)),
        }
    )

    # Each sum accumulates the set-bit weights for two bit positions, packed into the two halves of a long.
    half = BITS // 2
    sum_exprs = [
        f"sum((shiftright(hash, {bit}) & {1 << half | 1}L) * weight) AS for_{bit}"
        for bit in range(half)
    ]
    bit_weights = weighted_terms.groupBy("doc_id", "text_hash").agg(
        F.sum("weight").alias("total"), *map(F.expr, sum_exprs)
    )
    bit_exprs = [
        f"shiftleft(bigint(2 * (shiftright(for_{bit % half}, {bit - bit % half}) & {(1 << half) - 1}L) > total), {bit})"
        for bit in range(BITS)
    ]
    return bit_weights.selectExpr("doc_id", f"{' | '.join(bit_exprs)} AS fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return ``fingerprint, other, distance`` once per pair of distinct non-null fingerprints within ``radius`` bits."""
    distinct = (
        fingerprints.filter("fingerprint IS NOT NULL").select("fingerprint").distinct()
    )
    neighbors = _find_neighbors(
        materialize_as_parquet(distinct, "fingerprints"), radius, blocks, page_rows
    )
    pairs = neighbors.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs.withColumn("distance", F.expr("bit_count(fingerprint ^ other)"))


def with_neighbors(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add two columns to ``fingerprints(doc_id, fingerprint)``: ``n_near``, the number of other rows within
    ``radius`` bits, and ``first_near_id``, the smallest id among the row and its neighbors.

    The search is exact and does not materialize pairs. Duplicate rows are neighbors of each other. A null fingerprint
    has no neighbors. Other columns pass through; existing columns with the output names are replaced.
    """
    by_fingerprint = fingerprints.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint"
    )
    distinct = materialize_as_parquet(
        by_fingerprint.agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        ),
        "fingerprints",
    )
    neighbor_stats = _find_neighbors(distinct, radius, blocks, page_rows).selectExpr(
        "fingerprint",
        "aggregate(near.copies, 0L, (sum, n) -> sum + n) AS copies",
        "array_min(near.first_id) AS first_id",
    )
    grouped_stats = distinct.unionByName(neighbor_stats).groupBy("fingerprint")
    totals = grouped_stats.agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("first_id").alias("first_near_id")
    )
    joined = lookup_join(
        fingerprints.drop("n_near", "first_near_id"), totals, ["fingerprint"]
    )
    return joined.fillna({"n_near": 0}).withColumn(
        "first_near_id", F.coalesce("first_near_id", "doc_id")
    )


def build_table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask of each table's prefix blocks as a signed long."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {BITS}"
        )
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    prefix_masks = [
        sum(combination) for combination in combinations(block_masks, blocks - radius)
    ]
    return [mask - (mask >> BITS - 1 << BITS) for mask in prefix_masks]


def _find_neighbors(
    distinct: DataFrame, radius: int, blocks: int, page_rows: int
) -> DataFrame:
    """Return ``fingerprint, near`` rows that together list every other row of ``distinct`` within ``radius`` once."""
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in build_table_masks(radius, blocks)]
    )
    fingerprint = F.col("fingerprint")
    bucket_keys = ["table", "leading"]
    tables = distinct.select("*", F.posexplode(masks).alias("table", "leading"))
    tables = tables.withColumn("leading", fingerprint.bitwiseAND(F.col("leading")))
    bucket_sizes = materialize_as_parquet(
        tables.groupBy(*bucket_keys).count().filter("count > 1"), "table-sizes"
    )
    candidates = materialize_as_parquet(
        lookup_join(tables, bucket_sizes, bucket_keys, "inner"), "tables"
    )
    page = F.pmod(F.xxhash64(fingerprint), F.ceil(F.col("count") / page_rows)).alias(
        "page"
    )
    pages = candidates.groupBy(*bucket_keys, page).agg(
        F.collect_list(F.struct(*distinct.columns)).alias("rows")
    )

    def is_new_neighbor(other: Column) -> Column:
        diff_bits = other["fingerprint"].bitwiseXOR(fingerprint)
        in_earlier_table = F.exists(
            F.slice(masks, 1, F.col("table")),
            lambda mask: mask.bitwiseAND(diff_bits) == 0,
        )
        return F.bit_count(diff_bits).between(1, radius) & ~in_earlier_table

    joined = lookup_join(
        candidates.select("fingerprint", *bucket_keys), pages, bucket_keys, "inner"
    )
    return joined.select("fingerprint", F.filter("rows", is_new_neighbor).alias("near"))
