"""Sample a corpus to target mixture weights using hierarchical token budgets.

The budget is allocated top-down through a hierarchy, such as domain, language, source. Each node splits its quota
among its children by weight. A child's shortfall is redistributed to its siblings, and only passes to the parent's
siblings once they are all at capacity. Each leaf then samples its documents epoch by epoch, with a different
seeded order per epoch, until it reaches its quota.

Only counts are shuffled. The sampling plan has one row per leaf, and the documents are filtered against it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.frames import get_unique_column_name, text_or_empty
from lotline.operators.joins import lookup_join
from lotline.workspace import materialize_as_parquet

# An epoch's sort keys are bucketed into 2 ** RANGE_BITS ranges. Only the range containing a leaf's cutoff is sorted.
RANGE_BITS = 12


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that names its nodes, and their weights relative to their siblings.

    ``weights`` is keyed by node name or by full path as a tuple; a path takes precedence. All other nodes,
    including those with a null name, use ``default``.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``."""
        by_path = [
            F.when(path == F.lit(list(key)), w)
            for key, w in self.weights.items()
            if isinstance(key, tuple)
        ]
        by_name = [
            F.when(F.element_at(path, -1) == key, w)
            for key, w in self.weights.items()
            if isinstance(key, str)
        ]
        return F.coalesce(*by_path, *by_name, F.lit(self.default)).cast("double")


def word_count(text_column: str = "text") -> Column:
    """Count whitespace-separated words, as a proxy for the token count before tokenization."""
    return F.regexp_count(text_or_empty(text_column), F.lit(r"\S+"))


def allocate_token_quotas(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget across ``leaves(path, available)`` and return ``path, available, quota``.

    Leaves under a zero-weight node are excluded. Each quota is rounded to whole tokens independently.
    """
    path = F.col("path")
    for depth, level in enumerate(levels, 1):
        leaves = leaves.filter(level.weight(F.slice(path, 1, depth)) > 0)
    quotas = None
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(F.slice(path, 1, depth).alias("path")).agg(
            F.sum("available").alias("available")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice(path, 1, depth - 1),
                "weight": level.weight(path),
                "capacity": F.col("available") * float(max_epochs),
            }
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = lookup_join(
                nodes,
                quotas.selectExpr("path AS parent", "quota AS budget"),
                ["parent"],
                "inner",
            )
        quotas = _allocate_sibling_quotas(nodes)
    return quotas.withColumn("quota", F.round("quota").cast("long"))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with the document's ``n_tokens``.

    The budget is ``total_tokens`` if given, otherwise ``share`` of the corpus. Each leaf is capped at ``max_epochs``
    passes, so a larger budget is not met. Documents are never truncated: the one that reaches a leaf's quota is
    included in full. ``tokens`` is the token count expression and defaults to the word count of ``text``.

    A null node name is treated like any other. Documents with a zero or null token count are never sampled. Rows
    in the same leaf with the same id, including null, share a sort key and are sampled together. Empty input gives
    an empty result. Other columns pass through; existing columns with an output name are overwritten.
    """
    if not levels or not 0 < max_epochs < math.inf or min(share, total_tokens or 0) < 0:
        raise ValueError(
            "mixing needs a level, a positive number of epochs and a budget that is not negative"
        )
    path = F.array(*[F.col(level.column).cast("string") for level in levels])
    n_tokens = (word_count() if tokens is None else tokens).cast("long")
    id_hash = F.xxhash64(id_column, F.lit(seed))
    doc_sizes = docs.select(
        path.alias("path"), id_hash.alias("identity"), n_tokens.alias("n_tokens")
    )
    doc_sizes = materialize_as_parquet(doc_sizes, "sizes").filter("n_tokens > 0")
    leaves = materialize_as_parquet(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("available")), "leaves"
    )
    if total_tokens is None:
        total_tokens = share * (leaves.agg(F.sum("available")).first()[0] or 0)
    quotas = allocate_token_quotas(leaves, levels, total_tokens, max_epochs)
    epochs = materialize_as_parquet(
        quotas.selectExpr(
            "path", "quota DIV available AS whole", "quota % available AS rest"
        ),
        "epochs",
    )
    plan = materialize_as_parquet(
        epochs.join(_compute_sampling_cutoffs(doc_sizes, epochs), "path", "left"),
        "mixture",
    )

    temp_column = get_unique_column_name(docs, "leaf")
    docs_with_plan = docs.join(
        plan.select(F.struct(*plan.columns).alias(temp_column)),
        path == F.col(temp_column)["path"],
    )
    full_epochs = F.col(temp_column)["whole"]
    n_epochs = full_epochs + F.when(
        F.xxhash64(id_hash, full_epochs) <= F.col(temp_column)["last_draw"], 1
    ).otherwise(0)
    docs_with_counts = docs_with_plan.withColumns(
        {temp_column: n_epochs, "n_tokens": n_tokens}
    )
    epoch_indices = F.when(
        (F.col(temp_column) > 0) & (F.col("n_tokens") > 0),
        F.sequence(F.lit(0), F.col(temp_column).cast("int") - 1),
    )
    return docs_with_counts.withColumn("epoch", F.explode(epoch_indices)).drop(
        temp_column
    )


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, capping each at its capacity."""
    saturation_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    preceding = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    siblings = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.col("budget") - F.coalesce(
        F.sum("capacity").over(preceding), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(siblings) - F.coalesce(
        F.sum("weight").over(preceding), F.lit(0)
    )
    rates = nodes.withColumn(
        "rate", remaining_budget / F.greatest(remaining_weight, "weight")
    )
    quota = F.least("capacity", F.col("weight") * F.max("rate").over(siblings))
    return rates.select("path", "available", quota.alias("quota"))


def _compute_sampling_cutoffs(doc_sizes: DataFrame, epochs: DataFrame) -> DataFrame:
    """Return ``path, last_draw``: the largest sort key sampled in each leaf's final, partial epoch."""

    def sum_preceding_tokens(order_column: str) -> Column:
        return F.sum("n_tokens").over(
            Window.partitionBy("path").orderBy(order_column)
        ) - F.col("n_tokens")

    sort_key = F.xxhash64("identity", "whole")
    candidates = lookup_join(doc_sizes, epochs.filter("rest > 0"), ["path"], "inner")
    candidates = candidates.withColumns(
        {"draw": sort_key, "range": F.shiftright(sort_key, 64 - RANGE_BITS)}
    )
    range_totals = candidates.groupBy("path", "rest", "range").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_ranges = range_totals.withColumn(
        "missing", F.col("rest") - sum_preceding_tokens("range")
    ).filter("missing BETWEEN 1 AND n_tokens")
    cutoff_candidates = lookup_join(
        candidates,
        cutoff_ranges.select("path", "range", "missing"),
        ["path", "range"],
        "inner",
    )
    key_totals = cutoff_candidates.groupBy("path", "missing", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    sampled = key_totals.withColumn("before", sum_preceding_tokens("draw")).filter(
        "before < missing"
    )
    return sampled.groupBy("path").agg(F.max("draw").alias("last_draw"))
