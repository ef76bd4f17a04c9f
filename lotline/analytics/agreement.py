"""Evaluate automated decisions against appraiser and clerk reviews, using the latest conclusive finding per case."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import alias_columns
from lotline.functions.keys import parcel_key
from lotline.functions.text import party, text
from lotline.operators.joins import lookup_join, disable_broadcast
from lotline.operators.ranking import first_per_group

SALE_FINDINGS = ("MARKET", "FAMILY", "DISTRESS", "PARTIAL")
NAME_FINDINGS = ("SAME", "DIFFERENT")

THRESHOLDS = tuple(tenths / 10 for tenths in range(1, 10))


def evaluate_sale_screening(
    scored: DataFrame, findings: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute precision and recall of non-market sale detection at each ``nonmarket_score`` threshold.

    The reviewed sample is biased toward low prices, so precision over all sales will differ.
    """
    deed_keys = {
        "parcel_key": parcel_key("parcel_number"),
        "document_id": text("document_id"),
    }
    scores = scored.groupBy(*deed_keys).agg(F.max("nonmarket_score").alias("score"))
    reviewed = _get_latest_findings(findings, deed_keys, SALE_FINDINGS).join(
        scores, list(deed_keys)
    )
    return (
        reviewed.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            F.count("*").alias("n_reviewed"),
            F.expr("count_if(finding != 'MARKET') AS n_nonmarket"),
            F.expr("count_if(score >= threshold) AS n_flagged"),
            F.expr("count_if(score >= threshold AND finding != 'MARKET') AS n_caught"),
        )
        .selectExpr(
            "*",
            "try_divide(n_caught, n_flagged) AS precision",
            "try_divide(n_caught, n_nonmarket) AS recall",
        )
    )


def evaluate_entity_resolution(identities: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each conclusively reviewed pair of known names with both resolved identities and an outcome.

    The outcome is ``agreed``, ``missed`` (false negative) or ``merged`` (false positive).
    """
    names = party("name_a"), party("name_b")
    pair_keys = {"name_a": F.least(*names), "name_b": F.greatest(*names)}
    pairs = _get_latest_findings(
        findings.filter(names[0] != names[1]), pair_keys, NAME_FINDINGS
    )
    for suffix in "ab":
        identity_lookup = identities.selectExpr(
            f"name AS name_{suffix}", f"identity AS identity_{suffix}"
        )
        pairs = lookup_join(
            pairs, disable_broadcast(identity_lookup), [f"name_{suffix}"], "inner"
        )
    is_same = F.col("finding") == "SAME"
    outcome = (
        F.when(is_same == F.expr("identity_a = identity_b"), "agreed")
        .when(is_same, "missed")
        .otherwise("merged")
    )
    return pairs.withColumn("outcome", outcome)


def _get_latest_findings(
    findings: DataFrame, keys: dict[str, Column], labels: Sequence[str]
) -> DataFrame:
    parsed = findings.select(
        "row_no", *alias_columns(keys), F.upper(text("finding")).alias("finding")
    ).dropna()
    return first_per_group(
        parsed.filter(F.col("finding").isin(*labels)), list(keys), [F.desc("row_no")]
    ).drop("row_no")
