"""Name matching and entity resolution for people and firms."""

import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName, decode, null_if_empty, reading
from lotline.operators.graphs import connected_components
from lotline.operators.joins import lookup_join, disable_broadcast
from lotline.parallel import get_shuffle_partitions
from lotline.workspace import materialize

# Standard abbreviations applied when normalizing names.
NAME_ABBREVIATIONS = {
    "AND": "&",
    "COMPANY": "CO",
    "CORPORATION": "CORP",
    "INCORPORATED": "INC",
    "JUNIOR": "JR",
    "LIMITED": "LTD",
    "SENIOR": "SR",
    "TR": "TRUST",
}

# Name suffixes that identify a firm or distinguish generations.
LEGAL_FORMS = ("CO", "CORP", "INC", "LLC", "LLP", "LP", "LTD")
GENERATIONAL_SUFFIXES = ("JR", "SR", "II", "III", "IV")

# Maps uppercase accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter and letter.isupper()
}


@reading
def is_firm(name: Column) -> Column:
    """Return whether a party's name ends in one of the ``LEGAL_FORMS``."""
    return F.substring_index(name, " ", -1).isin(*LEGAL_FORMS)


@reading
def surname(name: Column) -> Column:
    """Extract the first word of a name, skipping a leading THE. County records list the surname first."""
    return F.regexp_extract(name, r"\A(?:THE )?([^ ]*)", 1)


@reading
def match_form(name: Column) -> Column:
    """Normalize a party's name for matching.

    Strips accents, punctuation, a leading THE and a trailing ET AL/UX/VIR, then applies ``NAME_ABBREVIATIONS``.
    """
    unaccented = F.translate(
        name, "".join(_ACCENT_FOLDING_MAP) + "'", "".join(_ACCENT_FOLDING_MAP.values())
    )
    stripped = F.regexp_replace(unaccented, r"\ATHE | ET (?:AL|UX|VIR)\z", "")
    tokens = F.regexp_extract_all(stripped, F.lit(r"[\p{L}\p{N}]+|&"), 0)
    abbreviated = F.transform(
        tokens, lambda token: F.coalesce(decode(token, NAME_ABBREVIATIONS), token)
    )
    return F.coalesce(null_if_empty(F.array_join(abbreviated, " ")), name)


def find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Find all pairs at edit distance 1 among the distinct ``names(name, rows)``.

    Each name is indexed by itself and by its single-character deletion variants. Two names differ by a
    substitution if deleting the same position gives the same variant, and by an insertion if one is a
    variant of the other. The join therefore yields only true pairs, however many names share a prefix or
    suffix. Only hashes are shuffled for that join, and the candidates are then verified on the full names.
    """
    names = materialize(
        names.filter("name IS NOT NULL").withColumn("id", F.xxhash64("name"))
    )
    variant_sql = "if(place = 0, name, overlay(name, '', place, 1))"
    deletion_index = (
        names.repartition(get_shuffle_partitions(names.sparkSession), "id")
        .selectExpr("name", "id", "explode(sequence(0, length(name))) AS place")
        .selectExpr(f"xxhash64({variant_sql}) AS remainder", "id", "place")
    )
    candidate_pairs = (
        deletion_index.toDF("remainder", "id_1", "place_1")
        .join(
            disable_broadcast(deletion_index.toDF("remainder", "id_2", "place_2")),
            "remainder",
        )
        .filter("if(place_1 = 0, place_2 > 0, place_1 = place_2 AND id_1 < id_2)")
        .select("id_1", "id_2")
        .distinct()
    )
    name_lookup = disable_broadcast(names.select("id", F.struct("name", "rows")))
    return (
        candidate_pairs.join(name_lookup.toDF("id_1", "one"), "id_1")
        .join(name_lookup.toDF("id_2", "other"), "id_2")
        .filter("levenshtein(one.name, other.name, 1) = 1")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "a.rows AS rows_a",
            "b.rows AS rows_b",
        )
    )


def extract_mentions(
    df: DataFrame,
    origin: str,
    party_cols: Sequence[ColumnOrName],
    location_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Return one row per party mention, with its associated parcels or addresses, for ``resolve_identities``."""
    return df.select(
        F.explode(F.array(*party_cols)).alias("name"),
        F.lit(origin).alias("origin"),
        F.array(
            *[F.concat("county", F.lit(" "), column) for column in location_cols]
        ).alias("places"),
    ).filter("name IS NOT NULL")


def resolve_identities(*sources: DataFrame) -> DataFrame:
    """Resolve each name from ``extract_mentions`` to an ``identity``, the party's most frequent spelling.

    Names with the same ``match_form`` are the same party. String similarity alone is insufficient, as many
    different people have names one letter apart. Two normalized names are therefore merged only if they share
    a parcel or address and differ by a typo that preserves initials, numbers, generational suffix and legal form.
    """
    mention_counts = materialize(
        reduce(DataFrame.unionByName, sources)
        .select("name", "origin", F.posexplode_outer("places").alias("index", "place"))
        .groupBy("name", "origin", "place")
        .agg(F.expr("count_if(index = 0) AS n"))
    )
    spellings = materialize(
        mention_counts.groupBy("name", "origin")
        .agg(F.sum("n").alias("n"))
        .groupBy("name")
        .agg(
            F.sum("n").alias("n_mentions"),
            F.array_join(F.sort_array(F.collect_list("origin")), ",").alias("seen_in"),
        )
        .withColumn("node", match_form("name"))
    )
    components = connected_components(_find_confirmed_typos(spellings, mention_counts))
    members = lookup_join(spellings, components, ["node"]).withColumn(
        "party", F.coalesce("component", "node")
    )
    parties = members.groupBy("party").agg(
        F.expr("min_by(name, (-n_mentions, name)) AS identity"),
        F.count("*").alias("n_spellings"),
    )
    kind = (
        F.when(is_firm("identity"), "firm")
        .when(F.col("identity").rlike(r"\bTRUST\b"), "trust")
        .otherwise("other")
    )
    return lookup_join(members, parties, ["party"]).select(
        "name",
        "identity",
        kind.alias("identity_kind"),
        "n_spellings",
        "n_mentions",
        "seen_in",
    )


def _find_confirmed_typos(spellings: DataFrame, mention_counts: DataFrame) -> DataFrame:
    """Find pairs ``a, b`` of normalized names that differ by one typo and share a parcel or address."""
    name_counts = spellings.groupBy(F.col("node").alias("name")).agg(
        F.sum("n_mentions").alias("rows")
    )
    typo_pairs = find_single_edit_pairs(name_counts).filter(
        _extract_distinguishing_tokens("name_a")
        == _extract_distinguishing_tokens("name_b")
    )
    # Put the rarer name first: pairs are expanded by its locations, and the more common name may have very many.
    typo_pairs = materialize(
        typo_pairs.selectExpr(
            "if(rows_a <= rows_b, name_a, name_b) AS a",
            "if(rows_a <= rows_b, name_b, name_a) AS b",
        )
    )
    candidates = spellings.join(
        typo_pairs.selectExpr("explode(array(a, b)) AS node"), "node", "left_semi"
    )
    locations = lookup_join(
        mention_counts, disable_broadcast(candidates), ["name"], "inner"
    ).select("node", "place")
    pair_locations = lookup_join(
        locations.toDF("a", "place"), typo_pairs, ["a"], "inner"
    )
    return pair_locations.join(
        locations.toDF("b", "place"), ["b", "place"], "left_semi"
    )


@reading
def _extract_distinguishing_tokens(form: Column) -> Column:
    """Extract the name tokens in which a one-character change indicates a different party."""
    token_pattern = "|".join((r"\p{L}", *GENERATIONAL_SUFFIXES, *LEGAL_FORMS))
    return F.regexp_extract_all(
        form, F.lit(rf"\p{{N}}+|(?<![^ ])(?:{token_pattern})(?![^ ])"), 0
    )
