"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.fields import with_column_no_inline
from lotline.operators.joins import lookup_join


def select_id_and_text(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest(content: Column | str) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary column."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a null-safe join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def with_components(members_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each member's ``component``. A ``node`` missing from ``components_df`` becomes its own component."""
    return lookup_join(members_df, components_df, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def with_cluster_ids(members_df: DataFrame) -> DataFrame:
    """Add ``class_id``: the smallest ``id`` in the row's ``component``, or its own ``id`` if it has no component."""
    min_ids_df = members_df.groupBy("component").agg(F.min("id").alias("class_id"))
    return lookup_join(members_df, min_ids_df, ["component"]).withColumn(
        "class_id", F.coalesce("class_id", "id")
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, *field_names: str
) -> DataFrame:
    """Add or replace columns from an expensive struct's fields, evaluating it once even if they are filtered on."""
    temp_column = get_unique_column_name(df, "found")
    return (
        with_column_no_inline(df, temp_column, struct_expr)
        .withColumns({name: F.col(temp_column)[name] for name in field_names})
        .drop(temp_column)
    )


def bounded_sample(
    texts_df: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> DataFrame:
    """Sample ``texts_df(doc_id, text)`` in order of a seeded id hash, up to ``max_rows`` and ``max_bytes``.

    Texts are not truncated, so the last one may exceed the byte limit; rows with the same id are sampled together.
    The sample is independent of partitioning, and no text is shuffled or collected to select it.
    """
    id_hash = F.xxhash64("doc_id", F.lit(seed))
    sizes_df = texts_df.select(
        id_hash.alias("draw"), F.octet_length("text").alias("size")
    )
    cutoff_hash, remaining_bytes = None, max_bytes
    for row in sizes_df.orderBy("draw", "size").take(max_rows):
        if remaining_bytes <= 0:
            break
        cutoff_hash = row.draw
        remaining_bytes = remaining_bytes - row.size
    return texts_df.filter(id_hash <= F.lit(cutoff_hash))
