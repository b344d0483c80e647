"""Helpers for building document keys, resolving labels and joining results back to a corpus."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: bigint, digest: bigint>"
_MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Build the composite key ``doc``, which identifies and orders documents even with null or duplicate ids."""
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(non_null_id.alias("id"), F.xxhash64("text").alias("digest")).alias(
        "doc"
    )


def join_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    columns: Mapping[str, Column],
    key: Column | None = None,
    keep: Column | str = "true",
) -> DataFrame:
    """Left join per-document results, then add or replace ``columns`` computed from ``text`` and those results.

    ``results_df`` must be unique on the join key ``doc``, which is the document key unless ``key`` overrides it.
    Only rows matching the ``keep`` predicate are returned. Input columns are aliased during the join to
    avoid name collisions with intermediate columns.
    """
    aliases = {name: f"input_{index}" for index, name in enumerate(docs_df.columns)}
    keyed_df = docs_df.select(document_key() if key is None else key, "text", "*").toDF(
        "doc", "text", *aliases.values()
    )
    passthrough = {
        name.lower() if name.lower() in columns else name: F.col(alias)
        for name, alias in aliases.items()
    }
    joined_df = keyed_df.join(results_df, "doc", "left").filter(keep)
    return joined_df.select(
        *(value.alias(name) for name, value in (passthrough | columns).items())
    )


def resolve_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``is_good`` flag per labelled ``doc_id``. Conflicts resolve to 0; non-binary labels are ignored."""
    typed_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("mark"))
    valid_df = typed_df.filter(F.col("doc_id").isNotNull() & F.col("mark").isin(0, 1))
    return valid_df.groupBy("doc_id").agg((F.min("mark") == 1).alias("is_good"))
