"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize_with_metrics

#: Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, replacing invalid UTF-8 with U+FFFD so that Python can decode it."""
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def lower_hex(column: str) -> Column:
    """Encode as lowercase hex. Avoids ``lower``, which takes seconds per JVM to load Unicode tables."""
    return F.translate(F.hex(column), "ABCDEF", "abcdef")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark inlines a plain column expression into the lambdas of higher-order array functions, where
    it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key() -> list[Column]:
    """Return ``key_id, key_hash``, a non-null composite key identifying rows by id and text."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key_id"),
        F.xxhash64(F.isnull("doc_id"), text_or_empty()).alias("key_hash"),
    ]


def filter_by_row_keys(
    docs: DataFrame, all_keys: DataFrame, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row of ``docs``, with all columns, per distinct ``row_key`` in ``keys_to_keep``.

    ``all_keys`` must contain the key of every row. Only dropped or duplicated keys are joined to
    the documents, so no text is shuffled as long as Spark can broadcast those keys.
    """
    key_cols = ["key_id", "key_hash"]
    affected_keys, metrics = materialize_with_metrics(
        all_keys.groupBy(*key_cols)
        .count()
        .join(keys_to_keep.selectExpr(*key_cols, "true AS keeps_one"), key_cols, "left")
        .where("count > 1 OR keeps_one IS NULL")
        .drop("count"),
        n_repeated="count(keeps_one)",
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *row_key())
    result = lookup_join(keyed_docs, affected_keys, key_cols, "left_anti")
    if metrics.n_repeated:
        duplicates = lookup_join(
            keyed_docs, affected_keys.where("keeps_one"), key_cols, "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy("key_id")
        )
        result = result.union(
            duplicates.withColumn("copy", row_number).where("copy = 1").drop("copy")
        )
    return result.select("row.*")
