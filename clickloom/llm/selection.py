"""Keep or drop document rows by key.

The join key is ``doc_id`` plus the text ``digest``, so it matches exactly the intended rows
even when ids are null or duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickloom.llm.texts import text_digest
from clickloom.operators.sizing import sized


def keep_matching_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    return _join(documents, keys, "left_semi")


def drop_matching_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    return _join(documents, keys, "left_anti")


def _join(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to ``keys``. Texts are shuffled only if the keys are too large to broadcast."""
    distinct_keys = sized(keys.select("doc_id", "digest").distinct())
    if not distinct_keys.count:
        return documents.where(lit(how == "left_anti"))
    same_id = col("document.doc_id").eqNullSafe(col("named.doc_id"))
    same_text = text_digest("document.text") == col("named.digest")
    return documents.alias("document").join(
        distinct_keys.for_join.alias("named"), same_id & same_text, how
    )
