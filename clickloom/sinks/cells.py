"""Conversion of dimensions to binary cells for bulk loading into a wide-column store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

COLUMN_FAMILY = "f"

CELL_KEY = ["row_key", "family", "qualifier"]


def dimension_to_cells(dimension: DataFrame, key: str) -> DataFrame:
    """Unpivot each row into one UTF-8 cell per non-null string field. The store represents nulls as absent cells."""
    rows = dimension.select(
        col(key).alias("row_key"),
        lit(COLUMN_FAMILY).alias("family"),
        f"{COLUMN_FAMILY}.*",
    )
    cells = rows.unpivot(["row_key", "family"], None, "qualifier", "value").where(
        "value IS NOT NULL"
    )
    return cells.select(*(col(name).cast("binary") for name in cells.columns))
