"""Run user-supplied SQL against named tables, or as a streaming output on each batch of the wide view."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.catalog import register_functions
from clickloom.schemas import WIDE_EVENT, WIDE_VIEW
from clickloom.storage.tables import AppendTable, TableWrite

_CROSS_ROW_OPERATOR_PATTERN = re.compile(
    r"^[\s:+-]*(Aggregate|Window|GlobalLimit|Distinct|Join|Intersect|Except)\b",
    re.MULTILINE,
)


def run_statement(
    spark: SparkSession, statement: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run a query with access to the warehouse functions and named tables. Only referenced tables are loaded."""
    register_functions(spark, mentioned_in=statement)
    referenced_tables = {
        name: read()
        for name, read in tables.items()
        if re.search(rf"\b{name}\b", statement, re.IGNORECASE)
    }
    if not referenced_tables:
        return spark.sql(statement)
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    escaped_sql = statement.rstrip("; \n").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM ({escaped_sql}\n)", **referenced_tables
    )


@dataclass(frozen=True)
class StreamingSqlOutput:
    """Queries ``wide_view`` for each batch and appends the result to the table at ``path`` exactly once.

    Queries that aggregate, join or limit rows are rejected, since their results would depend on batch boundaries.
    Run those against the output table instead.
    """

    statement: str
    path: str

    def table(self, spark: SparkSession) -> AppendTable:
        result_df = self._select(AppendTable(spark, self.path, WIDE_EVENT).no_rows())
        if match := _CROSS_ROW_OPERATOR_PATTERN.search(
            result_df._jdf.queryExecution().analyzed().toString()
        ):
            raise ValueError(
                f"A running statement must work row by row, but this one has the step {match[1]}."
            )
        return AppendTable(spark, self.path, dict(result_df.dtypes))

    def writes(self, wide_df: DataFrame) -> list[TableWrite]:
        return [
            self.table(wide_df.sparkSession).appending(
                self._select(wide_df).hint("rebalance")
            )
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table(spark).read()

    def _select(self, wide_df: DataFrame) -> DataFrame:
        return run_statement(
            wide_df.sparkSession,
            self.statement,
            {WIDE_VIEW: lambda: wide_df.select(*WIDE_EVENT)},
        )
