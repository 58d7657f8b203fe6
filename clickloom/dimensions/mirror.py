"""A mirror of the member table, keyed by its primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from clickloom.dimensions.members import is_upsert, get_latest_entries
from clickloom.operators.sizing import sized
from clickloom.schemas import MEMBER, MEMBER_CHANGE
from clickloom.storage.tables import KeyedTable


class MemberMirror(KeyedTable):
    """The latest log entry per id. Deletes are kept as tombstones so that out-of-order updates can't undo them."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MEMBER_CHANGE, ["id"])

    def live(self) -> DataFrame:
        return self.read().where(is_upsert())

    def news(self, entries: DataFrame) -> DataFrame:
        """Return the rows to upsert: the latest entry per id, if it is newer than the stored one.

        ``before`` holds the member row being replaced, or null if there was none.
        """
        latest = sized(get_latest_entries(entries))
        stored = self.read_keys(latest).select(
            "id",
            col("seq").alias("stored_seq"),
            when(is_upsert(), struct(*MEMBER)).alias("before"),
        )
        return (
            latest.rows.join(stored, "id", "left")
            .where("stored_seq IS NULL OR seq > stored_seq")
            .drop("stored_seq")
        )
