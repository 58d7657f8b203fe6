"""The full member change log, indexed so that a few usernames can be looked up without a full scan."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.sizing import Sized, sized
from clickloom.schemas import MEMBER_CHANGE, select_fields
from clickloom.storage.tables import KeyedTable, TableWrite

_USERNAME_INDEX_KEYS = ["username", "id"]


class MemberHistory:
    """Log entries keyed by member, with an index from each username to every member id that has used it.

    Read methods also take the current batch's ``batch_entries``, since those aren't stored yet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = KeyedTable(
            spark, f"{folder}/entries", MEMBER_CHANGE, ["id", "seq"]
        )
        self._holders = KeyedTable(
            spark,
            f"{folder}/holders",
            select_fields(MEMBER_CHANGE, _USERNAME_INDEX_KEYS),
            _USERNAME_INDEX_KEYS,
        )

    @property
    def size_bytes(self) -> int:
        return self._entries.size(self._entries.version)

    def recording(self, entries: DataFrame) -> list[TableWrite]:
        index_rows = entries.where("username <> ''").select(*_USERNAME_INDEX_KEYS)
        return [
            self._entries.upserting(entries.distinct()),
            self._holders.upserting(index_rows.distinct()),
        ]

    def read(self, batch_entries: DataFrame) -> DataFrame:
        return self._entries.read().union(batch_entries)

    def of_members(self, ids: DataFrame, batch_entries: DataFrame) -> DataFrame:
        """Return all entries for the given member ids and for the members in the current batch."""
        member_ids = sized(
            ids.select("id").union(batch_entries.select("id")).distinct()
        )
        return self._entries.read_keys(member_ids, ["id"]).union(batch_entries)

    def of_usernames(self, usernames: Sized, batch_entries: DataFrame) -> DataFrame:
        """Return all entries for members who ever had one of the usernames. Other members may be included."""
        return self.of_members(
            self._holders.read_keys(usernames, ["username"]), batch_entries
        )
