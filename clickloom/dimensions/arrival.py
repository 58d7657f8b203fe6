"""Point-in-time lookups against the user dimension, as of each event's arrival time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit, when

from clickloom.dimensions.members import build_user_timeline
from clickloom.dimensions.widening import USER
from clickloom.functions.clock import epoch_micros
from clickloom.operators.timeline import values_as_of
from clickloom.runtime import checkpointed

MEMBER_COLUMNS = (
    "user_id",
    "register_phone",
    "user_status",
    "register_city",
    "register_job",
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay for missed user lookups, for events that arrive before their member is synced."""

    times: int = 3
    delay_seconds: float = 5

    def __post_init__(self) -> None:
        if self.times < 0 or self.delay_micros <= 0:
            raise ValueError(
                "Retries need a count of zero or more and a positive delay."
            )

    @property
    def delay_micros(self) -> int:
        return round(self.delay_seconds * 1_000_000)

    @property
    def patience_micros(self) -> int:
        """The total retry window, from an event's first lookup attempt to its last."""
        return self.times * self.delay_micros


DEFAULT_RETRY = RetryPolicy()
NO_RETRY = RetryPolicy(times=0)

# For runs over archived data, where a long retry delay has no benefit.
QUICK_RETRY = RetryPolicy(delay_seconds=0.1)


def lookup_members_at_arrival(
    events: DataFrame,
    log: DataFrame,
    retry: RetryPolicy = NO_RETRY,
    columns: Sequence[str] = MEMBER_COLUMNS,
) -> DataFrame:
    """Look up each event's member ``columns`` as of its ``received_at`` or its first successful retry.

    ``retries`` counts the attempts before the final one. Events without a username aren't looked up.
    """
    fields = {column: USER.columns[column] for column in columns}
    timeline = checkpointed(
        build_user_timeline(log, epoch_micros("changed_at"), fields.values())
    )
    arrivals = events.select("msg_id", "received_at", "username")
    identified = arrivals.where("username <> ''").withColumn(
        "moment", epoch_micros("received_at")
    )
    anonymous = arrivals.where("username IS NULL OR username = ''").withColumn(
        "retries", lit(0)
    )

    attempts = range(retry.times + 1)
    successful_attempts = (
        when(get("values", attempt).isNotNull(), attempt) for attempt in attempts
    )
    member = get("values", "retries")
    enriched = (
        values_as_of(
            identified,
            timeline,
            "username",
            "msg_id",
            [attempt * retry.delay_micros for attempt in attempts],
        )
        .withColumn("retries", coalesce(*successful_attempts, lit(retry.times)))
        .select(
            *arrivals.columns,
            *(member[field].alias(column) for column, field in fields.items()),
            "retries",
        )
    )
    return enriched.unionByName(anonymous, allowMissingColumns=True)
