"""Tests for event-time user lookups with incrementally delivered events and member changes."""

import random

from clickloom import schemas
from clickloom.dimensions.arrival import DEFAULT_RETRY
from clickloom.specs import sql_spec
from clickloom.streaming.batches import DRAIN
from clickloom.streaming.user_lookup import LookupResults, start_user_lookup
from tests.support import (
    assert_same_rows,
    make_change,
    make_event,
    split_into_chunks,
    lose_last_commit,
    send,
    collect_tuples,
)


def run_lookup_job(spark, folder, members, events=(), changes=(), seconds=0):
    """Send events and changes, run the job with the wall clock fixed at ``seconds``, and return all results so far."""
    start_user_lookup(
        spark,
        send(folder / "events", schemas.EVENT_LOG, events),
        members,
        send(folder / "changes", schemas.MEMBER_CHANGE, changes),
        f"{folder}/answers",
        f"{folder}/checkpoint",
        retry=DEFAULT_RETRY,
        pace=DRAIN,
        clock=lambda: seconds,
    ).awaitTermination()
    return LookupResults(spark, f"{folder}/answers").read().drop("received_at")


def lookup_runner(spark, folder):
    """Return a function that runs the job on a snapshot containing only ann and collects (msg_id, user_id, retries)."""
    members = send(folder / "members", schemas.MEMBER, [(1, "ann")])
    return lambda **kwargs: collect_tuples(
        run_lookup_job(spark, folder, members, **kwargs), "msg_id", "user_id", "retries"
    )


def test_results_are_independent_of_ordering_batching_stalls_and_restarts(
    spark, awkward, awkward_dir, tmp_path
):
    members = f"{awkward_dir}/members.parquet"
    changes = list(awkward["member_changes"])
    random.Random(1).shuffle(changes)
    for batch_index, (batch_events, batch_changes) in enumerate(
        zip(split_into_chunks(awkward["mall_events"], 3), split_into_chunks(changes, 3))
    ):
        run_lookup_job(
            spark,
            tmp_path,
            members,
            batch_events,
            batch_changes,
            seconds=60 * batch_index,
        )
        lose_last_commit(tmp_path / "checkpoint")
        if batch_index:
            results_df = run_lookup_job(
                spark, tmp_path, members, seconds=60 * batch_index + 31
            )
    assert_same_rows(
        results_df.toArrow(), sql_spec("user_lookup_retry_stream"), awkward_dir
    )


def test_event_stays_pending_until_change_stream_passes_its_final_attempt_or_goes_idle(
    spark, tmp_path
):
    run_lookup = lookup_runner(spark, tmp_path)
    events = [
        make_event(msg_id, username=name)
        for msg_id, name in enumerate(["ann", "bob", "fleeting"])
    ]
    assert run_lookup(
        events=events, changes=[make_change(1, "c", 3, "fleeting", seconds=1)]
    ) == [(0, 1, 0)]
    changes = [
        make_change(2, "d", 3, "fleeting", seconds=4),
        make_change(3, "c", 2, "bob", 10),
        make_change(4, "d", 1, "ann", 11),
    ]
    assert run_lookup(changes=changes) == [(0, 1, 0), (1, 2, 2)]
    assert run_lookup(seconds=30) == [(0, 1, 0), (1, 2, 2), (2, None, 3)]


def test_out_of_order_changes_correct_previously_written_results(spark, tmp_path):
    run_lookup = lookup_runner(spark, tmp_path)
    events = [make_event(0, username="bob"), make_event(1, username="ann")]
    assert run_lookup(
        events=events, changes=[make_change(3, "c", 3, "cy", seconds=60)]
    ) == [(0, None, 3), (1, 1, 0)]
    late_changes = [
        make_change(1, "u", 1, "renamed", seconds=-50),
        make_change(2, "c", 2, "bob", seconds=2),
    ]
    assert run_lookup(changes=late_changes) == [(0, 2, 1), (1, None, 3)]
