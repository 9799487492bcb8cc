"""Tests for incremental loads and the persisted member history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from hemicycle.history.loads import append_incremental, merge_by_hash
from hemicycle.history.members import (
    MemberHistory,
    build_affiliation_history,
    observations,
)
from hemicycle.silver.entities import MEMBERS
from hemicycle.sources.committed import AppendTable, KeyedTable
from hemicycle.sources.tables import literal_table
from tests.support import get_data_file_mtimes, make_raw_table, rows, settings
from tests.traffic import collect_stage_metrics


def test_merge_detects_null_position_and_microsecond_changes_and_is_idempotent(
    spark, tmp_path
):
    noon = datetime(2025, 1, 1, 12)
    schema = "id int, a string, b string, at timestamp"
    initial_rows = [
        (1, "x", None, noon),
        (2, "x", "y", noon),
        (None, "x", "y", noon),
        (4, "kept", None, None),
    ]
    just_after_noon = noon.replace(microsecond=1)
    update_rows = [
        (1, None, "x", noon),
        (2, "x", "y", just_after_noon),
        (None, "x", "y", noon),
        (5, "", "", None),
    ]
    table = KeyedTable(spark, str(tmp_path), ["id"])
    merge_by_hash(table, literal_table(spark, initial_rows, schema))

    actions_df = merge_by_hash(table, literal_table(spark, update_rows, schema))
    assert rows(actions_df) == [
        (1, "updated"),
        (2, "updated"),
        (5, "inserted"),
        (None, "unchanged"),
    ]
    merged_rows = rows(table.read())
    assert {row[:4] for row in merged_rows} == {*update_rows, initial_rows[3]}

    assert {
        action
        for _, action in rows(
            merge_by_hash(table, literal_table(spark, update_rows, schema))
        )
    } == {"unchanged"}
    assert rows(table.read()) == merged_rows


def test_cursor_persists_across_restarts_and_empty_loads(spark, tmp_path):
    def load(*offsets) -> int:
        source_df = literal_table(spark, [(offset,) for offset in offsets], "n long")
        return append_incremental(
            AppendTable(spark, str(tmp_path)), source_df, F.col("n")
        )

    assert [load(None), load(3, 5, None), load(3, 5), load(4, 5, 6)] == [0, 2, 0, 1]
    assert rows(AppendTable(spark, str(tmp_path)).read()) == [(3,), (5,), (6,)]


def test_late_arriving_observations_split_shift_and_remove_stored_versions(
    spark, tmp_path
):
    history = MemberHistory(spark, str(tmp_path))

    def merge_and_get_versions(*batch: tuple[int, int, str]) -> list[tuple]:
        records = [
            {
                "seq": seq,
                "id": 1,
                "siglaPartido": party,
                "_audit": {"ingest_ts": f"2025-01-0{day}"},
            }
            for seq, day, party in batch
        ]
        history.merge(make_raw_table(spark, MEMBERS, records))
        versions = rows(history.read(), "valid_from", "valid_to", "sigla_partido")
        return [(start.day, end and end.day, party) for start, end, party in versions]

    assert merge_and_get_versions((1, 2, "SOL"), (2, 6, "SOL")) == [(2, None, "SOL")]
    assert merge_and_get_versions((3, 4, "MAR"), (4, 1, "SOL")) == [
        (1, 4, "SOL"),
        (4, 6, "MAR"),
        (6, None, "SOL"),
    ]
    assert merge_and_get_versions((5, 4, "SOL")) == [(1, None, "SOL")]
    assert merge_and_get_versions((3, 4, "MAR"), (4, 1, "SOL")) == [(1, None, "SOL")]


def test_merge_preserves_history_of_other_members_in_same_bucket(spark, tmp_path):
    def make_batch(member_ids: range, day: int, party: str) -> list[dict]:
        return [
            {
                "id": member_id,
                "siglaPartido": party,
                "_audit": {"ingest_ts": f"2025-01-0{day}"},
            }
            for member_id in member_ids
        ]

    history = MemberHistory(spark, str(tmp_path))
    batches = [make_batch(range(300), 1, "SOL"), make_batch(range(280, 320), 2, "MAR")]
    for batch in batches:
        history.merge(make_raw_table(spark, MEMBERS, batch))
    assert rows(history.read()) == rows(
        build_affiliation_history(
            observations(make_raw_table(spark, MEMBERS, batches[0] + batches[1]))
        )
    )


def test_merge_shuffles_each_payload_once_and_skips_rewrite_when_unchanged(
    spark, tmp_path
):
    payload = F.concat(
        *(
            F.sha2(F.concat(F.lit(f"{n}:"), F.col("id").cast("string")), 512)
            for n in range(16)
        )
    )
    initial_df, update_df = (
        spark.range(start, start + 500).withColumn("text", payload)
        for start in (0, 400)
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    merge_by_hash(table, initial_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = collect_stage_metrics(spark, lambda: merge_by_hash(table, update_df))
    assert sum(stage.bytes_sent for stage in stages) < 1.4 * 1000 * len(
        initial_df.first().text
    )
    assert rows(table.read(), "id", "text") == rows(
        initial_df.union(update_df).distinct()
    )

    mtimes_before = get_data_file_mtimes(tmp_path)
    merge_by_hash(table, update_df)
    assert get_data_file_mtimes(tmp_path) == mtimes_before
