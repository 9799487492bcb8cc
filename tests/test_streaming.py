"""Test streaming jobs with incremental input, restarts between batches and mid-batch failures."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from hemicycle.operators.rules import ViolationPolicy
from hemicycle.silver.entities import EXPENSES, MEMBERS, VOTES
from hemicycle.sources.tables import literal_table
from hemicycle.streaming.alerts import ExpenseAlerts, IngestAlerts
from hemicycle.streaming.job import StreamJob
from hemicycle.streaming.silver import expenses_to_silver
from hemicycle.streaming.totals import StreamingPartyCohesion
from tests.support import make_raw_table, rows, settings, make_silver
from tests.traffic import collect_stage_metrics


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def run_with_batch(job: StreamJob, batch_df: DataFrame) -> DataFrame:
    """Append a batch to the job's input directory, run the job from its checkpoint, and return its result."""
    input_dir = str(Path(job.folder).with_name("inbox"))
    batch_df.write.mode("append").parquet(input_dir)
    job.catch_up(job.spark.readStream.schema(batch_df.schema).parquet(input_dir))
    return job.result()


def make_overlapping_batches(df: DataFrame) -> list[DataFrame]:
    """Split the rows into three out-of-order batches, redelivering the first batch's rows in the last."""
    return [
        df.where(f"pmod(hash(seq), 3) IN {buckets}")
        for buckets in ("(0)", "(1)", "(0, 2)")
    ]


def test_invalid_and_late_expenses_do_not_overwrite_valid_records(spark, folder):
    def make_expense(seq: int, code: str | None, **overrides) -> dict:
        return {
            "seq": seq,
            "_parent_id": 1,
            "codDocumento": code,
            "ano": 2024,
            "valorLiquido": 1.0,
            **overrides,
        }

    first_batch = [
        make_expense(5, "a"),
        make_expense(6, None),
        make_expense(7, "b", _parent_id=None),
    ]
    second_batch = [
        make_expense(9, "a", ano=24),
        make_expense(2, "a"),
        make_expense(8, None, valorLiquido=-1.0),
    ]
    for batch in (first_batch, second_batch, second_batch):
        job = expenses_to_silver(spark, folder)
        result_df = run_with_batch(job, make_raw_table(spark, EXPENSES, batch))
    assert rows(result_df, "cod_documento", "seq") == [("a", 5), (None, 8)]
    assert rows(job.quarantine.read(), "seq", "failed_rules") == [(9, "ano_valido")]
    assert rows(job.breaches.read()) == [
        (0, 3, 0, 1, 0),
        (1, 3, 1, 0, 1),
        (2, 3, 1, 0, 1),
    ]

    with pytest.raises(
        StreamingQueryException, match="batch 3 of deputado_despesas breaks ano_valido"
    ):
        strict_job = expenses_to_silver(
            spark, folder, outside_term=ViolationPolicy.FAIL
        )
        run_with_batch(
            strict_job,
            make_raw_table(
                spark,
                EXPENSES,
                [make_expense(20, "a"), make_expense(21, "c", ano=None)],
            ),
        )
    assert rows(job.result(), "seq") == [(5,), (8,)]


def test_corrected_vote_is_retracted_from_previous_party(spark, folder):
    def process_votes(*votes: tuple) -> list[tuple]:
        records = [
            {
                "seq": seq,
                "_parent_id": "b",
                "deputado_": {"id": voter, "siglaPartido": party},
                "tipoVoto": choice,
            }
            for seq, voter, party, choice in votes
        ]
        return rows(
            run_with_batch(
                StreamingPartyCohesion(spark, folder),
                make_raw_table(spark, VOTES, records),
            ).drop("id_votacao")
        )

    initial_totals = process_votes(
        (3, 1, "SOL", "Sim"),
        (4, 2, "MAR", "Sim"),
        (5, None, "SOL", None),
        (6, 4, None, "Sim"),
    )
    assert initial_totals == [("MAR", 1, 0, 0, None), ("SOL", 1, 0, 1, None)]
    assert process_votes(
        (7, 2, "SOL", "Nao"), (1, 1, "MAR", "Não"), (8, None, "SOL", "Não")
    ) == [("SOL", 1, 2, 0, 2 / 3)]


def test_each_outlier_record_alerts_exactly_once(spark, folder):
    def make_expenses(*amounts: tuple[int, float]) -> list[dict]:
        defaults = {"_parent_id": 1, "tipoDespesa": "TAXI"}
        return [
            {
                "seq": seq,
                **defaults,
                "codDocumento": str(seq % 10),
                "valorLiquido": amount,
            }
            for seq, amount in amounts
        ]

    baseline_expenses = make_expenses((1, 9.0), (2, 10.0), (3, 11.0))
    history = make_silver(
        spark,
        deputados=[{"id": 1, "siglaUf": "AA"}],
        deputado_despesas=baseline_expenses,
    )
    ExpenseAlerts(spark, folder, history.members).learn(history.expenses)
    for batch in (
        make_expenses((14, 14.0), (15, 13.0), (14, 14.0)),
        make_expenses((14, 14.0), (24, 5.0), (34, 10.0)),
    ):
        alerts = run_with_batch(
            ExpenseAlerts(spark, folder, history.members),
            make_raw_table(spark, EXPENSES, batch),
        )
    assert rows(alerts, "seq", "cod_documento", "zscore") == [
        (14, "4", 4.0),
        (24, "4", -5.0),
    ]


def test_late_rows_can_retract_and_trigger_ingest_alerts(spark, folder):
    noon = datetime(2026, 7, 1, 12)

    def process_attempts(*attempts: tuple[int, int | None]) -> list[tuple]:
        request_log = [
            ("eventos", noon + timedelta(minutes=minute), status)
            for minute, status in attempts
        ]
        batch_df = literal_table(
            spark, request_log, "endpoint string, requested_at timestamp, status int"
        )
        return rows(
            run_with_batch(IngestAlerts(spark, folder), batch_df),
            "window_start",
            "attempts",
            "errors",
        )

    assert process_attempts(
        (0, 503), (9, None), *[(5, 200)] * 3, *[(10, 503)] * 4, (99_999, 200)
    ) == [(noon, 5, 2)]
    assert process_attempts(*[(1, 200)] * 5, (19, 200)) == [
        (noon + timedelta(minutes=10), 5, 4)
    ]


def test_running_stream_with_watermark_drops_late_rows_for_expired_windows(
    spark, tmp_path, folder
):
    input_dir = str(tmp_path / "inbox")
    schema = "endpoint string, requested_at timestamp, status int"
    july = datetime(2026, 7, 1)
    august = datetime(2026, 8, 1)

    def log_failures(*timestamps: datetime) -> None:
        literal_table(
            spark, [("eventos", ts, 503) for ts in timestamps], schema
        ).write.mode("append").parquet(input_dir)

    log_failures(july, august)
    job = IngestAlerts(spark, folder, min_attempts=1, lateness="1 day")
    query = job.start(
        spark.readStream.schema(schema).parquet(input_dir), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        log_failures(july, august)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "window_start", "attempts") == [(july, 1), (august, 2)]


def test_batch_shuffles_each_new_and_existing_expense_once(spark, folder):
    padding_expr = "concat({}) AS urlDocumento".format(
        ", ".join(f"sha2(concat('{n}:', id), 512)" for n in range(16))
    )
    raw_df = spark.range(1000).selectExpr(
        "id AS seq",
        "id % 900 AS _parent_id",
        "'a' codDocumento",
        "2024 AS ano",
        padding_expr,
    )
    job = expenses_to_silver(spark, folder)
    job.apply(job.prepare(raw_df.where("seq < 500")), 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = collect_stage_metrics(
            spark, lambda: job.apply(job.prepare(raw_df.where("seq >= 500")), 1)
        )
    assert sum(stage.bytes_sent for stage in stages) < 1.4 * 1000 * len(
        raw_df.first().urlDocumento
    )
    assert rows(job.result(), "seq") == [(seq,) for seq in range(100, 1000)]


def test_hot_key_keeps_latest_version(spark, folder, as_if_large):
    expenses = [
        {"_parent_id": 1, "codDocumento": code, "ano": 2024}
        for code in [*[None] * 60, "a", "a"]
    ]
    job = expenses_to_silver(spark, folder)
    job.apply(job.prepare(make_raw_table(spark, EXPENSES, expenses)), 0)
    assert rows(job.result(), "cod_documento", "seq") == [("a", 61), (None, 59)]
