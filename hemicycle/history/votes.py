"""Change data capture for the vote fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.times import is_before
from hemicycle.silver.conform import conform_raw_rows
from hemicycle.silver.entities import VOTES


def get_changes_since(raw_df: DataFrame, since: datetime) -> DataFrame:
    """Return the votes inserted or updated since the given timestamp, with their previous and current values.

    Both snapshots are computed in a single aggregation over the raw rows, so no join is needed.
    """
    vote_struct = F.struct("tipo_voto", "data_registro_voto")
    snapshots_df = (
        conform_raw_rows(raw_df, VOTES)
        .groupBy(*VOTES.key)
        .agg(
            F.max_by(
                vote_struct, F.when(is_before("ingest_ts", since), F.col("seq"))
            ).alias("before"),
            F.max_by(vote_struct, "seq").alias("now"),
        )
    )
    return snapshots_df.where("before IS DISTINCT FROM now").selectExpr(
        *VOTES.key,
        "if(before IS NULL, 'inserted', 'updated') AS change_kind",
        "before.tipo_voto AS tipo_voto_before",
        "now.tipo_voto AS tipo_voto_now",
        "before.data_registro_voto AS data_before",
        "now.data_registro_voto AS data_now",
    )
