"""The fifteen analytical tables of the gold layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hemicycle.analytics import (
    anomalies,
    caucuses,
    engagement,
    events,
    inquiries,
    spending,
    suppliers,
    voting,
)
from hemicycle.parallel import run_each
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import scratch_scope
from hemicycle.sources.warehouse import GOLD, Warehouse

ATLAS_TABLE = "gold_atlas_frentes"


@dataclass(frozen=True)
class ProductSettings:
    """Reference time, top-N limits and thresholds for the gold products. ``as_of`` defaults to the current time."""

    as_of: datetime | None = None
    top_members: int = 20
    top_suppliers: int = 100
    top_per_category: int = 10
    z_threshold: float = anomalies.Z_THRESHOLD
    inquiry_limit_days: int = inquiries.TIME_LIMIT_DAYS
    vote_labels: voting.VoteLabels = voting.VoteLabels()


def get_product_builders(
    settings: ProductSettings = ProductSettings(),
    activity: DataFrame | None = None,
    atlas: DataFrame | None = None,
) -> dict[str, Callable[[Silver], DataFrame]]:
    """Map each gold table name to its builder. Builders reuse the member ``activity`` and ``atlas``, if given."""

    def select_activity_counts(*count_cols: str) -> DataFrame | None:
        return None if activity is None else activity.select("id_deputado", *count_cols)

    return {
        ATLAS_TABLE: partial(caucuses.atlas, sizes=select_activity_counts("n_frentes")),
        "gold_frente_diversidade_hhi": partial(
            caucuses.party_concentration, seats=atlas
        ),
        "gold_deputados_em_n_frentes": partial(
            caucuses.busiest_members, top=settings.top_members, activity=activity
        ),
        "gold_taxa_presenca": partial(events.attendance_rate, activity=activity),
        "gold_densidade_semanal": events.weekly_density,
        "gold_eventos_futuros": partial(events.upcoming, as_of=settings.as_of),
        "gold_alinhamento_frente": partial(
            voting.caucus_cohesion,
            labels=settings.vote_labels,
            sizes=select_activity_counts("n_sim_nao", "n_frentes"),
        ),
        "gold_alinhamento_partido": partial(
            voting.party_cohesion, labels=settings.vote_labels
        ),
        "gold_ceap_ranking_fornecedor": partial(
            suppliers.ranking, top=settings.top_suppliers
        ),
        "gold_ceap_mensal_partido": spending.monthly_spend,
        "gold_ceap_anomalia_zscore": partial(
            anomalies.by_zscore,
            threshold=settings.z_threshold,
            sizes=select_activity_counts("n_despesas"),
        ),
        "gold_ceap_top_categoria": partial(
            spending.largest_per_category, top=settings.top_per_category
        ),
        "gold_cpis": partial(inquiries.audit, limit_days=settings.inquiry_limit_days),
        "gold_engajamento": partial(engagement.score, activity=activity),
        "gold_absenteismo": partial(engagement.absenteeism, activity=activity),
    }


def build_products(
    warehouse: Warehouse, settings: ProductSettings = ProductSettings()
) -> dict[str, DataFrame]:
    """Overwrite all gold products from the stored silver layer and return the written tables.

    Shared dependencies are built first: member labels, member activity and the atlas.
    """
    silver = Silver.stored(warehouse)

    def build_product(name: str, **shared_inputs: DataFrame) -> DataFrame:
        with scratch_scope(warehouse.spark):
            return warehouse.write(
                GOLD,
                name,
                get_product_builders(settings, **shared_inputs)[name](silver),
            )

    with scratch_scope(warehouse.spark):
        silver.store_member_labels()
        activity = engagement.materialize_member_activity(silver, settings.vote_labels)
        atlas = build_product(ATLAS_TABLE, activity=activity)
        remaining_tables = [
            name for name in get_product_builders() if name != ATLAS_TABLE
        ]
        return {
            ATLAS_TABLE: atlas,
            **run_each(
                warehouse.spark,
                partial(build_product, activity=activity, atlas=atlas),
                remaining_tables,
            ),
        }
