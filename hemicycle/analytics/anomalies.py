"""Expense anomaly detection within peer groups, defined by expense category and member state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.analytics.spending import RECEIPT_COLUMNS
from hemicycle.functions.columns import any_of
from hemicycle.functions.money import money
from hemicycle.operators.joins import LookupTable, lookup_join
from hemicycle.operators.outliers import (
    find_outliers_iteratively,
    group_moments,
    compute_tightest_bounds,
    exceeds_threshold,
    zscore,
)
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize

PEER_GROUP_COLUMNS = ("tipo_despesa", "sigla_uf")
Z_THRESHOLD = 3.0
# Maximum expected amount of a single claim, by category.
CATEGORY_AMOUNT_LIMITS = {"ABASTECIMENTO DE VEÍCULOS": 800, "REFEIÇÕES EM SERVIÇO": 300}

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def get_expenses_with_state(
    expenses: DataFrame, members: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return expenses with a non-null amount, including the member's current state and any ``extra_columns``."""
    with_amount = expenses.where(F.isnotnull("valor_liquido")).select(
        "id_deputado", "cod_documento", "tipo_despesa", "valor_liquido", *extra_columns
    )
    with_state = lookup_join(
        with_amount, members.select("id_deputado", "sigla_uf"), "id_deputado"
    )
    return with_state.select(
        "id_deputado",
        "cod_documento",
        *PEER_GROUP_COLUMNS,
        "valor_liquido",
        *extra_columns,
    )


def compute_peer_group_stats(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the count, range, mean and standard deviation of the amounts in each peer group."""
    return group_moments(
        get_expenses_with_state(expenses, members), PEER_GROUP_COLUMNS, "valor_liquido"
    )


def prepare_expense_amounts(silver: Silver, *extra_columns: str) -> DataFrame:
    """Select each expense's key, category, amount and any ``extra_columns``, and prepare the result for reuse."""
    amounts = silver.expenses.select(
        "id_deputado", "cod_documento", "tipo_despesa", "valor_liquido", *extra_columns
    )
    return silver.for_reuse(amounts)


def _find_outlier_candidates(
    silver: Silver,
    amounts: DataFrame,
    threshold: float,
    also: Column | bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return expenses that may exceed the threshold or match ``also``, with member labels, peer stats and ``zscore``.

    Most amounts are within bounds for every state. Per-category bounds filter those out before the second join
    to members, so they are joined only once.
    """
    member_lookup = LookupTable(amounts, silver.member_labels, "id_deputado", sizes)
    amount = F.col("valor_liquido")
    with_state = member_lookup.join(
        amounts.select("id_deputado", "cod_documento", "tipo_despesa", amount)
    )
    moments = materialize(
        group_moments(with_state, PEER_GROUP_COLUMNS, "valor_liquido")
    )
    candidates = lookup_join(
        amounts,
        compute_tightest_bounds(moments, "tipo_despesa", threshold),
        "tipo_despesa",
    ).where((amount < F.col("low")) | (amount > F.col("high")) | also)
    return lookup_join(
        member_lookup.join(candidates.drop("low", "high")), moments, PEER_GROUP_COLUMNS
    ).withColumn("zscore", zscore(amount))


def by_zscore(
    silver: Silver, threshold: float = Z_THRESHOLD, sizes: DataFrame | None = None
) -> DataFrame:
    """Return expenses more than ``threshold`` sample standard deviations above or below their peer group mean.

    ``sizes`` optionally provides precomputed expense counts per member.
    """
    candidates = _find_outlier_candidates(
        silver,
        prepare_expense_amounts(silver, *RECEIPT_COLUMNS),
        threshold,
        sizes=sizes,
    )
    return candidates.where(exceeds_threshold("zscore", threshold)).select(
        "id_deputado",
        "cod_documento",
        "nome",
        "sigla_partido",
        "sigla_uf",
        "tipo_despesa",
        "valor_liquido",
        F.col("mean").alias("media_grupo"),
        F.col("deviation").alias("desvio_grupo"),
        "zscore",
        *RECEIPT_COLUMNS,
    )


def find_zscore_outlier_keys(
    silver: Silver, amounts: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the member ID and document code of z-score outliers, given the :func:`prepare_expense_amounts` output."""
    outliers = _find_outlier_candidates(silver, amounts, threshold).where(
        exceeds_threshold("zscore", threshold)
    )
    return outliers.select("id_deputado", "cod_documento")


def find_guarded_anomalies(
    silver: Silver,
    threshold: float = Z_THRESHOLD,
    min_peers: int = 30,
    ceilings: Mapping[str, int] = CATEGORY_AMOUNT_LIMITS,
) -> DataFrame:
    """Return z-score outliers in groups of at least ``min_peers`` rows, and expenses above their category's ceiling."""
    exceeds_ceiling = any_of(
        F.col("tipo_despesa").eqNullSafe(category) & (F.col("valor_liquido") > ceiling)
        for category, ceiling in ceilings.items()
    )
    return (
        _find_outlier_candidates(
            silver, prepare_expense_amounts(silver), threshold, also=exceeds_ceiling
        )
        .select(
            "id_deputado",
            "cod_documento",
            *PEER_GROUP_COLUMNS,
            "valor_liquido",
            F.col("size").alias("n_grupo"),
            F.when(F.col("size") >= min_peers, F.col("zscore")).alias("zscore"),
        )
        .withColumns(
            {
                "by_zscore": exceeds_threshold("zscore", threshold),
                "by_ceiling": exceeds_ceiling,
            }
        )
        .where("by_zscore OR by_ceiling")
    )


def find_sigma_clipped_anomalies(
    silver: Silver, threshold: float = Z_THRESHOLD, max_iterations: int = 5
) -> DataFrame:
    """Repeat the z-score test, excluding earlier outliers each time, to detect outliers masked by larger ones."""
    amounts = get_expenses_with_state(silver.expenses, silver.members)
    outliers = find_outliers_iteratively(
        amounts, PEER_GROUP_COLUMNS, "valor_liquido", threshold, max_iterations
    )
    return outliers.select(
        *amounts.columns, F.col("pass_no").alias("round_no"), "zscore"
    )


def estimate_expense_quantiles(silver: Silver) -> DataFrame:
    """Estimate amount quantiles per peer group, which summarize long-tailed distributions better than the mean."""
    approx_quantiles = F.percentile_approx(
        F.col("valor_liquido").cast("double"),
        list(QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        get_expenses_with_state(silver.expenses, silver.members)
        .dropna(subset=PEER_GROUP_COLUMNS)
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            *(
                money(approx_quantiles[index]).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
