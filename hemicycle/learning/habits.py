"""Detect claims that deviate from a member's own spending pattern, even though the amount is normal for the peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.analytics.anomalies import (
    PEER_GROUP_COLUMNS,
    Z_THRESHOLD,
    get_expenses_with_state,
)
from hemicycle.functions.text import label_key, tax_key
from hemicycle.functions.times import utc_date
from hemicycle.operators.joins import (
    LookupTable,
    equi_join,
    find_hot_keys,
    split_hot_and_cold,
    lookup_join,
    map_distinct_values,
    with_group_aggregates,
)
from hemicycle.operators.ordering import with_global_row_number
from hemicycle.operators.outliers import exceeds_threshold, with_zscores
from hemicycle.operators.sizes import estimate_num_partitions
from hemicycle.silver.entities import EXPENSES
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize

CLAIM_FEATURES = ("amount", "supplier", "category", "timing")

# Pseudo-count of the chamber-wide prior: it has the weight of this many of a member's own claims.
_CHAMBER_PRIOR_WEIGHT = 5.0
# Surprisals are summed as integers, so that the ranking doesn't depend on how rows are partitioned.
_UNITS_PER_NAT = 10_000
# These features are compared within an expense category; the others are compared across all claims.
_PER_CATEGORY_FEATURES = ("amount", "supplier")
_DETAIL_COLUMNS = (
    *PEER_GROUP_COLUMNS,
    "valor_liquido",
    "cnpj_fornecedor",
    "data_documento",
)


def _build_feature_columns() -> dict[str, Column]:
    """Build one struct per feature, with its hashed comparison group (``setting``) and hashed ``value``."""
    amount = F.col("valor_liquido").cast("double")
    document_date = utc_date("data_documento")
    lag_months = (
        12 * (F.col("ano").cast("bigint") - F.year(document_date))
        + F.col("mes")
        - F.month(document_date)
    )
    # Invalid booking months and missing dates are left to the data quality rules, not scored as anomalies.
    is_plausible = F.col("mes").between(1, 12) & lag_months.between(-120, 120)
    months_late = F.when(
        is_plausible, F.greatest(F.least(lag_months, F.lit(3)), F.lit(-1))
    ).otherwise(0)
    feature_values = {
        "amount": F.signum(amount) * F.ceil(F.log1p(F.abs(amount))),
        "supplier": F.col("supplier"),
        "category": F.col("category"),
        "timing": F.struct(
            (F.weekday(document_date) >= 5).eqNullSafe(True), months_late
        ),
    }

    def hash_feature(name: str) -> Column:
        group_hash = F.xxhash64(
            F.lit(name), "category" if name in _PER_CATEGORY_FEATURES else F.lit("")
        )
        return F.struct(
            group_hash.alias("setting"),
            F.xxhash64(group_hash, feature_values[name]).alias("value"),
        )

    return {name: hash_feature(name) for name in CLAIM_FEATURES}


def _explode_features(claims_df: DataFrame) -> DataFrame:
    """Return one row per claim and feature, where ``trait`` is the feature's index in ``CLAIM_FEATURES``."""
    exploded_features = F.posexplode(F.array(*_build_feature_columns().values())).alias(
        "trait", "seen"
    )
    return claims_df.select(*EXPENSES.key, exploded_features).select(
        *EXPENSES.key, "trait", "seen.*"
    )


def _compute_chamber_priors(claims_df: DataFrame) -> DataFrame:
    """Compute each feature value's chamber-wide relative frequency (``share``) within its comparison group."""
    counts_df = materialize(
        _explode_features(claims_df)
        .groupBy("trait", "setting", "value")
        .agg(F.count("*").alias("uses"))
    )
    share = (F.col("uses") / F.col("claims")).alias("share")
    return materialize(
        with_group_aggregates(counts_df, ["setting"], claims=F.sum("uses")).select(
            "trait", "value", share
        )
    )


def _surprisal(value_count: Column, claim_count: Column, prior: Column) -> Column:
    """Return a value's scaled surprisal, from its leave-one-out frequency for the member smoothed with the chamber prior."""
    probability = (value_count - 1 + _CHAMBER_PRIOR_WEIGHT * prior) / (
        claim_count - 1 + _CHAMBER_PRIOR_WEIGHT
    )
    return F.floor(-F.log(probability) * _UNITS_PER_NAT)


def _build_score_columns() -> list[Column]:
    """Build ``score`` and ``main_trait`` from a claim's surprisals (``surprises``) minus the member's means (``typical``)."""
    excess_surprisals = {
        name: (F.col("surprises")[name] - F.col("typical")[name]) / _UNITS_PER_NAT
        for name in CLAIM_FEATURES
    }
    top_feature = F.greatest(
        *(
            F.struct(nats.alias("nats"), F.lit(name).alias("name"))
            for name, nats in excess_surprisals.items()
        )
    )
    return [
        sum(excess_surprisals.values()).alias("score"),
        top_feature["name"].alias("main_trait"),
    ]


def _score_claims_by_member(
    claims_df: DataFrame, priors_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Score claims with window functions after repartitioning once by member. Each member's claims must fit in one task."""
    features = _build_feature_columns()

    def with_prior(df: DataFrame, name: str) -> DataFrame:
        feature_priors_df = priors_df.where(
            F.col("trait") == CLAIM_FEATURES.index(name)
        ).selectExpr("value", f"share AS {name}_share")
        keyed_claims_df, df = (
            input_df.withColumn("value", features[name]["value"])
            for input_df in (claims_df, df)
        )
        return (
            LookupTable(keyed_claims_df, feature_priors_df, "value")
            .join(df)
            .drop("value")
        )

    def compute_surprisal(name: str) -> Column:
        group_columns = (
            ["id_deputado", "category"]
            if name in _PER_CATEGORY_FEATURES
            else ["id_deputado"]
        )
        value = "category" if name == "category" else features[name]["value"]
        value_count, claim_count = (
            F.count("*").over(Window.partitionBy(*keys))
            for keys in ([*group_columns, value], group_columns)
        )
        return _surprisal(value_count, claim_count, F.col(f"{name}_share")).alias(name)

    # Only the supplier priors are too large to broadcast. Join the others after the repartition to avoid shuffling them.
    enriched_df = with_prior(claims_df, "supplier").repartition(
        num_partitions, "id_deputado"
    )
    for name in ("amount", "category", "timing"):
        enriched_df = with_prior(enriched_df, name)
    member_window = Window.partitionBy("id_deputado")
    mean_surprisals = (
        (
            F.sum(f"surprises.{name}").over(member_window)
            / F.count("*").over(member_window)
        ).alias(name)
        for name in CLAIM_FEATURES
    )
    surprisals_df = enriched_df.withColumn(
        "surprises", F.struct(*map(compute_surprisal, CLAIM_FEATURES))
    ).withColumn("typical", F.struct(*mean_surprisals))
    return surprisals_df.select(
        *EXPENSES.key, *_build_score_columns(), *_DETAIL_COLUMNS
    )


def _compute_surprisals(features_df: DataFrame, priors_df: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed pair of member and feature value."""
    counts_df = materialize(
        features_df.groupBy("id_deputado", "trait", "setting", "value").agg(
            F.count("*").alias("uses")
        )
    )
    with_totals_df = with_group_aggregates(
        counts_df, ["id_deputado", "setting"], claims=F.sum("uses")
    )
    surprisal = _surprisal(F.col("uses"), F.col("claims"), F.col("share")).alias(
        "surprise"
    )
    with_priors_df = lookup_join(
        with_totals_df, priors_df.drop("trait"), "value", "inner"
    )
    return materialize(
        with_priors_df.select("id_deputado", "trait", "value", "uses", surprisal)
    )


def _score_skewed_members(claims_df: DataFrame, priors_df: DataFrame) -> DataFrame:
    """Compute the same scores for members with too many claims for one task, by aggregating and joining back."""
    features_df = _explode_features(claims_df)
    surprisals_df = _compute_surprisals(features_df, priors_df)

    def sum_for_feature(column: Column, feature: str) -> Column:
        return F.sum(F.when(F.col("trait") == CLAIM_FEATURES.index(feature), column))

    value_count = F.col("uses")
    surprisal = F.col("surprise")
    member_means_df = surprisals_df.groupBy("id_deputado").agg(
        F.struct(
            *(
                (
                    sum_for_feature(value_count * surprisal, name)
                    / sum_for_feature(value_count, name)
                ).alias(name)
                for name in CLAIM_FEATURES
            )
        ).alias("typical")
    )
    claim_surprisals_df = (
        lookup_join(
            features_df.drop("setting"),
            surprisals_df.drop("trait", "uses"),
            ["id_deputado", "value"],
            "inner",
        )
        .groupBy(*EXPENSES.key)
        .agg(*(sum_for_feature(surprisal, name).alias(name) for name in CLAIM_FEATURES))
        .select(*EXPENSES.key, F.struct(*CLAIM_FEATURES).alias("surprises"))
    )
    scores_df = (
        LookupTable(claims_df, member_means_df, "id_deputado")
        .join(claim_surprisals_df)
        .select(*EXPENSES.key, *_build_score_columns())
    )
    return equi_join(
        scores_df,
        claims_df.select(*EXPENSES.key, *_DETAIL_COLUMNS),
        EXPENSES.key,
        null_safe=True,
    )


def _score_claims(claims_df: DataFrame) -> DataFrame:
    """Return each claim's key, ``score``, ``main_trait`` and detail columns."""
    num_partitions = estimate_num_partitions(claims_df.sparkSession, claims_df.count())
    hot_keys = find_hot_keys(claims_df, ["id_deputado"])
    claims_df = map_distinct_values(
        claims_df,
        "category",
        lambda label: F.xxhash64(label_key(label)),
        "tipo_despesa",
    )
    priors_df = _compute_chamber_priors(claims_df)
    if hot_keys is None:
        return _score_claims_by_member(claims_df, priors_df, num_partitions)
    hot_df, cold_df = split_hot_and_cold(claims_df, hot_keys)
    return _score_claims_by_member(cold_df, priors_df, num_partitions).unionByName(
        _score_skewed_members(materialize(hot_df), priors_df)
    )


def rank_unusual_claims(
    silver: Silver, top: int | None = None, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Rank the claims that aren't z-score outliers by how far they deviate from the member's spending pattern.

    ``score`` sums the surprisal, in nats, of the claim's amount and supplier within its category, of the
    category itself, and of its timing. The member's mean surprisal is subtracted per feature, so members
    whose claims always vary aren't penalized. ``main_trait`` is the feature that contributes most.
    """
    expenses_df = get_expenses_with_state(
        silver.expenses,
        silver.members,
        "cnpj_fornecedor",
        "data_documento",
        "ano",
        "mes",
    )
    supplier_hash = F.xxhash64(tax_key("cnpj_fornecedor"))
    claims_df = materialize(
        expenses_df.where(F.isnotnull("id_deputado")).withColumn(
            "supplier", supplier_hash
        )
    )
    scored_df = with_zscores(
        _score_claims(claims_df),
        PEER_GROUP_COLUMNS,
        "valor_liquido",
        measured_on=claims_df,
    )
    inliers_df = scored_df.where(~exceeds_threshold("zscore", z_threshold))

    key_columns = EXPENSES.key
    # Materialize first, because range partitioning reads its input twice.
    inliers_df = materialize(
        inliers_df.select(
            *key_columns, "score", "main_trait", *_DETAIL_COLUMNS, "zscore"
        )
    )
    return with_global_row_number(
        inliers_df,
        "posicao",
        [F.desc("score"), *map(F.asc_nulls_last, key_columns)],
        top,
    ).orderBy("posicao")
