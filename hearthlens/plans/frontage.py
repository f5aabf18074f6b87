"""Lot frontage: the fitted donor table, the completed sales table, imputation with a
coarser fallback group, and a leave-one-out backtest of the estimate.

Definitions shared by all of them: a *donor* is a row whose frontage is known (not
NULL, not the marker); its ratio is lot area / frontage read as a number, NULL when
the text is no number, the frontage is 0 or the area is NULL. A *recipient* is a row
whose frontage is exactly the marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.numbers import parse_decimal_text, safe_ratio
from hearthlens.operators.imputation import donor_ratio, donor_ratio_table, is_donor, is_recipient
from hearthlens.session import stored
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, ReportParams, SalesColumns


def frontage_donor_ratios(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per (configuration, shape): donors, donors with a ratio, and their mean ratio."""
    return donor_ratio_table(
        sales,
        columns.frontage,
        columns.lot_area,
        [columns.lot_config, columns.lot_shape],
        params.missing_frontage,
    )


def frontage_completed_sales(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Every sales row with the frontage as a number and a flag for estimated values.

    Known frontages are parsed; marker rows with a donor group get the group-ratio
    estimate; anything else is NULL. Only the marker rows go through the join with
    the donor table, the rest pass straight through a union.
    """
    f, area = columns.frontage, columns.lot_area
    groups = [columns.lot_config, columns.lot_shape]
    ratios = stored(
        frontage_donor_ratios(sales, columns, params).select(*groups, "avg_ratio", F.lit(True).alias("__grp")), "group_ratios"
    )
    recipient = is_recipient(F.col(f), params.missing_frontage)

    others = sales.where(~recipient | recipient.isNull()).select(
        *[parse_decimal_text(F.col(f).cast("string")).alias(f) if c == f else F.col(c) for c in sales.columns],
        F.lit(False).alias("frontage_imputed"),
    )
    joined = sales.where(recipient).join(ratios, on=groups, how="left")
    has_group = F.coalesce(F.col("__grp"), F.lit(False))
    estimate = F.when(has_group, safe_ratio(F.col(area), F.col("avg_ratio"))).alias(f)
    estimated = joined.select(
        *[estimate if c == f else F.col(c) for c in sales.columns],
        has_group.alias("frontage_imputed"),
    )
    return others.unionByName(estimated)


def frontage_imputation_with_fallback(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Marker rows estimated from their (configuration, shape) ratio, or, when that is
    missing or 0, from the ratio of their configuration alone; ``level`` says which."""
    f, area, conf, shape = columns.frontage, columns.lot_area, columns.lot_config, columns.lot_shape
    marker = params.missing_frontage
    donors = sales.where(is_donor(F.col(f), marker) & F.col(conf).isNotNull())
    sums = stored(
        donors.select(conf, shape, donor_ratio(F.col(f), F.col(area)).alias("__ratio"))
        .groupBy(conf, shape)
        .agg(F.sum("__ratio").alias("__sum"), F.count("__ratio").alias("__rated")),
        "pair_sums",
    )
    # A donor of unknown shape counts for its configuration only.
    pair = sums.where(F.col(shape).isNotNull()).select(conf, shape, safe_ratio(F.col("__sum"), F.col("__rated")).alias("pair_ratio"))
    config = stored(
        sums.groupBy(conf).agg(safe_ratio(F.sum("__sum"), F.sum("__rated")).alias("config_ratio")), "configuration_ratios"
    )
    recipients = sales.where(is_recipient(F.col(f), marker) & F.col(conf).isNotNull())
    joined = recipients.join(pair, on=[conf, shape], how="left").join(config, on=[conf], how="left")
    pair_ok = F.col("pair_ratio").isNotNull() & (F.col("pair_ratio") != 0)
    config_ok = F.col("config_ratio").isNotNull() & (F.col("config_ratio") != 0)
    ratio = F.when(pair_ok, F.col("pair_ratio")).otherwise(F.col("config_ratio"))
    return joined.where(pair_ok | config_ok).select(
        columns.sale_id,
        columns.ingested_at,
        conf,
        shape,
        area,
        safe_ratio(F.col(area), ratio).alias(f),
        F.when(pair_ok, F.lit("pair")).otherwise(F.lit("config")).alias("level"),
    )


def frontage_imputation_backtest(
    sales: DataFrame, columns: SalesColumns = DEFAULT_COLUMNS, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Leave-one-id-out accuracy of the group-ratio estimate, per (configuration, shape).

    Each scored donor (ratio above 0, both keys known) is predicted from the mean
    ratio of the other ids of its group: group sums minus the sums of its own id,
    so repeats and corrections of the same sale cannot leak into its prediction.
    Sums per (group, id) and per group are plain aggregates joined back, which keeps
    a sale with a huge number of copies from landing whole in one task.
    """
    f, area, conf, shape, sid = (
        columns.frontage,
        columns.lot_area,
        columns.lot_config,
        columns.lot_shape,
        columns.sale_id,
    )
    keys = [conf, shape]
    ratio = donor_ratio(F.col(f), F.col(area))
    scored = (
        sales.where(is_donor(F.col(f), params.missing_frontage) & F.col(conf).isNotNull() & F.col(shape).isNotNull())
        .select(*keys, sid, F.col(area).alias("__area"), parse_decimal_text(F.col(f).cast("string")).alias("__front"), ratio.alias("__ratio"))
        .where(F.col("__ratio") > 0)
    )
    # Identical (group, id, area, frontage) rows share one prediction: count them once.
    cells = stored(scored.groupBy(*keys, sid, "__area", "__front", "__ratio").agg(F.count(F.lit(1)).alias("__n")), "donor_cells")
    per_id = cells.groupBy(*keys, sid).agg(
        F.sum(F.col("__ratio") * F.col("__n")).alias("__id_sum"), F.sum("__n").alias("__id_n")
    )
    per_group = stored(per_id.groupBy(*keys).agg(F.sum("__id_sum").alias("__g_sum"), F.sum("__id_n").alias("__g_n")), "group_sums")
    loo = per_id.join(per_group, on=keys).select(
        *keys,
        sid,
        F.when(
            F.col("__g_n") > F.col("__id_n"),
            (F.col("__g_sum") - F.col("__id_sum")) / (F.col("__g_n") - F.col("__id_n")),
        ).alias("__loo_ratio"),
    )
    predicted = cells.join(loo, on=[*keys, sid]).where(F.col("__loo_ratio").isNotNull())
    error = F.abs(safe_ratio(F.col("__area"), F.col("__loo_ratio")) - F.col("__front")) / F.col("__front")
    return predicted.groupBy(*keys).agg(
        F.sum("__n").alias("predicted"),
        (F.sum(error * F.col("__n")) / F.sum("__n")).alias("mean_abs_pct_error"),
    )
