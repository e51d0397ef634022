"""Derive pairwise preferences and position bias statistics from click logs.

A null ``clicked`` value means unknown: the row keeps its position but counts as neither a click nor
a skip. Duplicate rows are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.operators.sampling import DEFAULT_POSITION_CURVE, PositionCurve
from skiprank.plans.groups import GroupKey
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import repartition_if_large, prepare_lookup_table
from skiprank.schemas import DOC_ID, PREFERENCE_COLUMNS

# The pair count is quadratic in list length, so lists are split at a lower size threshold.
_PAIRING_COST = 50


def skip_above_pairs(
    impressions: DataFrame,
    key: str = "list_id",
    carry: Sequence[str] = (),
    by_preference: bool = False,
) -> DataFrame:
    """Pair each click with every result skipped above it in the same list (Joachims, 2002).

    ``impressions`` must contain the list ``key``, ``position``, ``query``, the document ID and
    ``clicked``. Columns in ``carry`` are kept for both sides, as ``preferred_*`` and
    ``not_preferred_*``. Set ``by_preference`` when aggregating identical preferences downstream: it
    repartitions large outputs by the preference columns, which also bounds task size.
    """

    def select_side(df: DataFrame, side: str, *shared_cols: str) -> DataFrame:
        suffixes = {"position": "position", DOC_ID: "doc_id"} | {
            name: name for name in carry
        }
        renamed = (
            F.col(name).alias(f"{side}_{suffix}") for name, suffix in suffixes.items()
        )
        return df.select(key, *shared_cols, *renamed)

    def join_clicks_and_skips(df: DataFrame, list_groups: GroupKey) -> DataFrame:
        clicks = select_side(df.filter("clicked"), "preferred", "query")
        skips = select_side(df.filter(~F.col("clicked")), "not_preferred")
        clicks = list_groups.gather(clicks, "preferred_position").distinct()
        skips = list_groups.gather(skips, "not_preferred_position").distinct()
        click_count = clicks.count() if list_groups.heavy else 0
        return list_groups.join(
            skips, clicks, "not_preferred_position", side_size=click_count
        )

    all_lists = GroupKey.measure(impressions, key, _PAIRING_COST)
    carry_cols = (
        f"{side}_{name}" for name in carry for side in ("preferred", "not_preferred")
    )
    pairs = (
        all_lists.separately(
            impressions.filter(F.isnotnull(DOC_ID)), join_clicks_and_skips
        )
        .filter(F.col("not_preferred_position") < F.col("preferred_position"))
        .select(
            key,
            "preferred_position",
            "not_preferred_position",
            *PREFERENCE_COLUMNS,
            F.lit(1).cast("long").alias("label"),
            *carry_cols,
        )
    )
    return (
        repartition_if_large(pairs, all_lists.size, *PREFERENCE_COLUMNS)
        if by_preference
        else pairs
    )


def count_votes(pairs: DataFrame) -> DataFrame:
    """Aggregate identical preferences into vote counts, so each needs only one feature lookup."""
    return pairs.groupBy(*PREFERENCE_COLUMNS).agg(F.count("*").alias("votes"))


def click_stats_per_query(click_log: DataFrame) -> DataFrame:
    """Count lists, clicks and preference pairs per query, without generating the pairs."""
    skip_flags = {"skips_above": F.col("clicked").eqNullSafe(False).cast("int")}
    pair_count = F.when(F.col("clicked"), F.col("skips_above")).otherwise(0)

    def aggregate_per_list(df: DataFrame, list_groups: GroupKey) -> DataFrame:
        return (
            list_groups.with_running_totals(
                list_groups.gather(df).distinct(), ["position"], skip_flags
            )
            .groupBy("list_id", "query")
            .agg(
                F.count_if("clicked").alias("clicks"), F.sum(pair_count).alias("pairs")
            )
        )

    return (
        GroupKey.measure(click_log, "list_id")
        .separately(
            click_log.select("list_id", "position", "query", "clicked"),
            aggregate_per_list,
        )
        .groupBy("query")
        .agg(
            F.count("*").alias("lists"),
            F.count_if(F.col("clicks") > 0).alias("clicked_lists"),
            F.sum("clicks").alias("clicks"),
            F.sum("pairs").alias("pairs"),
        )
    )


def find_invalid_lists(click_log: DataFrame) -> DataFrame:
    """Return lists with duplicate rows, missing positions, null clicks or duplicate documents."""
    checks = {
        "repeated_rows": F.sum("rows") - F.sum("shown"),
        "missing_positions": F.max("depth") - F.sum("shown"),
        "unknown_clicks": F.sum("unknown"),
        "repeated_documents": F.sum("shown") - F.count("*"),
    }

    def count_violations(df: DataFrame, list_groups: GroupKey) -> DataFrame:
        return (
            list_groups.gather(df)
            .groupBy(*df.columns)
            .count()
            .groupBy("list_id", "query", DOC_ID)
            .agg(
                F.count("*").alias("shown"),
                F.sum("count").alias("rows"),
                F.max("position").alias("depth"),
                F.count_if(F.isnull("clicked")).alias("unknown"),
            )
            .groupBy("list_id", "query")
            .agg(
                F.sum("shown").alias("shown"),
                *(expr.alias(name) for name, expr in checks.items()),
            )
        )

    impressions = click_log.select("list_id", "query", DOC_ID, "position", "clicked")
    return (
        GroupKey.measure(impressions, "list_id")
        .separately(impressions, count_violations)
        .filter(F.greatest(*checks) > 0)
    )


def exposures(click_log: DataFrame, *group_cols: str) -> DataFrame:
    """Count impressions (``shown``) and ``clicks`` by position and ``group_cols``."""
    labelled = click_log.filter(F.isnotnull("clicked"))
    return (
        labelled.select("list_id", "position", "clicked", *group_cols)
        .distinct()
        .groupBy(*group_cols, "position")
        .agg(F.count("*").alias("shown"), F.count_if("clicked").alias("clicks"))
    )


def click_rates_by_position(
    click_log: DataFrame, curve: PositionCurve = DEFAULT_POSITION_CURVE
) -> DataFrame:
    """Return each position's observed click-through rate and the rate assumed by ``curve``."""
    observed = F.col("clicks") / F.col("shown")
    assumed = curve.rate(F.col("position"))
    return exposures(click_log).withColumns(
        {"click_rate": observed, "assumed_rate": assumed}
    )


def lift(click_log: DataFrame) -> DataFrame:
    """Compute clicks over expected clicks (COEC) per query and document, using position rates."""
    counts = materialize(exposures(click_log, "query", DOC_ID), "exposures")
    position_rates = counts.groupBy("position").agg(
        (F.sum("clicks") / F.sum("shown")).alias("rate")
    )
    return (
        counts.join(prepare_lookup_table(position_rates, "position-rates"), "position")
        .groupBy("query", DOC_ID)
        .agg(
            F.sum("shown").alias("shown"),
            F.sum("clicks").alias("clicks"),
            F.sum(F.col("shown") * F.col("rate")).alias("expected_clicks"),
        )
        .withColumn("lift", F.try_divide("clicks", "expected_clicks"))
    )


def cascade_estimates(click_log: DataFrame) -> DataFrame:
    """Estimate attractiveness, satisfaction and relevance per query and document.

    Uses the simplified dynamic Bayesian network click model (Chapelle and Zhang, 2009): a result is
    examined unless it is below its list's last click, and that click satisfies the user. Rates are
    not smoothed.
    """
    labelled = click_log.filter(F.isnotnull("clicked"))
    position = F.col("position")
    last_click = F.col("last_click")

    def with_last_click(df: DataFrame, list_groups: GroupKey) -> DataFrame:
        # Co-partition both sides so the join needs no additional shuffle.
        clicks = list_groups.gather(df.filter("clicked").select("list_id", "position"))
        last_clicks = clicks.groupBy("list_id").agg(
            F.max("position").alias("last_click")
        )
        return list_groups.join(
            list_groups.gather(df).distinct(), last_clicks, "position", "left"
        )

    counts = (
        GroupKey.measure(click_log, "list_id")
        .separately(
            labelled.select("list_id", position, "query", DOC_ID, "clicked"),
            with_last_click,
        )
        .groupBy("query", DOC_ID)
        .agg(
            F.count("*").alias("shown"),
            F.count_if(F.isnull(last_click) | (position <= last_click)).alias(
                "examined"
            ),
            F.count_if("clicked").alias("clicks"),
            F.count_if(position == last_click).alias("last_clicks"),
        )
    )
    rates = {
        "attractiveness": F.try_divide("clicks", "examined"),
        "satisfaction": F.try_divide("last_clicks", "clicks"),
        "relevance": F.try_divide("last_clicks", "examined"),
    }
    return counts.withColumns(rates)
