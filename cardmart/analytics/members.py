"""Member activity over time: history, transitions and segments beyond the flat table's single snapshot.

Each report aggregates transactions to a few rows per member and month before any join or window, so
high-volume members do not cause data skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    struct,
    to_date,
    try_element_at,
    when,
    year,
)

from cardmart import columns as c
from cardmart.functions.calendar import epoch_seconds, month_index, trunc_to_month
from cardmart.functions.measures import (
    count_and_volume,
    zero_if_null,
    sum_count_and_volume,
    total,
)
from cardmart.operators.percentiles import exact_percentiles
from cardmart.periods import Period, shift_month
from cardmart.plans import flat
from cardmart.schema import FLAT, INDICATOR_FIELDS, Field, Table
from cardmart.sources.scratch import materialize

AS_OF = "as_of_month"
# Target maximum number of monthly contribution and snapshot rows per task.
SNAPSHOT_ROWS_PER_TASK = 1_000_000

ACTIVITY_HISTORY = Table(
    "hist_associados",
    (
        Field(AS_OF, "date"),
        *map(FLAT.field, (c.MEMBER_ID, *flat.PRINCIPAL_BRANCH_COLUMNS[:2])),
        *INDICATOR_FIELDS,
    ),
    key=(AS_OF, c.MEMBER_ID),
    by_month_of=AS_OF,
)


def get_lookback_period(snapshot_period: Period, months: int = 3) -> Period:
    """Return the transaction period needed to compute the monthly snapshots in `snapshot_period`."""
    return Period(
        shift_month(snapshot_period.start, -months),
        shift_month(snapshot_period.last_day, 0),
    )


def build_activity_snapshots(
    transactions: DataFrame,
    members: DataFrame,
    branches: DataFrame,
    snapshot_period: Period,
    months: int = 3,
) -> DataFrame:
    """Compute the flat table's indicators for every member as of each month in `snapshot_period`, in one pass."""
    summaries = flat.to_activity_summaries(
        transactions.where(
            get_lookback_period(snapshot_period, months).covers(c.TRANSACTION_TIME)
        ),
        months,
    )
    month = trunc_to_month(c.LAST_TRANSACTION_TIME).alias(c.MONTH)
    monthly_summaries = summaries.groupBy(c.MEMBER_ID, *c.BRANCH_KEY, month).agg(
        *flat.build_summary_aggregates(summaries)
    )
    as_of_months = array(
        [add_months(c.MONTH, offset) for offset in range(1, months + 1)]
    )
    # Repartition by member before the explode to avoid downstream shuffles. Spark would size the tasks by
    # their input, so derive the partition count from the maximum row count after the explode.
    max_rows = (
        summaries.count() * months + members.count() * snapshot_period.month_count
    )
    num_partitions = max(
        max_rows // SNAPSHOT_ROWS_PER_TASK + 1,
        members.sparkSession.sparkContext.defaultParallelism,
    )
    contributions = (
        monthly_summaries.repartition(num_partitions, c.MEMBER_ID)
        .withColumn(AS_OF, explode(as_of_months))
        .where(array_contains(snapshot_period.months(), col(AS_OF)))
    )
    activity = flat.aggregate_with_principal_branch(
        contributions, branches, [c.MEMBER_ID, AS_OF]
    )
    snapshot_entry = struct(AS_OF, struct(*activity.drop(c.MEMBER_ID, AS_OF).columns))
    histories = activity.groupBy(c.MEMBER_ID).agg(
        map_from_entries(collect_list(snapshot_entry)).alias("by_month")
    )
    return (
        members.join(histories, c.MEMBER_ID, "left")
        .withColumn(AS_OF, explode(snapshot_period.months()))
        .withColumn("snapshot", try_element_at("by_month", AS_OF))
        .select(*ACTIVITY_HISTORY.key, "snapshot.*")
        .select(
            *ACTIVITY_HISTORY.key,
            *flat.PRINCIPAL_BRANCH_COLUMNS[:2],
            *flat.build_indicator_columns(months),
        )
    )


def count_status_transitions(
    transactions: DataFrame,
    members: DataFrame,
    snapshot_period: Period,
    months: int = 3,
) -> DataFrame:
    """Count frequent, occasional and inactive members in each month, by their status in the previous month.

    Each member's history is encoded as a bitmap with one bit per month, and members are grouped by bitmap.
    """
    lookback_period = get_lookback_period(snapshot_period, months + 1)
    bitmap_words = flat.build_month_bitmap(lookback_period.month_count)

    def classify_status(lag_months: int) -> Column:
        end_index = month_index(AS_OF) - lag_months
        active_months = size(
            F.filter(
                sequence(end_index - months, end_index - 1),
                lambda month: flat.is_month_set(list(bitmap_words), month),
            )
        )
        return (
            when(active_months == months, "frequent")
            .when(active_months > 0, "occasional")
            .otherwise("inactive")
        )

    lookback_transactions = transactions.where(
        lookback_period.covers(c.TRANSACTION_TIME)
    )
    member_bitmaps = lookback_transactions.groupBy(c.MEMBER_ID).agg(
        *[bit_or(word).alias(name) for name, word in bitmap_words.items()]
    )
    bitmap_counts = (
        members.select(c.MEMBER_ID)
        .join(member_bitmaps, c.MEMBER_ID, "left")
        .groupBy(*bitmap_words)
        .count()
    )
    transitions = (
        bitmap_counts.withColumn(AS_OF, explode(snapshot_period.months()))
        .groupBy(
            AS_OF,
            classify_status(1).alias("from_status"),
            classify_status(0).alias("to_status"),
        )
        .agg(F.sum("count").alias("member_count"))
    )
    from_status_total = F.sum("member_count").over(
        Window.partitionBy(AS_OF, "from_status")
    )
    return transitions.withColumn("share", col("member_count") / from_status_total)


def cooperative_engagement(flat_table: DataFrame) -> DataFrame:
    """Aggregate the flat table by principal cooperative and income band. Inactive members have a null cooperative."""
    engagement = flat_table.groupBy(
        "cod_cooperativa_principal", c.INCOME_BAND, c.INCOME_BAND_DESCRIPTION
    ).agg(
        count("*").alias("member_count"),
        count_if("flg_associado_frequente").alias("frequent_count"),
        expr("count_if(flg_ativo_credito AND NOT flg_ativo_debito)").alias(
            "credit_only_count"
        ),
        expr("count_if(flg_ativo_debito AND NOT flg_ativo_credito)").alias(
            "debit_only_count"
        ),
        expr("count_if(flg_ativo_credito AND flg_ativo_debito)").alias("both_count"),
        total("vlr_total_3m").alias(c.VOLUME),
    )
    return engagement.withColumn(
        "frequent_share", col("frequent_count") / col("member_count")
    )


def find_principal_branch_changes(
    transactions: DataFrame,
    members: DataFrame,
    branches: DataFrame,
    as_of: date,
    months: int = 3,
) -> DataFrame:
    """Find members whose principal branch differs between the last `months` months and the `months` before that."""
    summaries = flat.to_activity_summaries(
        transactions.where(
            Period.months_before(as_of, 2 * months).covers(c.TRANSACTION_TIME)
        )
    )
    period_label = when(
        Period.months_before(as_of, months).covers(c.LAST_TRANSACTION_TIME), "new"
    ).otherwise("old")
    principal_branches = flat.aggregate_with_principal_branch(
        summaries.withColumn("side", period_label), branches, [c.MEMBER_ID, "side"]
    )
    columns_by_alias = {
        "cooperativa": "cod_cooperativa_principal",
        "agencia": "cod_agencia_principal",
        "count": "principal_count",
    }
    pivoted = principal_branches.groupBy(c.MEMBER_ID).pivot("side", ["old", "new"])
    comparison = pivoted.agg(
        *[F.max(column).alias(name) for name, column in columns_by_alias.items()]
    )
    changes = comparison.where(
        "old_cooperativa != new_cooperativa OR old_agencia != new_agencia"
    )
    return changes.join(members.select(c.MEMBER_ID), c.MEMBER_ID)


def find_dormant_members(
    transactions: DataFrame, members: DataFrame, months: int = 3
) -> DataFrame:
    """Return members with no transactions in the data's last `months` complete months, with their prior activity."""
    period_end = lit(
        transactions.agg(trunc_to_month(F.max(c.TRANSACTION_TIME))).first()[0]
    ).cast("date")
    history = (
        transactions.where(col(c.TRANSACTION_TIME) < period_end.cast("timestamp_ntz"))
        .groupBy(c.MEMBER_ID)
        .agg(
            *count_and_volume(),
            F.max(c.TRANSACTION_TIME).alias(c.LAST_TRANSACTION_TIME),
        )
    )
    last_active_date = to_date(c.LAST_TRANSACTION_TIME)
    is_dormant = isnotnull(period_end) & (
        isnull(last_active_date) | (last_active_date < add_months(period_end, -months))
    )
    return (
        members.join(history, c.MEMBER_ID, "left")
        .where(is_dormant)
        .select(
            c.MEMBER_ID,
            period_end.alias("period_end"),
            when(isnull(last_active_date), "never").otherwise("lapsed").alias("status"),
            *[
                zero_if_null(name).alias(name)
                for name in (c.TRANSACTION_COUNT, c.VOLUME)
            ],
            c.LAST_TRANSACTION_TIME,
            datediff(period_end, last_active_date).alias("days_idle"),
        )
    )


def find_activity_streaks(transactions: DataFrame) -> DataFrame:
    """Find each member's streaks of consecutive calendar months with transactions."""
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index(c.MONTH) - row_number().over(
        Window.partitionBy(c.MEMBER_ID).orderBy(c.MONTH)
    )
    return (
        _aggregate_by_member_month(transactions)
        .withColumn("run", streak_id)
        .groupBy(c.MEMBER_ID, "run")
        .agg(
            F.min(c.MONTH).alias("first_month"),
            F.max(c.MONTH).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            *sum_count_and_volume(),
        )
        .drop("run")
    )


def compute_cohort_activity(
    transactions: DataFrame, members: DataFrame, period: Period
) -> DataFrame:
    """Compute monthly card activity per join-year cohort, including months with no activity."""
    member_cohorts = members.select(c.MEMBER_ID, year(c.JOIN_DATE).alias("join_year"))
    cohort_sizes = member_cohorts.groupBy("join_year").agg(
        count("*").alias("cohort_size")
    )
    member_activity = _aggregate_by_member_month(
        transactions.where(period.covers(c.TRANSACTION_TIME))
    ).join(member_cohorts, c.MEMBER_ID)
    cohort_activity = (
        member_activity.unionByName(
            cohort_sizes.withColumn(c.MONTH, explode(period.months())),
            allowMissingColumns=True,
        )
        .groupBy("join_year", c.MONTH)
        .agg(
            F.max("cohort_size").alias("cohort_size"),
            count(c.MEMBER_ID).alias("active_members"),
            zero_if_null(F.sum(c.TRANSACTION_COUNT)).alias(c.TRANSACTION_COUNT),
            zero_if_null(total(c.VOLUME)).alias(c.VOLUME),
        )
    )
    return cohort_activity.withColumn(
        "active_share", col("active_members") / col("cohort_size")
    )


def compute_rfm_scores(
    transactions: DataFrame, members: DataFrame, period: Period
) -> DataFrame:
    """Compute recency, frequency and volume (RFM) scores from 1 to 5 for members active in `period`.

    A score is the lowest quintile that contains the value, so ties get the same score. Comparing each value
    with four exact quintile boundaries avoids a global ranking of the members.
    """
    activity = (
        transactions.where(period.covers(c.TRANSACTION_TIME))
        .groupBy(c.MEMBER_ID)
        .agg(
            F.max(c.TRANSACTION_TIME).alias(c.LAST_TRANSACTION_TIME),
            count("*").alias(flat.COUNT_COLUMN),
            zero_if_null(total()).alias("vlr_total_3m"),
        )
    )
    active_members = materialize(
        activity.join(members.select(c.MEMBER_ID), c.MEMBER_ID)
    )
    measures = {
        "recency_score": epoch_seconds(c.LAST_TRANSACTION_TIME),
        "frequency_score": col(flat.COUNT_COLUMN),
        "volume_score": col("vlr_total_3m"),
    }
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    unpivoted = active_members.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    boundaries = {
        row.score: row
        for row in exact_percentiles(
            unpivoted, ["score"], "value", **quintiles
        ).collect()
    }

    def compute_score(name: str) -> Column:
        exceeded_flags = [
            (measures[name] > boundaries[name][quintile]).cast("int")
            for quintile in quintiles
            if boundaries
        ]
        return sum(exceeded_flags, lit(1))

    return active_members.withColumns({name: compute_score(name) for name in measures})


def _aggregate_by_member_month(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(
        c.MEMBER_ID, trunc_to_month(c.TRANSACTION_TIME).alias(c.MONTH)
    ).agg(*count_and_volume())
