"""Impute missing values in the event log.

A missing type or detail is imputed with the mode for that user and action, falling back to the
action's mode across all users. Missing seconds are imputed with the action's median. The fill
values are computed as two lookup tables, both much smaller than the log, and then joined to it.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, try_divide

from landfall.concurrency import run_concurrently
from landfall.operators.frequencies import commonest, to_long_format
from landfall.operators.groups import GroupedBatch
from landfall.operators.imputation import (
    fill_nulls,
    impute_median,
    backtest_mode_imputation,
    compute_mode_fills,
    override_by_key,
)
from landfall.operators.lookup import Lookup
from landfall.operators.packed import PackedRows
from landfall.operators.percentiles import group_medians
from landfall.operators.profiling import (
    aggregate_rows,
    is_missing_sql,
    union_with_source,
)
from landfall.operators.skew import HotKeys, Transform
from landfall.presets import ACTION_OVERRIDES, DEFAULT_ACTION, MISSING
from landfall.sources.schemas import ACTION_LABELS, EVENT_CATEGORIES, SESSIONS
from landfall.sources.scratch import materialize
from landfall.sources.store import Store, publish
from landfall.sources.tables import read_table, replace_nan_with_null

USER_ACTION_KEY = ("user_id", "action")


def action_or_default() -> Column:
    """Return the event's action, or the default if null. Only messages are logged without one."""
    return coalesce("action", lit(DEFAULT_ACTION))


def get_events_with_user(sessions: DataFrame) -> DataFrame:
    """Return events with a non-null `user_id`, filling null actions with the default."""
    return sessions.where("user_id IS NOT NULL").withColumn(
        "action", action_or_default()
    )


def get_valid_events(sessions: DataFrame) -> DataFrame:
    """Apply `get_events_with_user` and replace NaN seconds with null. Input to all statistics."""
    return replace_nan_with_null(get_events_with_user(sessions))


def count_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `events` for each combination of values in `columns`.

    Event categories are correlated, so the result is far smaller than the log and faster to
    aggregate.
    """
    return events.groupBy(*columns).agg(F.expr("count(*) AS events"))


def duration_aggregates() -> list[Column]:
    """Return the sum, max and min aggregates of non-null seconds. The sum defaults to 0."""
    return [
        F.expr("coalesce(sum(secs_elapsed), 0) AS duration"),
        F.expr("max(secs_elapsed) AS max_duration"),
        F.expr("min(secs_elapsed) AS min_duration"),
    ]


def tally(events: DataFrame) -> DataFrame:
    """Aggregate the event count, `untimed` count and durations by user and event categories."""
    return events.groupBy("user_id", *EVENT_CATEGORIES).agg(
        F.expr("count(*) AS events"),
        F.expr("count_if(secs_elapsed IS NULL) AS untimed"),
        *duration_aggregates(),
    )


def to_unit_tallies(events: DataFrame) -> DataFrame:
    """Project each event to the `tally` schema, for downstream steps that aggregate anyway."""
    return events.selectExpr(
        "user_id",
        *EVENT_CATEGORIES,
        "1L AS events",
        "bigint(secs_elapsed IS NULL) AS untimed",
        "coalesce(secs_elapsed, 0) AS duration",
        "secs_elapsed AS max_duration",
        "secs_elapsed AS min_duration",
    )


def find_hot_users(df: DataFrame) -> HotKeys:
    """Find skewed `user_id` keys that have too many rows for a single task."""
    return HotKeys.find(df, ["user_id"])


def compute_user_fills(counted: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Compute fill values per user and action from a materialized table of `events` counts."""
    return compute_mode_fills(
        counted, USER_ACTION_KEY, ACTION_LABELS, weight="events", heavy=hot_users
    )


def compute_packed_user_fills(tallies: PackedRows) -> DataFrame:
    """Compute the same fill values as `compute_user_fills` from packed tallies."""
    return compute_mode_fills(tallies, USER_ACTION_KEY, ACTION_LABELS, weight="count")


class TallyProfile(NamedTuple):
    """A tally table's `events` count per category combination, and its hot user keys."""

    kinds: DataFrame
    users: HotKeys

    @classmethod
    def of(cls, tallies: DataFrame) -> Self:
        """Materialize the category counts and detect hot users concurrently."""
        category_counts = tallies.groupBy(*EVENT_CATEGORIES).agg(
            F.expr("sum(events) AS events")
        )
        steps = (lambda: materialize(category_counts)), (
            lambda: find_hot_users(tallies)
        )
        return cls(*run_concurrently(tallies.sparkSession, *steps))

    def pack(self, tallies: DataFrame, totals: Mapping[str, str]) -> PackedRows:
        """Pack the tallies by user, renaming `events` to `count`."""
        rows, category_counts = (
            df.withColumnRenamed("events", "count") for df in (tallies, self.kinds)
        )
        return PackedRows.of(rows, category_counts, totals, self.users)


def compute_action_medians(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Materialize the median `secs_elapsed` per action as a scratch table."""
    return materialize(group_medians(events, ["action"], "secs_elapsed", weight))


def count_action_votes(counted: DataFrame, user_fills: DataFrame) -> DataFrame:
    """Return the logged `events` and the total frequency `count` per action, column and value.

    Nulls imputed from `user_fills` count towards the frequency of the imputed value. Frequencies
    are additive across users.
    """
    category_counts = counted.groupBy("action", *ACTION_LABELS).agg(
        F.expr("sum(events) AS events")
    )
    observed_counts = to_long_format(
        category_counts, ACTION_LABELS, ["action", "events"]
    )
    stack_args = ", ".join(
        f"'{column}', {column}, {column}_gaps" for column in ACTION_LABELS
    )
    imputed_counts = user_fills.selectExpr(
        "action",
        f"stack({len(ACTION_LABELS)}, {stack_args}) AS (column_name, value, count)",
    )
    return (
        observed_counts.withColumn("count", col("events"))
        .unionByName(imputed_counts, allowMissingColumns=True)
        .groupBy("action", "column_name", "value")
        .agg(F.expr("sum(count) AS count"), F.expr("sum(events) AS events"))
    )


def action_fills(value_counts: DataFrame, medians: DataFrame) -> DataFrame:
    """Return each action's `events` count and its fill values for type, detail and seconds."""
    modes = value_counts.groupBy("action").agg(
        F.expr("sum(if(column_name = 'action_type', events, 0)) AS events"),
        *(commonest(column) for column in ACTION_LABELS),
    )
    return modes.join(medians, "action", "left")


class ImputationStatistics(NamedTuple):
    """Fill values fitted on an event log, and the tallies they were computed from."""

    counted: DataFrame
    by_user: Lookup
    by_action: DataFrame

    @classmethod
    def learn(cls, events: DataFrame, counted: DataFrame | None = None) -> Self:
        """Fit on valid events. Pass `counted` to reuse a broader tally that is needed anyway."""

        def fit_user_modes() -> tuple[DataFrame, Lookup, DataFrame]:
            tallies = (
                to_unit_tallies(events) if counted is None else materialize(counted)
            )
            user_tallies = get_events_with_user(tallies)
            incomplete = user_tallies.where(
                "untimed > 0 OR action_type IS NULL OR action_detail IS NULL"
            )
            profile = TallyProfile.of(user_tallies)
            user_modes = Lookup.build(
                compute_packed_user_fills(profile.pack(user_tallies, {})),
                USER_ACTION_KEY,
            )
            return tallies, user_modes.asked_by(incomplete, "events"), profile.kinds

        (tallies, by_user, category_counts), medians = run_concurrently(
            events.sparkSession, fit_user_modes, lambda: compute_action_medians(events)
        )
        return cls(
            tallies,
            by_user,
            action_fills(count_action_votes(category_counts, by_user.table), medians),
        )

    def levels(self) -> list[Lookup]:
        """Return the lookup tables in the fallback order used by `impute_events`."""
        return [self.by_user, Lookup.build(self.by_action, ["action"], demand="events")]


def _apply_overrides_and_defaults(df: DataFrame) -> DataFrame:
    return override_by_key(df, "action", ACTION_OVERRIDES).fillna(
        MISSING, list(ACTION_LABELS)
    )


def impute_events(events: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Fill nulls from `lookups`, apply overrides, then default types and details to `MISSING`."""
    return _apply_overrides_and_defaults(
        fill_nulls(events, [*ACTION_LABELS, "secs_elapsed"], lookups)
    )


def _with_imputed_durations(tallies: DataFrame, impute: Transform) -> DataFrame:
    # Only tallies with untimed events need a median. The rest use their own minimum as a
    # placeholder, which leaves their aggregates unchanged.
    to_impute = tallies.withColumn(
        "secs_elapsed", F.expr("if(untimed > 0, NULL, min_duration)")
    )
    updated_columns = {
        "duration": F.expr(
            "duration + if(untimed > 0, untimed * nvl(secs_elapsed, 0), 0)"
        ),
        "max_duration": F.expr("greatest(max_duration, secs_elapsed)"),
        "min_duration": F.expr("least(min_duration, secs_elapsed)"),
        "untimed": F.expr("if(secs_elapsed IS NULL, untimed, 0)"),
    }
    return impute(to_impute).withColumns(updated_columns).drop("secs_elapsed")


def impute_tallies(tallies: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Impute tallies, with the same result as imputing the events before aggregating them."""
    return _with_imputed_durations(tallies, lambda df: impute_events(df, lookups))


def impute_durations(tallies: DataFrame, medians: Lookup) -> DataFrame:
    """Apply the duration step of `impute_tallies`. Must precede packing, which sums per user."""
    return _with_imputed_durations(
        tallies, lambda df: fill_nulls(df, ["secs_elapsed"], [medians])
    )


def impute_action_labels(tallies: PackedRows, by_action: Lookup) -> PackedRows:
    """Apply the type and detail step of `impute_tallies`, after packing.

    A batch contains all rows for its users, so per-user modes are computed locally without a join.
    """

    def impute_categories(categories: DataFrame) -> DataFrame:
        # An override applies to every event of its action, so it can precede the per-user modes.
        overridden = override_by_key(categories, "action", ACTION_OVERRIDES)
        with_logged = overridden.withColumns(
            {f"logged_{column}": col(column) for column in ACTION_LABELS}
        )
        return _apply_overrides_and_defaults(
            fill_nulls(with_logged, ACTION_LABELS, [by_action])
        )

    def impute_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = GroupedBatch(batch, USER_ACTION_KEY)
        for column in ACTION_LABELS:
            imputed = groups.filled(f"logged_{column}", column, "count")
            batch = batch.drop_columns(column).append_column(column, imputed)
        return batch

    def impute_hot_users(hot_rows: DataFrame) -> DataFrame:
        user_modes = Lookup.build(
            compute_mode_fills(hot_rows, USER_ACTION_KEY, ACTION_LABELS, "count"),
            USER_ACTION_KEY,
        )
        return _apply_overrides_and_defaults(
            fill_nulls(hot_rows, ACTION_LABELS, [user_modes, by_action])
        )

    return tallies.changed(impute_categories, impute_batch, impute_hot_users)


def clean_events(sessions: DataFrame) -> DataFrame:
    """Drop events without a user and impute the rest with fill values fitted on the same log."""
    events = get_valid_events(sessions)
    return impute_events(events, ImputationStatistics.learn(events).levels())


def _count_nulls_from_tallies(tallies: DataFrame) -> DataFrame:
    """Derive the null count of each event column from the tallies."""
    null_count_exprs = {
        column: f"if({column} IS NULL, events, 0)" for column in SESSIONS.names
    }
    return aggregate_rows(
        tallies,
        (
            f"'{column}' AS column_name, nvl(sum(events), 0) AS row_count,"
            f" nvl(sum({expr}), 0) AS null_count"
            for column, expr in (null_count_exprs | {"secs_elapsed": "untimed"}).items()
        ),
    )


def write_clean_events(sessions: DataFrame, store: Store) -> DataFrame:
    """Write the cleaned `events`, their `tallies` and a before-and-after `null_report`.

    The log is scanned once for the tallies, twice for the medians and once for imputation. The
    report and any later summary are derived from the tallies.
    """
    events = get_valid_events(sessions)
    statistics = ImputationStatistics.learn(
        events, counted=tally(replace_nan_with_null(sessions))
    )
    lookups = statistics.levels()

    def write_tallies_and_report() -> None:
        clean_tallies = store.write(
            "tallies", impute_tallies(get_events_with_user(statistics.counted), lookups)
        )
        profiles = {
            "before": _count_nulls_from_tallies(statistics.counted),
            "after": _count_nulls_from_tallies(clean_tallies),
        }
        store.write("null_report", union_with_source(profiles, "moment"))

    run_concurrently(
        store.spark,
        lambda: store.write("events", impute_events(events, lookups)),
        write_tallies_and_report,
    )
    return store.read("events")


def clean_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the event log in which every event has a user, type and detail."""
    store = Store(spark, output)
    events = write_clean_events(read_table(spark, data_dir, "sessions"), store)
    store.commit()
    return events


def action_statistics(sessions: DataFrame) -> DataFrame:
    """Return each action's event count, most frequent type and detail, and `median_secs`."""
    by_action = ImputationStatistics.learn(get_valid_events(sessions)).by_action
    return by_action.withColumnRenamed("secs_elapsed", "median_secs")


def fit_action_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-action fill values so that new events can be imputed without reading the log."""
    statistics = action_statistics(read_table(spark, data_dir, "sessions"))
    return publish("action_statistics", statistics, output)


def impute_by_user_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute only types and details, using the mode per user and action."""
    events = get_events_with_user(read_table(spark, data_dir, "sessions"))
    counted = materialize(count_events(events, [*USER_ACTION_KEY, *ACTION_LABELS]))
    user_modes = compute_user_fills(counted, find_hot_users(counted))
    return fill_nulls(
        events, ACTION_LABELS, [Lookup.build(user_modes, USER_ACTION_KEY)]
    )


def impute_by_action_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute only types and details, using the mode per action."""
    events = get_events_with_user(read_table(spark, data_dir, "sessions"))
    counted = count_events(events, ["action", *ACTION_LABELS])
    action_modes = compute_mode_fills(
        counted, ["action"], ACTION_LABELS, weight="events"
    )
    return fill_nulls(events, ACTION_LABELS, [Lookup.build(action_modes, ["action"])])


def impute_seconds_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute only seconds, using the median per action, and flag imputed rows in `was_filled`."""
    events = get_valid_events(read_table(spark, data_dir, "sessions"))
    flagged = events.withColumn("was_filled", isnull("secs_elapsed"))
    imputed = impute_median(flagged, ["action"], "secs_elapsed")
    return imputed.withColumn(
        "was_filled", F.expr("was_filled AND secs_elapsed IS NOT NULL")
    )


def _count_nulls_by_action(sessions: DataFrame) -> DataFrame:
    """Count missing values per column, grouped by action and by whether the event has a user.

    `left_<column>` counts those in (user, action) groups with no known value to impute from.
    """
    user_action_counts = sessions.groupBy(
        "user_id", action_or_default().alias("action")
    ).agg(
        F.expr("count(*) AS events"),
        *(
            F.expr(f"count_if({is_missing_sql(sessions, c)}) AS gaps_{c}")
            for c in SESSIONS.names
        ),
    )
    return user_action_counts.groupBy(
        F.expr("user_id IS NOT NULL AS owned"), "action"
    ).agg(
        F.expr("sum(events) AS events"),
        *(F.expr(f"sum(gaps_{c}) AS gaps_{c}") for c in SESSIONS.names),
        *(
            F.expr(f"sum(if(gaps_{c} = events, events, 0)) AS left_{c}")
            for c in ACTION_LABELS
        ),
    )


def audit_imputation(sessions: DataFrame) -> DataFrame:
    """Return the row count and per-column null counts after each stage of `clean_events`.

    A group's nulls are imputed if and only if it has at least one known value, so the audit needs
    a single scan and computes no modes or medians.
    """

    def unfillable_count_sql(column: str) -> str:
        return f"if(gaps_{column} = events, events, 0)"

    null_exprs_by_stage = {
        "raw": {column: f"gaps_{column}" for column in SESSIONS.names},
        "has_user": {},
        "action_default": {"action": "0"},
        "user_mode": {column: f"left_{column}" for column in ACTION_LABELS},
        "action_mode": {
            column: unfillable_count_sql(column) for column in ACTION_LABELS
        },
        "overrides": {
            c: f"if(overridden, 0, {unfillable_count_sql(c)})" for c in ACTION_LABELS
        },
        "missing_default": dict.fromkeys(ACTION_LABELS, "0"),
        "median": {"secs_elapsed": unfillable_count_sql("secs_elapsed")},
    }
    count_exprs, stage_exprs = {"row_count": "events"}, []
    for stage_no, (stage, null_exprs) in enumerate(null_exprs_by_stage.items()):
        count_exprs |= {f"null_{column}": expr for column, expr in null_exprs.items()}
        row_filter = "true" if stage == "raw" else "owned"
        sum_exprs = (
            f"nvl(sum(if({row_filter}, {expr}, 0)), 0) AS {name}"
            for name, expr in count_exprs.items()
        )
        stage_exprs.append(
            f"{stage_no} AS stage_no, '{stage}' AS stage, {', '.join(sum_exprs)}"
        )

    has_override = col("action").isin(*ACTION_OVERRIDES)
    return aggregate_rows(
        _count_nulls_by_action(sessions).withColumn("overridden", has_override),
        stage_exprs,
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nulls remaining after each cleaning stage."""
    return audit_imputation(read_table(spark, data_dir, "sessions"))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the leave-one-out accuracy of each mode imputation on logged types and details.

    Shows how reliable the imputed values are and whether the per-user mode should take precedence.
    """
    events = get_events_with_user(read_table(spark, data_dir, "sessions"))
    counted = materialize(count_events(events, [*USER_ACTION_KEY, *ACTION_LABELS]))
    results_by_stage = {
        "user_mode": backtest_mode_imputation(
            counted, USER_ACTION_KEY, ACTION_LABELS, weight="events"
        ),
        "action_mode": backtest_mode_imputation(
            counted, ["action"], ACTION_LABELS, weight="events"
        ),
    }
    return union_with_source(results_by_stage, "stage").withColumn(
        "accuracy", try_divide("correct", "fillable")
    )


def unrepairable_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actions whose type, detail or seconds is null in every event.

    These nulls cannot be imputed from the data, so frequent actions are candidates for an override.
    """
    columns = [*ACTION_LABELS, "secs_elapsed"]
    non_null_counts = (
        get_valid_events(read_table(spark, data_dir, "sessions"))
        .groupBy("action")
        .agg(
            F.expr("count(*) AS events"),
            *(count(column).alias(column) for column in columns),
        )
        .unpivot(["action", "events"], columns, "column_name", "known")
    )
    has_override = col("action").isin(*ACTION_OVERRIDES) & col("column_name").isin(
        *ACTION_LABELS
    )
    all_null = non_null_counts.where("known = 0")
    return all_null.select(
        "action", "column_name", "events", has_override.alias("has_override")
    )
