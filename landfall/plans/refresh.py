"""Incrementally maintain an exact per-user summary from late events, without rescanning the log.

The summary is not additive: late events can shift a mode or median, which changes the imputed
values of other users. The store therefore also keeps mergeable intermediate state:

- per user: `tallies` (event counts by category) and `gaps` (durations and untimed event counts);
- per action: `votes` and `seconds` (the counts behind its modes and median) and `reliers` (the
  users with missing values that depend on the action's fill values).

Summaries are recomputed for users in a delivery and for users who depend on a changed mode. Users
who depend only on a changed median have just their durations recomputed. Every table is
hash-bucketed by key, so a delivery reads and writes only the buckets of these users and actions.

Counts can also be subtracted, so users and their contributions are removed the same way. Minimum
and maximum durations cannot be subtracted, so the tallies of recent deliveries are left uncompacted
for as long as those deliveries must stay revocable.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    nvl2,
    struct,
    when,
    xxhash64,
)

from landfall.concurrency import run_concurrently
from landfall.operators.lookup import Lookup
from landfall.operators.packed import PackedRows
from landfall.operators.running_medians import IncrementalMedians
from landfall.operators.skew import HotKeys
from landfall.plans.cleaning import (
    USER_ACTION_KEY,
    TallyProfile,
    action_fills,
    count_action_votes,
    find_hot_users,
    compute_packed_user_fills,
    impute_action_labels,
    impute_durations,
    tally,
    get_valid_events,
    compute_user_fills,
)
from landfall.plans.summary import (
    SUMMARY_COLUMNS,
    TIME_AGGREGATIONS,
    count_events_per_user,
    summarize_packed,
    with_avg_duration,
)
from landfall.sources.buckets import BucketedTable, Transform
from landfall.sources.ledger import Ledger
from landfall.sources.schemas import ACTION_LABELS, EVENT_CATEGORIES, SESSIONS
from landfall.sources.scratch import materialize, scratch_scope
from landfall.sources.store import Store
from landfall.sources.tables import read_table, replace_nan_with_null

REVOCABLE_DELIVERIES = 32

SUMMARY = BucketedTable("summary", ["user_id"])
_TALLIES = BucketedTable("tallies", ["user_id"])
_GAPS = BucketedTable("gaps", ["user_id"])
_FILL_DEPENDENTS = BucketedTable("reliers", ["action"])
_MODE_COUNTS = BucketedTable("votes", ["action"])
_FILL_VALUES = BucketedTable("action_fills", ["action"])
_ELAPSED_MEDIANS = IncrementalMedians("seconds", ["action"], "secs_elapsed")
_DELIVERY_LEDGER = Ledger("deliveries")

# Aggregate functions for the delivery tracking columns. The initial log is delivery 0.
_LATE_AGGREGATIONS = {"late_events": "sum", "delivery_no": "max"}
# Per column, the predicate that selects tallies needing imputation.
_MISSING_CONDITIONS = {
    "action_type": "action_type IS NULL",
    "action_detail": "action_detail IS NULL",
    "secs_elapsed": "untimed > 0",
}


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr(f"{func}({c}) AS {c}") for c, func in aggs.items())
    )


def _compact_tallies(tallies: DataFrame, through: float = math.inf) -> DataFrame:
    """Merge tallies up to and including delivery number `through`, keeping later ones separate."""
    aggs = {
        "events": "sum",
        "untimed": "sum",
        **TIME_AGGREGATIONS,
        **_LATE_AGGREGATIONS,
    }
    keyed = tallies.withColumn("_apart", greatest("delivery_no", lit(through)))
    return _aggregate_by_keys(
        keyed, ["user_id", *EVENT_CATEGORIES, "_apart"], aggs
    ).drop("_apart")


def _compact_gaps(gaps: DataFrame) -> DataFrame:
    return _aggregate_by_keys(
        gaps, USER_ACTION_KEY, {"untimed": "sum", **TIME_AGGREGATIONS}
    )


def _compact_fill_dependents(reliers: DataFrame) -> DataFrame:
    return _aggregate_by_keys(
        reliers,
        USER_ACTION_KEY,
        {f"lacks_{column}": "max" for column in _MISSING_CONDITIONS},
    )


def _compact_mode_counts(votes: DataFrame) -> DataFrame:
    sums = _aggregate_by_keys(
        votes, ["action", "column_name", "value"], {"count": "sum", "events": "sum"}
    )
    return sums.where("count != 0 OR events != 0")


def _compute_gaps(tallies: DataFrame) -> DataFrame:
    """Aggregate tallies with untimed events by user and action. The rest get a null action."""
    return _compact_gaps(
        tallies.withColumn("action", expr("if(untimed > 0, action, NULL)"))
    )


def _compute_fill_dependents(tallies: DataFrame) -> DataFrame:
    flags = {
        f"lacks_{column}": expr(condition)
        for column, condition in _MISSING_CONDITIONS.items()
    }
    return _compact_fill_dependents(
        tallies.where(" OR ".join(_MISSING_CONDITIONS.values())).withColumns(flags)
    )


def _aggregate_delivery(events: DataFrame, delivery_no: int) -> DataFrame:
    late_expr = "events" if delivery_no else "0L"
    return tally(events).selectExpr(
        "*", f"{late_expr} AS late_events", f"{delivery_no} AS delivery_no"
    )


def _compute_mode_counts(
    tallies: DataFrame, hot_users: HotKeys, sign: int = 1
) -> DataFrame:
    counts = count_action_votes(tallies, compute_user_fills(tallies, hot_users))
    return counts.withColumns(
        {column: sign * col(column) for column in ("count", "events")}
    )


def _compute_mode_count_deltas(
    old: DataFrame, new: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Return the change in mode counts when the `new` tallies replace the `old` ones."""
    return _compact_mode_counts(
        _compute_mode_counts(new, hot_users).unionByName(
            _compute_mode_counts(old, hot_users, -1)
        )
    )


def _make_delivery_tagger(delivery_no: int, name: str | None) -> Transform:
    """Return a transform setting `last_delivery` to `name` if `delivery_no` matches, else null."""
    last_delivery = when(col("delivery_no") == delivery_no, name).cast("string")
    return lambda summary: summary.withColumn("last_delivery", last_delivery)


def _impute_and_pack(
    tallies: DataFrame, profile: TallyProfile, medians: Lookup
) -> PackedRows:
    return profile.pack(
        impute_durations(tallies, medians), TIME_AGGREGATIONS | _LATE_AGGREGATIONS
    )


def _summarize(
    tallies: PackedRows, fill_lookup: Lookup, tag_delivery: Transform
) -> DataFrame:
    summary = tag_delivery(
        summarize_packed(impute_action_labels(tallies, fill_lookup), _LATE_AGGREGATIONS)
    )
    return summary.selectExpr(
        "* EXCEPT (delivery_no)", "late_events = action_count AS is_new"
    )


def write_initial_summary(store: Store, sessions: DataFrame) -> DataFrame:
    """Write a store's initial `summary` and the state needed for incremental updates."""
    if "summary" in store:
        raise ValueError(f"{store.location} already holds a summary")
    events = get_valid_events(sessions)
    row_count = sessions.count()
    _TALLIES.reserve(store, row_count)
    _ELAPSED_MEDIANS.reserve(store, row_count)

    def write_tallies() -> tuple[DataFrame, TallyProfile]:
        tallies = _TALLIES.write(store, _aggregate_delivery(events, 0))
        return tallies, TallyProfile.of(tallies)

    (tallies, profile), medians = run_concurrently(
        store.spark, write_tallies, lambda: _ELAPSED_MEDIANS.add(store, events)
    )

    def write_summary() -> DataFrame:
        packed = _impute_and_pack(tallies, profile, Lookup.over(medians, ["action"]))
        mode_counts = _MODE_COUNTS.write(
            store, count_action_votes(profile.kinds, compute_packed_user_fills(packed))
        )
        fills = _FILL_VALUES.write(store, action_fills(mode_counts, medians))
        fill_lookup = Lookup.over(fills, ["action"], demand="events")
        return SUMMARY.write(
            store, _summarize(packed, fill_lookup, _make_delivery_tagger(0, None))
        )

    return run_concurrently(
        store.spark,
        write_summary,
        lambda: _FILL_DEPENDENTS.write(store, _compute_fill_dependents(tallies)),
        lambda: _GAPS.write(store, _compute_gaps(tallies)),
    )[0]


def _update_mode_counts(
    store: Store, delivery_tallies: DataFrame
) -> tuple[DataFrame, Lookup, DataFrame]:
    """Apply the mode count deltas that result from a delivery's tallies.

    Returns the delivery's materialized tallies, its users, and all tallies for those users.
    """
    incoming, users = run_concurrently(
        store.spark,
        lambda: materialize(delivery_tallies),
        lambda: Lookup.build(
            delivery_tallies.select("user_id").distinct(), ["user_id"]
        ),
    )
    existing = materialize(users.join(_TALLIES.near(store, users.table), "left_semi"))
    combined = existing.unionByName(incoming)
    # User-level modes are keyed by (user, action), so counts for other pairs are unaffected.
    affected = materialize(existing.join(incoming, list(USER_ACTION_KEY), "left_semi"))
    updated = affected.unionByName(incoming)
    _MODE_COUNTS.append(
        store,
        _compute_mode_count_deltas(affected, updated, find_hot_users(updated)),
        _compact_mode_counts,
    )
    return incoming, users, combined


def _recompute_fill_values(
    store: Store, changed_tallies: DataFrame, medians: DataFrame
) -> Lookup:
    """Recompute fill values for the affected actions, flagging changed columns in `moved`."""
    actions = changed_tallies.select("action").distinct()
    mode_counts = _compact_mode_counts(
        _MODE_COUNTS.near(store, actions).join(actions, "action", "left_semi")
    )
    old = _FILL_VALUES.near(store, actions).select(
        "action", struct(*_MISSING_CONDITIONS).alias("old")
    )
    new = action_fills(mode_counts, medians.withColumn("timed", lit(True)))
    median = expr("if(timed, secs_elapsed, old.secs_elapsed)")
    merged = (
        new.join(old, "action", "left").withColumn("secs_elapsed", median).drop("timed")
    )
    change_flags = ", ".join(
        f"old IS NOT NULL AND NOT old.{c} <=> {c} AS {c}" for c in _MISSING_CONDITIONS
    )
    return Lookup.build(
        merged.selectExpr("* EXCEPT (old)", f"struct({change_flags}) AS moved"),
        ["action"],
    )


def _find_indirectly_affected_users(
    store: Store, fills: Lookup, direct_users: Lookup
) -> Lookup:
    """Find other users who depend on a changed fill. `relabelled` flags type or detail changes."""
    changed_fills = fills.where(
        " OR ".join(f"moved.{column}" for column in _MISSING_CONDITIONS)
    )
    conditions = {
        column: f"(moved.{column} AND lacks_{column})" for column in _MISSING_CONDITIONS
    }
    dependents = changed_fills.join(
        _FILL_DEPENDENTS.near(store, changed_fills.table), "inner", {"moved": "moved"}
    )
    affected_by_user = dependents.where(" OR ".join(conditions.values())).groupBy(
        "user_id"
    )
    mode_changed = expr(f"{conditions['action_type']} OR {conditions['action_detail']}")
    users = affected_by_user.agg(bool_or(mode_changed).alias("relabelled"))
    return Lookup.build(direct_users.join(users, "left_anti"), ["user_id"])


def _recompute_durations(
    summary: DataFrame, gaps: DataFrame, fill_lookup: Lookup
) -> DataFrame:
    """Recompute the summary's duration columns for users in `gaps`, using the current medians."""
    with_medians = fill_lookup.join(
        gaps.where("untimed > 0"), "inner", {"secs_elapsed": "median"}
    )
    imputed = with_medians.selectExpr("user_id", "untimed * median", "median", "median")
    durations = _aggregate_by_keys(
        gaps.select("user_id", *TIME_AGGREGATIONS).union(imputed),
        ["user_id"],
        TIME_AGGREGATIONS,
    )
    joined = summary.join(
        durations.toDF("user_id", *(f"new_{c}" for c in TIME_AGGREGATIONS)),
        "user_id",
        "left",
    )
    # Only duration is never null. The min and max can become null when a median no longer exists.
    updated = joined.withColumns(
        {c: nvl2("new_duration", f"new_{c}", c) for c in TIME_AGGREGATIONS}
    )
    return with_avg_duration(updated).select(*summary.columns)


def _recompute_summaries(
    store: Store,
    tallies: DataFrame,
    users: Lookup,
    indirect_users: Lookup,
    tag_delivery: Transform,
) -> None:
    """Rebuild summaries for `users` from their complete `tallies`, and update `indirect_users`."""
    count_exprs = (
        "count_if(relabelled) AS relabelled",
        "count_if(NOT relabelled) AS retimed",
    )
    store.facts["bystanders"] = affected_counts = (
        indirect_users.table.selectExpr(*count_exprs).first().asDict()
    )
    relabelled = indirect_users.where("relabelled")
    retimed = indirect_users.where("NOT relabelled")
    if affected_counts["relabelled"]:
        relabelled_tallies = relabelled.join(
            _TALLIES.near(store, relabelled.table), "left_semi"
        )
        tallies = tallies.unionByName(materialize(relabelled_tallies))
    actions = tallies.select("action")
    if affected_counts["retimed"]:
        gaps = retimed.join(_GAPS.near(store, retimed.table), "left_semi")
        actions = actions.union(gaps.select("action"))
    fill_lookup, profile = run_concurrently(
        store.spark,
        lambda: Lookup.over(
            _FILL_VALUES.near(store, actions), ["action"], demand="events"
        ),
        lambda: TallyProfile.of(tallies),
    )
    recomputed = _summarize(
        _impute_and_pack(tallies, profile, fill_lookup), fill_lookup, tag_delivery
    )

    def merge_summaries(summary: DataFrame) -> DataFrame:
        retained = users.join(summary, "left_anti")
        updates = recomputed
        if affected_counts["relabelled"]:
            retained = relabelled.join(retained, "left_anti")
            previous_deliveries = summary.selectExpr(
                "user_id", "last_delivery AS earlier"
            )
            joined = recomputed.join(
                relabelled.join(previous_deliveries, "left_semi"), "user_id", "left"
            )
            updates = joined.withColumn(
                "last_delivery", coalesce("last_delivery", "earlier")
            )
        if affected_counts["retimed"]:
            retained = _recompute_durations(retained, gaps, fill_lookup)
        return retained.unionByName(updates.drop("earlier"))

    SUMMARY.update(
        store,
        users.table.union(indirect_users.table.select("user_id")),
        merge_summaries,
    )


def set_revocable_deliveries(
    store: Store, num_deliveries: int = REVOCABLE_DELIVERIES
) -> None:
    """Set and commit how many of the latest deliveries stay revocable from now on.

    Compaction of their tallies is deferred, and each needs an extra scan to hash its events.
    """
    store.facts["revocable"] = num_deliveries
    if store.has_changes:
        store.commit()


def _record_delivery_digest(
    store: Store, name: str, delivery_no: int, events: DataFrame, cutoff: int
) -> None:
    """Record a revocable delivery's content hash, and expire receipts numbered up to `cutoff`."""
    receipts = {
        n: r for n, r in store.facts.get("receipts", {}).items() if r["number"] > cutoff
    }
    if delivery_no > cutoff:
        receipts[name] = {
            "number": delivery_no,
            "content": compute_content_hash(events.select(*SESSIONS.names)),
        }
    store.facts["receipts"] = receipts


def merge_delivery(store: Store, name: str, late_events: DataFrame) -> DataFrame | None:
    """Merge late events into the store, and return each `user_id` whose summary may have changed.

    Events have no ID and can legitimately repeat, so deduplication is per delivery, never per row:
    returns None if `name` was already merged. The `bystanders` fact records how many indirectly
    affected users were `relabelled` and how many were `retimed`.
    """
    if (delivery_no := _DELIVERY_LEDGER.enter(store, name)) is None:
        return None
    events = get_valid_events(late_events)
    cutoff = delivery_no - store.facts.get("revocable", 0)
    (incoming, direct_users, tallies), medians, _ = run_concurrently(
        store.spark,
        lambda: _update_mode_counts(store, _aggregate_delivery(events, delivery_no)),
        lambda: _ELAPSED_MEDIANS.add(store, events),
        lambda: _record_delivery_digest(store, name, delivery_no, events, cutoff),
    )
    fills = _recompute_fill_values(store, incoming, medians)
    indirect_users, *_ = run_concurrently(
        store.spark,
        lambda: _find_indirectly_affected_users(store, fills, direct_users),
        lambda: _FILL_VALUES.upsert(store, fills.table.drop("moved")),
        lambda: _TALLIES.append(
            store, incoming, partial(_compact_tallies, through=cutoff)
        ),
        lambda: _GAPS.append(store, _compute_gaps(incoming), _compact_gaps),
    )
    run_concurrently(
        store.spark,
        lambda: _recompute_summaries(
            store,
            tallies,
            direct_users,
            indirect_users,
            _make_delivery_tagger(delivery_no, name),
        ),
        lambda: _FILL_DEPENDENTS.append(
            store, _compute_fill_dependents(incoming), _compact_fill_dependents
        ),
    )
    return direct_users.table.union(indirect_users.table.select("user_id"))


def apply_delivery(store: Store, name: str, late_events: DataFrame) -> bool:
    """Run `merge_delivery` and commit. Returns False if `name` was already applied.

    The merge starts from the store's last commit, so it is safe to retry after a failure.
    """
    store.reload()
    with scratch_scope(store.spark):
        if merge_delivery(store, name, late_events) is None:
            return False
    store.commit()
    return True


def _require_same_events(stored: DataFrame, provided: DataFrame) -> None:
    """Raise ValueError unless two tally tables match, allowing for rounding in summed durations."""
    exact_columns = [column for column in provided.columns if column != "duration"]
    tolerance = "1e-9 * events * greatest(abs(min_duration), abs(max_duration), 0)"
    is_match = expr(
        f"count(*) = 2 AND max(duration) <= min(duration) + {tolerance} AS agree"
    )
    compared = (
        stored.select(*provided.columns)
        .union(provided)
        .groupBy(*exact_columns)
        .agg(is_match)
    )
    if mismatch := compared.where("NOT agree").first():
        raise ValueError(
            f"the events of user {mismatch.user_id!r} are not those in the summary"
        )


def _remove_events(
    store: Store,
    users: Lookup,
    user_tallies: DataFrame,
    should_remove: Column,
    events: DataFrame,
) -> DataFrame:
    """Remove `events` from the store, and return the users whose summary may have changed.

    `user_tallies` holds all tallies for `users`, and `should_remove` selects those of `events`.
    """
    removed = user_tallies.where(should_remove)
    remaining = user_tallies.where(~should_remove)
    affected_keys = Lookup.build(
        removed.select(*USER_ACTION_KEY).distinct(), USER_ACTION_KEY
    )
    affected = materialize(affected_keys.join(user_tallies, "left_semi"))
    affected_remaining = affected.where(~should_remove)
    deltas = _compute_mode_count_deltas(
        affected, affected_remaining, find_hot_users(affected)
    )

    def replace_rows(table: BucketedTable, keys: Lookup, rows: DataFrame) -> None:
        table.update(
            store, keys.table, lambda old: keys.join(old, "left_anti").unionByName(rows)
        )

    medians, *_ = run_concurrently(
        store.spark,
        lambda: _ELAPSED_MEDIANS.remove(store, events),
        lambda: _MODE_COUNTS.append(store, deltas, _compact_mode_counts),
        lambda: replace_rows(_TALLIES, users, remaining),
        lambda: replace_rows(_GAPS, users, _compute_gaps(remaining)),
        lambda: replace_rows(
            _FILL_DEPENDENTS,
            affected_keys,
            _compute_fill_dependents(affected_remaining),
        ),
    )
    fills = _recompute_fill_values(store, removed, medians)
    actions = removed.select("action").distinct()

    def replace_fills(old: DataFrame) -> DataFrame:
        # An action with no remaining events has no new fill values, so drop its stale ones too.
        return old.join(actions, "action", "left_anti").unionByName(
            fills.table.drop("moved")
        )

    deliveries = _DELIVERY_LEDGER.entries(store).toDF("delivery_no", "last_delivery")
    indirect_users, delivery_names, _ = run_concurrently(
        store.spark,
        lambda: _find_indirectly_affected_users(store, fills, users),
        lambda: Lookup.build(deliveries, ["delivery_no"]),
        lambda: _FILL_VALUES.update(store, actions, replace_fills),
    )
    _recompute_summaries(store, remaining, users, indirect_users, delivery_names.join)
    return users.table.union(indirect_users.table.select("user_id"))


def withdraw_users(store: Store, user_events: DataFrame) -> DataFrame | None:
    """Remove users and all their contributions. Returns the users whose summary may have changed.

    `user_events` must contain all their events, including late ones, because `seconds` is keyed by
    action, not by user. Events that do not match a user's tallies are rejected before any write.
    Unknown users are ignored, and the result is None if all are unknown. A later delivery can add
    a removed user again as new. Superseded directories still contain the removed rows.
    """
    events = get_valid_events(user_events)
    provided = materialize(tally(events))
    requested_users = Lookup.build(provided.select("user_id").distinct(), ["user_id"])
    stored = materialize(
        _compact_tallies(
            requested_users.join(
                _TALLIES.near(store, requested_users.table), "left_semi"
            )
        )
    )
    if stored.isEmpty():
        return None
    users = Lookup.build(stored.select("user_id").distinct(), ["user_id"])
    _require_same_events(stored, users.join(provided, "left_semi"))
    return _remove_events(
        store, users, stored, lit(True), users.join(events, "left_semi")
    )


def revoke_delivery(
    store: Store, name: str, late_events: DataFrame
) -> DataFrame | None:
    """Roll back one delivery, keeping later ones. Returns the users whose summary may have changed.

    `late_events` must match the events merged under `name`, in any order. Mismatched events and
    deliveries outside the `set_revocable_deliveries` window are rejected before any write. Events
    of users withdrawn since the merge are already removed. The name stays in the ledger, so resends
    are skipped and a corrected delivery needs a new name. Returns None if already revoked.
    """
    if (receipt := store.facts.get("receipts", {}).get(name)) is None:
        raise ValueError(
            f"{name!r} is not among the revocable deliveries of {store.location}"
        )
    if receipt.get("revoked"):
        return None
    events = get_valid_events(late_events)
    if compute_content_hash(events.select(*SESSIONS.names)) != receipt["content"]:
        raise ValueError(f"these are not the events that were merged as {name!r}")
    delivery_users = Lookup.build(events.select("user_id").distinct(), ["user_id"])
    stored = materialize(
        delivery_users.join(_TALLIES.near(store, delivery_users.table), "left_semi")
    )
    should_remove = col("delivery_no") == receipt["number"]
    users = Lookup.build(
        stored.where(should_remove).select("user_id").distinct(), ["user_id"]
    )
    user_tallies, events_to_remove = (
        users.join(df, "left_semi") for df in (stored, events)
    )
    changed_users = _remove_events(
        store, users, user_tallies, should_remove, events_to_remove
    )
    receipt["revoked"] = True
    return changed_users


def iter_first_arrivals(deliveries: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield each delivery's name and the events from its first arrival, in arrival order."""
    first_arrivals = deliveries.groupBy("delivery").agg(
        F.min("arrival_no").alias("arrival_no")
    )
    delivery_names = Lookup.build(
        first_arrivals.select("arrival_no", "delivery"), ["delivery"]
    )
    for arrival_no, name in sorted(delivery_names.fetch("names of the deliveries")):
        events = deliveries.where(
            (col("arrival_no") == arrival_no) & (col("delivery") == name)
        )
        yield name, events.select(*SESSIONS.names)


def compute_content_hash(events: DataFrame) -> str:
    """Return a hash of the rows that is independent of row order and file layout."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hashes = xxhash64(*events.columns, *map(isnull, events.columns))
    count, digest = events.agg(F.count("*"), F.sum(hashes.cast("decimal(28)"))).first()
    return f"{count}:{digest}"


def open_summary_store(
    spark: SparkSession, data_dir: str, location: str | None
) -> Store:
    """Open the summary store at `location`, initializing it from the session log if empty."""
    store = Store(spark, location)
    if "summary" not in store:
        write_initial_summary(store, read_table(spark, data_dir, "sessions"))
        store.commit()
    return store


def refresh_session_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Idempotently merge the late events in `data_dir` into the stored summary.

    The delivery is identified by the name `delivery` if given, otherwise by its content hash. An
    empty `output` is first initialized from the session log. `late_events` counts a user's events
    from deliveries, and `is_new` flags users who have only late events.
    """
    store = open_summary_store(spark, data_dir, output)
    late_events = read_table(spark, data_dir, "late_sessions")
    apply_delivery(store, delivery or compute_content_hash(late_events), late_events)
    return store.read("summary").drop("last_delivery")


def refresh_many_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    revocable: int | None = None,
) -> DataFrame:
    """Merge the named deliveries in `data_dir` into the stored summary, in arrival order.

    Deliveries are deduplicated by name, within and across runs, keeping the first arrival. Each is
    committed before the next. `last_delivery` is the latest delivery that contains the user.
    `revocable` sets how many of the latest deliveries `withdraw_delivery` can roll back.
    """
    store = open_summary_store(spark, data_dir, output)
    if revocable is not None:
        set_revocable_deliveries(store, revocable)
    for name, events in iter_first_arrivals(
        read_table(spark, data_dir, "session_deliveries")
    ):
        apply_delivery(store, name, events)
    return store.read("summary")


def _find_most_untimed_delivery(deliveries: DataFrame) -> str | None:
    """Return the delivery whose first arrival has the highest rate of missing `secs_elapsed`."""
    null_rate = expr("count_if(secs_elapsed IS NULL) / count(*) AS untimed")
    arrivals = (
        replace_nan_with_null(deliveries)
        .groupBy("delivery", "arrival_no")
        .agg(null_rate)
    )
    first_arrivals = arrivals.groupBy("delivery").agg(
        min_by("untimed", "arrival_no").alias("untimed")
    )
    worst = first_arrivals.orderBy(desc("untimed"), "delivery").first()
    return worst and worst.delivery


def withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Roll back one faulty delivery from the stored summary, keeping later deliveries.

    Deliveries in `data_dir` that are not yet in `output` are first merged as revocable. `delivery`
    defaults to the one with the highest rate of missing `secs_elapsed`, with ties broken by name.
    The result equals a full recompute over the session log and the remaining deliveries.
    """
    store = Store(spark, output)
    deliveries = read_table(spark, data_dir, "session_deliveries")
    revocable = store.facts.get("revocable", REVOCABLE_DELIVERIES)
    refresh_many_deliveries(spark, data_dir, store.location, revocable)
    store.reload()
    faulty_name = (
        _find_most_untimed_delivery(deliveries) if delivery is None else str(delivery)
    )
    if faulty_name is not None:
        events_by_name = dict(
            iter_first_arrivals(deliveries.where(col("delivery") == faulty_name))
        )
        if not events_by_name:
            raise ValueError(f"{data_dir} holds no delivery called {faulty_name!r}")
        with scratch_scope(spark):
            if (
                revoke_delivery(store, faulty_name, events_by_name[faulty_name])
                is not None
            ):
                store.commit()
    return store.read("summary")


def withdraw_automated_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    times_mean: float = 50,
) -> DataFrame:
    """Remove accounts with at least `times_mean` times the mean event count from the summary.

    These accounts skew the modes and medians used for imputation, so other users' summaries change
    too. `output` must be empty or contain a summary of only the session log in `data_dir`.
    """
    store = open_summary_store(spark, data_dir, output)
    sessions = read_table(spark, data_dir, "sessions")
    with scratch_scope(spark):
        counts = materialize(count_events_per_user(sessions))
        threshold = times_mean * counts.agg(avg("action_count")).scalar()
        bot_users = counts.where(col("action_count") >= threshold).selectExpr(
            "id AS user_id"
        )
        bot_events = Lookup.build(bot_users, ["user_id"]).join(sessions, "left_semi")
        if withdraw_users(store, bot_events) is not None:
            store.commit()
    return store.read("summary").select("user_id", *SUMMARY_COLUMNS)
