"""Landing change records into current tables.

A change topic delivers whole-row images of a keyed record. The current table keeps, per key,
the record that sorts last by the ordering columns (offset, then journal sequence, then arrival
time). The winner is picked with one grouped ``max`` over a struct that leads with the ordering
columns and carries every other column after them, so:

* the choice is deterministic even for ties (exact copies are identical structs),
* partial aggregation runs map-side, so a key with many records shuffles one row per task,
* landing the same records again, in any order or split, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.snapshots import Store

HEADER_KEYS = ("branch_id", "order_id")
LINE_KEYS = ("branch_id", "order_id", "line_no")
PICK_KEYS = ("company", "warehouse", "branch_id", "order_id", "picker")
CHANGE_ORDER = ("kafka_offset", "journal_seq", "received_at")
PICK_ORDER = ("kafka_offset", "received_at")
MESSAGE_KEYS = ("kafka_partition", "kafka_offset")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the record with the greatest ``order`` tuple, all its columns kept.

    Null key parts group together (a null picker is a key value of its own). ``extra_aggs`` are
    computed over all records of the key in the same aggregation.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.expr("max(struct(" + ", ".join(_q(c) for c in (*order, *rest)) + "))")
    agg = df.groupBy(*keys).agg(packed.alias("_win"), *extra_aggs)
    extra_names = [c for c in agg.columns if c not in keys and c != "_win"]
    unpacked = {c: _q(c) for c in keys}
    unpacked.update({c: f"_win.{_q(c)} AS {_q(c)}" for c in (*order, *rest)})
    return agg.selectExpr(*[unpacked[c] for c in df.columns], *[_q(c) for c in extra_names])


def _q(name: str) -> str:
    """A column name quoted for SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def upsert_latest(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Merge change records into a current table: the latest record per key replaces the row."""
    return latest_per_key(target.unionByName(changes), keys, order)


def split_null_keys(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split records into those with every required key part and dead letters lacking one.

    Dead letters keep all their columns plus a ``reason`` naming the first missing field.
    """
    missing = None
    for c in required:
        missing = F.when(F.col(c).isNull(), F.lit(f"null {c}")) if missing is None \
            else missing.when(F.col(c).isNull(), F.lit(f"null {c}"))
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.filter(~any_null), df.filter(any_null).withColumn("reason", missing)


def land_changes(changes: DataFrame, keys: Sequence[str], required: Sequence[str],
                 order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Current table and dead-letter table from one batch (or the whole log) of change records."""
    good, bad = split_null_keys(changes, required)
    return latest_per_key(good, keys, order), bad


def land_order_headers(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current headers and dead letters from header change records."""
    return land_changes(headers, HEADER_KEYS, HEADER_KEYS, CHANGE_ORDER)


def land_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current lines and dead letters from line change records."""
    return land_changes(lines, LINE_KEYS, LINE_KEYS, CHANGE_ORDER)


def land_pick_headers(picks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current pick headers and dead letters from pick-header change records."""
    cols = ["company", "warehouse", "branch_id", "order_id", "picker", "printed_at",
            "kafka_offset", "received_at"]
    return land_changes(picks.select(*cols), PICK_KEYS, HEADER_KEYS, PICK_ORDER)


def blank_to_null(c: Column) -> Column:
    """Text without white space at its ends; null if nothing is left."""
    t = F.trim(c, F.lit(" \t\n\x0b\f\r"))
    return F.when(t != "", t)


def load_routes(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route lookup: trimmed codes, blanks as nulls, last revision per (branch, ship method).

    Returns the lookup and the bad rows (null branch or ship method). Codes keep their case.
    """
    cleaned = routes.select(
        "branch_id",
        blank_to_null(F.col("ship_method")).alias("ship_method"),
        blank_to_null(F.col("route_type")).alias("route_type"),
        blank_to_null(F.col("route_name")).alias("route_name"),
        "route_id", "change_seq")
    bad = cleaned.filter(F.col("branch_id").isNull() | F.col("ship_method").isNull())
    good = cleaned.filter(F.col("branch_id").isNotNull() & F.col("ship_method").isNotNull())
    current = latest_per_key(good, ("branch_id", "ship_method"), ("change_seq", "route_id"))
    return current.select("branch_id", "ship_method", "route_type", "route_name", "route_id",
                          "change_seq"), bad


def current_rules(rules: DataFrame) -> DataFrame:
    """Latest revision of each order type's limits (rows tied on the time are identical)."""
    return latest_per_key(rules, ("order_type",), ("updated_at",)).select(
        "order_type", "pick_sla_minutes", "stage_sla_minutes", "stage_complete_sla_minutes",
        "pack_sla_minutes", "ship_sla_minutes", "rules", "updated_at")


def first_rules(rules: DataFrame) -> DataFrame:
    """First revision of each order type's limits."""
    rest = [c for c in rules.columns if c not in ("order_type", "updated_at")]
    return rules.groupBy("order_type").agg(F.min(F.struct("updated_at", *rest)).alias("_first")).select("order_type", "_first.*")


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Add only rows whose key is not yet in ``target``; among new rows of one key keep the
    one with the smallest ``order`` tuple. Null key parts match nulls."""
    cond = [target[k].eqNullSafe(rows[k]) for k in keys]
    fresh = rows.join(target, cond, "left_anti")
    rest = [c for c in fresh.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in (*order, *rest)])
    first = fresh.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col("_first")[c].alias(c) for c in (*order, *rest)]).select(*rows.columns)
    return target.unionByName(first.select(*target.columns))


def delete_keys(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not among ``doomed`` keys."""
    return target.join(doomed.select(*keys).distinct(), list(keys), "left_anti")


def merge_columns(df: DataFrame, keys: Sequence[str], update_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge records per key: the columns in ``update_cols`` take the values of the record with the
    greatest ``order`` tuple, every other column keeps the values of the record with the least.

    Both picks are a ``min``/``max`` over structs led by the ordering columns in one aggregation
    with map-side partial aggregation, so the result does not depend on record order and a key
    with many records ships one partial row per task. The ordering columns are not returned.
    """
    keep = [c for c in df.columns if c not in keys and c not in order and c not in update_cols]
    first = F.struct(*[F.col(c) for c in (*order, *keep)])
    last = F.struct(*[F.col(c) for c in (*order, *update_cols)])
    agg = df.groupBy(*keys).agg(F.min(first).alias("_first"), F.max(last).alias("_last"))
    cols = {c: F.col(c) for c in keys}
    cols.update({c: F.col(f"_first.{c}") for c in keep})
    cols.update({c: F.col(f"_last.{c}") for c in update_cols})
    return agg.select(*[cols[c].alias(c) for c in df.columns if c not in order])


def rules_with_overrides(rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """Current limits per order type after applying override rows (same columns as the rules
    table); an override wins when its ``updated_at`` is later, as any newer revision does."""
    return current_rules(rules.unionByName(overrides.select(*rules.columns)))


def land_into_table(store: Store, name: str, changes: DataFrame, keys: Sequence[str], required: Sequence[str],
                    order: Sequence[str], version: int | None = None) -> DataFrame:
    """Upsert a batch of change records into the stored current table ``name``.

    Only the buckets that the batch's keys fall into are merged (latest record per key wins) and written;
    all others keep their files. Records lacking a key part go to ``<name>_dead_letters``, each once. Both tables
    become visible together. Landing the same records again changes no row. Returns the new current table.
    """
    good, bad = split_null_keys(changes, required)
    change = store.change(version)
    change.upsert(name, good, keys, lambda stored, new: upsert_latest(stored, new, keys, order))
    change.upsert(f"{name}_dead_letters", bad, MESSAGE_KEYS, lambda stored, new: stored.unionByName(new).distinct(), buckets=1)
    change.publish()
    return store.read(name)
