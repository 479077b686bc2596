"""Apply operator edits (ship additions and threshold changes) to the ship register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.cells import finite_or_null, null_as_false, lookup, strip
from keelson.operators.joins import salted_join
from keelson.scratch import materialize
from keelson.sources.store import Store

# Default type for ships added without one, and the default speed-loss threshold for each type.
DEFAULT_SHIP_TYPE = "W1"
DEFAULT_THRESHOLD_PCT = {"W1": 8.0, "W2": 7.0}

ADD, SET_THRESHOLD = "add", "set_threshold"

REGISTER = "register"
ACCEPTED_EDITS = "accepted_edits"
REFUSED_EDITS = "refused_edits"


def default_threshold(ship_type: Column) -> Column:
    """Return the default speed-loss threshold for a ship type."""
    return lookup(
        ship_type, DEFAULT_THRESHOLD_PCT, DEFAULT_THRESHOLD_PCT[DEFAULT_SHIP_TYPE]
    )


def validate_edits(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Add `ship_id`, `limit_pct` and a rejection `reason` (null if accepted) to each edit.

    Ships are never deleted, so edits can be validated against each ship's earliest addition without replaying them.
    """
    normalized = edits.withColumns(
        {
            "ship_id": F.nullif(F.upper(strip(F.col("ship_name"))), F.lit("")),
            "limit_pct": F.nullif(finite_or_null(F.col("threshold_pct")), F.lit(0.0)),
        }
    )
    kind = F.col("edit_kind")
    order_key = _edit_order_key()
    added_at = F.col("_added_at")
    additions = (
        normalized.filter(kind == ADD)
        .groupBy("ship_id")
        .agg(F.min(order_key).alias("_added_at"))
    )
    registered = register.select("ship_id", F.lit(True).alias("_is_registered"))
    is_present = null_as_false(F.col("_is_registered") | (added_at < order_key))
    reason = (
        F.when(~kind.isin(ADD, SET_THRESHOLD), "unknown_kind")
        .when(F.isnull("ship_id"), "no_name")
        .when((kind == ADD) & is_present, "already_present")
        .when((kind == SET_THRESHOLD) & ~is_present, "unknown_ship")
        .when((kind == SET_THRESHOLD) & F.isnull("limit_pct"), "no_limit")
    )
    joined = salted_join(
        normalized,
        additions.join(registered, "ship_id", "full"),
        ["ship_id"],
        "edit_id",
        "left",
    )
    return joined.select(*normalized.columns, reason.alias("reason"))


def apply_edits(register: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the register with the edits accepted by `validate_edits` upserted."""
    added_type = F.when(
        F.col("edit_kind") == ADD, F.coalesce("ship_type", F.lit(DEFAULT_SHIP_TYPE))
    )
    changes = accepted.groupBy("ship_id").agg(
        F.max(added_type).alias("_added_type"),
        F.max_by(F.struct("edit_id", "limit_pct"), _edit_order_key()).alias("_last"),
    )
    is_added = F.isnotnull("_added_type")
    starting_threshold = F.when(
        is_added, default_threshold(F.col("_added_type"))
    ).otherwise(F.col("threshold_pct"))
    updated = {
        "ship_type": F.coalesce("_added_type", "ship_type"),
        "threshold_pct": F.coalesce("_last.limit_pct", starting_threshold),
        "is_new": is_added | F.col("is_new"),
        "last_edit_id": F.coalesce("_last.edit_id", "last_edit_id"),
    }
    return (
        register.join(changes, "ship_id", "full")
        .withColumns(updated)
        .select(*register.columns)
    )


def merge_edits(ships: DataFrame, edits: DataFrame, store: Store) -> None:
    """Merge unprocessed edits into the stored register, initializing it from `ships` on the first run."""
    if store.has(REGISTER):
        register = store.read(REGISTER)
        processed_ids = (
            store.read(ACCEPTED_EDITS)
            .select("edit_id")
            .union(store.read(REFUSED_EDITS).select("edit_id"))
        )
        edits = edits.join(processed_ids, "edit_id", "anti")
    else:
        register = ships.withColumns(
            {"is_new": F.lit(False), "last_edit_id": F.lit(None).cast("bigint")}
        )
    validated = materialize(validate_edits(register, edits))
    accepted = validated.filter(F.isnull("reason")).drop("reason")
    with store.commit() as commit:
        commit.replace(REGISTER, apply_edits(register, accepted))
        commit.append(ACCEPTED_EDITS, accepted)
        commit.append(REFUSED_EDITS, validated.filter(F.isnotnull("reason")))


def _edit_order_key() -> Column:
    return F.struct("edited_at", "edit_id")
