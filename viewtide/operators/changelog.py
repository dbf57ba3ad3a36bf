"""Changelogs and tables: from a log of keyed changes to current rows, and back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, isnull, max_by, struct, unix_micros, when

from viewtide.operators.ordered import OrderedGroups, last_of
from viewtide.sources.workspace import materialize

DELETED = "is_delete"


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """The whole row that is greatest in ``order`` for each key. Works on streams in update mode.

    Each task keeps one row per key before the shuffle, so a hot key costs no more than another.
    """
    values = struct(*[name for name in rows.columns if name not in keys])
    latest = rows.groupBy(*keys).agg(max_by(values, struct(*order)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def project_values(
    changes: DataFrame, fields: Sequence[str], value: str = "profile"
) -> DataFrame:
    """Narrow a changelog's value to some of its fields. A null value becomes ``is_delete``."""
    kept = [name for name in changes.columns if name != value]
    return changes.select(
        *kept, *[f"{value}.{field}" for field in fields], isnull(value).alias(DELETED)
    )


def to_table(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The current rows of a changelog: each key's last change, unless that is a delete."""
    return latest_by_key(changes, keys, order).filter(~col(DELETED)).drop(DELETED)


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The changes that turn one keyed table into another.

    Rows come with an ``action`` of insert, update or delete, and their new values (null for a
    delete). Null equals null, in keys and in values.
    """
    values = struct(*[name for name in new.columns if name not in keys])
    sides = old.select(*keys, values.alias("_old")).unionByName(
        new.select(*keys, values.alias("_new")), allowMissingColumns=True
    )
    paired = sides.groupBy(*keys).agg(
        *[first(side, True).alias(side) for side in ("_old", "_new")]
    )
    action = (
        when(isnull("_old"), "insert")
        .when(isnull("_new"), "delete")
        .otherwise("update")
    )
    changed = paired.filter(~col("_old").eqNullSafe(col("_new")))
    return changed.select(*keys, "_new.*", action.alias("action")).select(
        *new.columns, "action"
    )


def validity_intervals(
    changes: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """The stretches of time ``[valid_from, valid_to)`` in which a key's ``fields`` stay the same.

    Of several changes at one ``ts`` the greatest ``log_offset`` counts. A delete ends a stretch
    and opens none; the last stretch has a null ``valid_to``.
    """
    states = changes.select(
        key, "ts", "log_offset", struct(DELETED, *fields).alias("state")
    )
    states = materialize(latest_by_key(states, [key, "ts"], ["log_offset"]))
    starts = materialize(
        OrderedGroups(states, [key], ["ts"])
        .preceding({"previous": last_of(col("state"))})
        .filter(~col("state").eqNullSafe(col("previous")))
        .select(
            key,
            col("ts").alias("valid_from"),
            "state.*",
            (-unix_micros("ts")).alias("backwards"),
        )
    )
    stretches = OrderedGroups(starts, [key], ["backwards"]).preceding(
        {"valid_to": last_of(col("valid_from"))}
    )
    return stretches.filter(~col(DELETED)).select(
        key, "valid_from", "valid_to", *fields
    )
