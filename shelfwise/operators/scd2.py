"""Type 2 slowly changing history built from full-row extract images.

An extract log holds, for every extract run (``extracted_at``), the row images
that run saw. The history keeps one version per stretch of unchanged *checked*
columns: a key's first image opens a version, and a later image opens a new one
only when a checked column differs from the open version (NULL against a value
counts as a difference). Unchecked columns keep the opening image's values.

All forms are Spark jobs partitioned by the entity key:

* :func:`snapshot_versions` replays a whole log at once with ``lag``/``lead``
  windows over each key's images (one shuffle on the key);
* :func:`snapshot_apply` applies newer runs to a stored history, touching only
  the open versions of keys that appear in the new runs;
* :func:`advance_open_versions` needs no closed versions, for streams.

Folding :func:`snapshot_apply` over runs gives the same rows as the bulk form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import OPEN_END, ts_lit, version_id

VERSION_COLUMNS = ("scd_id", "scd_updated_at", "valid_from", "valid_to")


def opening_images(
    images: DataFrame,
    key: str,
    checked: Sequence[str],
    columns: Sequence[str],
    run_column: str = "extracted_at",
) -> DataFrame:
    """The images that open a version: each key's first, and those that differ from the one before.

    Images of one key at one run are identical and count once: copies sort next
    to each other, and one that follows its like opens no version. So the log
    is shuffled once, on the key. Opening images, joined by any others of the
    same log, give the same result again.
    """
    w = Window.partitionBy(key).orderBy(F.col(run_column))
    first = F.row_number().over(w) == 1
    changed = F.lit(False)
    for c in checked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    once = images.select(*columns, run_column)
    return once.withColumn("_opens", first | changed).where("_opens").drop("_opens")


def snapshot_versions(
    images: DataFrame,
    key: str,
    checked: Sequence[str],
    columns: Sequence[str],
    run_column: str = "extracted_at",
) -> DataFrame:
    """All versions of every key from a log of extract images; a version ends where the next one opens."""
    versions = opening_images(images, key, checked, columns, run_column)
    wv = Window.partitionBy(key).orderBy(F.col(run_column))
    return versions.select(
        *columns,
        version_id(F.col(key), F.col(run_column)).alias("scd_id"),
        F.col(run_column).alias("scd_updated_at"),
        F.col(run_column).alias("valid_from"),
        F.lead(run_column).over(wv).alias("valid_to"),
    )


def snapshot_apply(
    history: DataFrame | None,
    images: DataFrame,
    key: str,
    checked: Sequence[str],
    columns: Sequence[str],
    mark: dt.datetime | None,
    run_column: str = "extracted_at",
) -> DataFrame:
    """Apply extract runs newer than the stored history to that history.

    ``mark`` is the last run applied to the history, None before the first. It
    can't be read off the versions, since a run without changes opens none. Runs
    at or before it are rejected: a replayed run is a no-op, and an older one
    can't become the current state. Closed versions and open versions of keys absent from the new
    runs pass through untouched; each touched key's open version is re-derived
    together with its new images, so its ``scd_id`` and ``valid_from`` stay.
    """
    if history is None:
        return snapshot_versions(images, key, checked, columns, run_column)
    fresh = images if mark is None else images.where(F.col(run_column) > ts_lit(mark))
    touched = fresh.select(key).distinct()
    is_open = F.col("valid_to").isNull()
    open_touched = history.where(is_open).join(touched, key, "left_semi")
    untouched = history.where(~is_open).unionByName(
        history.where(is_open).join(touched, key, "left_anti")
    )
    carried = open_touched.select(*columns, F.col("valid_from").alias(run_column))
    redone = snapshot_versions(
        carried.unionByName(fresh.select(*columns, run_column)), key, checked, columns, run_column
    )
    return untouched.select(*redone.columns).unionByName(redone)


def advance_open_versions(
    opened: DataFrame,
    images: DataFrame,
    key: str,
    checked: Sequence[str],
    columns: Sequence[str],
    run_column: str = "extracted_at",
) -> DataFrame:
    """The open versions of all keys moved on by newer images: those that get closed, and those open afterwards.

    ``opened`` holds ``columns``, ``valid_from`` and ``last_run``, the last run
    applied to the key, and so does the result. Images of runs at or before a
    key's last run are rejected, so keys may be at different runs. The open
    versions and the images are shuffled once, on the key.
    """
    of_key = Window.partitionBy(key)
    held = opened.select(*columns, F.col("valid_from").alias(run_column), "last_run")
    fresh = images.select(*columns, run_column, F.lit(None).cast("timestamp_ntz").alias("last_run"))
    rows = held.unionByName(fresh).withColumn("_applied", F.max("last_run").over(of_key))
    newer = F.col("last_run").isNotNull() | F.col("_applied").isNull() | (F.col(run_column) > F.col("_applied"))
    rows = rows.where(newer).withColumn("last_run", F.greatest("_applied", F.max(run_column).over(of_key)))
    return snapshot_versions(rows, key, checked, [*columns, "last_run"], run_column)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only: the current state of every key."""
    return history.where(F.col("valid_to").isNull())


def version_intervals(history: DataFrame) -> DataFrame:
    """Every version with a closed interval end and an open-version flag.

    Open versions end at 9999-12-31 23:59:59 and are flagged 1.
    """
    return history.withColumns(
        {
            "valid_to_ts": F.coalesce(F.col("valid_to"), ts_lit(OPEN_END)),
            "is_current_status": F.when(F.col("valid_to").isNull(), 1).otherwise(0).cast("int"),
        }
    )


def valid_at(history: DataFrame, instant) -> DataFrame:
    """The version of every key valid at ``instant`` (half-open intervals)."""
    t = instant if isinstance(instant, Column) else ts_lit(instant)
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
