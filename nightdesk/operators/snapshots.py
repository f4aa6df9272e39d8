"""Snapshot handling for the wire feed.

A snapshot is a complete table of cumulative counts; a new one replaces the
old.  Rows repeated within a snapshot are exact copies, so a row is identified
by ``(snapshot_at, id)``.  Nothing is ever added across snapshots or levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = ["raceid", "level", "reportingunitid"]


def _keep(wire: DataFrame, columns: list[str] | None, keys: list[str]) -> DataFrame:
    """Project to ``columns`` (always with the row keys), so only those columns are read."""
    if columns is None:
        return wire
    return wire.select(*keys, *[c for c in columns if c not in keys])


def distinct_rows(wire: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every snapshot with its repeated rows kept once, optionally projected to ``columns``.

    Repeats are exact copies, so removing identical rows is the same as
    keeping one row per ``(snapshot_at, id)``, also after a projection that
    keeps both keys.  It plans as a hash aggregate, where keeping the first
    row of each key would need a sort.
    """
    return _keep(wire, columns, ["snapshot_at", "id"]).distinct()


def latest_snapshot(wire: DataFrame, version: str = "snapshot_at") -> DataFrame:
    """Rows of the newest snapshot only (repeats not yet removed).

    The newest time comes from a scalar subquery, so only one column is
    scanned to find it and the filter is applied as rows are read.
    """
    newest = wire.select(F.max(version)).scalar()
    return wire.where(F.col(version) == newest)


def latest_rows(wire: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest snapshot with one row per id, optionally projected to ``columns`` (plus id)."""
    return _keep(latest_snapshot(wire), columns, ["id"]).distinct()


def latest_unit_rows(wire: DataFrame, unit: list[str] | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """The newest snapshot, one row per id, hash-partitioned by reporting unit.

    Repeats are exact copies and share their unit, so removing them inside
    the unit partitioning lets the later per-unit windows and aggregates
    reuse the same shuffle.
    """
    unit = unit or UNIT
    return _keep(latest_snapshot(wire), columns, ["id", *unit]).repartition(*unit).distinct()


def version_sequence(df: DataFrame, version: str) -> DataFrame:
    """Distinct versions with their predecessor and successor.

    The result has one row per version (snapshot or fetch round), a few per
    hour of an election night, so ordering it in one partition is cheap; it
    is joined back by broadcast.
    """
    w = Window.orderBy(version)
    return (
        df.select(version)
        .distinct()
        .select(
            version,
            F.lag(version).over(w).alias("prev_version"),
            F.lead(version).over(w).alias("next_version"),
        )
    )


def same(a: Column, b: Column) -> Column:
    """Null-safe equality."""
    return a.eqNullSafe(b)


def keyed_changes(df: DataFrame, version: str, keys: list[str], values: list[str],
                  versions: DataFrame | None = None) -> DataFrame:
    """Compare consecutive versions by key.

    ``df`` must hold at most one row per ``(version, *keys)``.  The result has
    one row per key and later version for keys that were added, removed or
    whose values differ (nulls equal), with ``change``, the preceding version
    (``prev_version``) and the old and new values.

    One shuffle by key and one pass over it: each row emits its own change
    (added or changed, against the key's previous row) and, when the key is
    missing from the next version, the removal.  A key's history is one row
    per version, so no window holds a large group.  ``versions`` may be given
    as a small frame of every version (a one-column scan of the source);
    otherwise it is derived from ``df``.
    """
    seq = version_sequence(versions if versions is not None else df, version)
    w = Window.partitionBy(*keys).orderBy(version)
    cur = df.select(
        version,
        *keys,
        *values,
        F.lag(version).over(w).alias("_key_prev"),
        F.lead(version).over(w).alias("_key_next"),
        *[F.lag(v).over(w).alias(f"_old_{v}") for v in values],
    ).join(F.broadcast(seq), version)
    in_prev = same(F.col("_key_prev"), F.col("prev_version")) & F.col("prev_version").isNotNull()
    differs = F.lit(False)
    for v in values:
        differs = differs | ~same(F.col(v), F.col(f"_old_{v}"))
    own = F.when(F.col("prev_version").isNull(), F.lit(None)).when(~in_prev, F.lit("added")).when(
        differs, F.lit("changed"))
    gone = F.col("next_version").isNotNull() & ~same(F.col("_key_next"), F.col("next_version"))
    record = [
        ("change", "string"),
        ("at", df.schema[version].dataType.simpleString()),
        ("prev", df.schema[version].dataType.simpleString()),
        *[(f"old_{v}", df.schema[v].dataType.simpleString()) for v in values],
        *[(f"new_{v}", df.schema[v].dataType.simpleString()) for v in values],
    ]

    def struct(change, at, prev, old, new):
        fields = [change.alias("change"), at.alias("at"), prev.alias("prev")]
        fields += [o.alias(f"old_{v}") for v, o in zip(values, old)]
        fields += [n.alias(f"new_{v}") for v, n in zip(values, new)]
        return F.struct(*fields)

    nulls = [F.lit(None).cast(t) for _, t in record[3 + len(values):]]
    own_rec = struct(
        own, F.col(version), F.col("prev_version"),
        [F.when(in_prev, F.col(f"_old_{v}")) for v in values], [F.col(v) for v in values],
    )
    gone_rec = struct(F.lit("removed"), F.col("next_version"), F.col(version), [F.col(v) for v in values], nulls)
    events = F.filter(
        F.array(F.when(own.isNotNull(), own_rec), F.when(gone, gone_rec)), lambda e: e.isNotNull()
    )
    exploded = cur.select(*keys, F.explode(events).alias("_e"))
    return exploded.select(
        F.col("_e.at").alias(version),
        F.col("_e.prev").alias("prev_version"),
        *keys,
        F.col("_e.change").alias("change"),
        *[F.col(f"_e.old_{v}").alias(f"old_{v}") for v in values],
        *[F.col(f"_e.new_{v}").alias(f"new_{v}") for v in values],
    )


def running_totals(df: DataFrame, version: str, keys: list[str], by: list[str], measures: list[str],
                   versions: DataFrame) -> DataFrame:
    """Totals of long ``measures`` for each group ``by``, at every version in which one of them changes.

    Only rows that changed between versions are followed: the old row is taken
    back and the new one added, and a total is the running sum of both.  A row
    that moves to another group leaves the one and joins the other.  Beside
    each total, ``<measure>_change`` tells how much it gained or lost.  Groups
    start from zero; a group whose rows are gone falls back to it.

    ``df`` must hold at most one row per ``(version, *keys, *by)``; null
    measures count as 0.  ``versions`` has every version, those without rows
    in ``df`` included.  Changes are summed before the window, which holds
    one row for each version of a group.
    """
    changes = keyed_changes(df, version, [*keys, *by], measures, versions=versions)
    begun = df.where(F.col(version) == versions.select(F.min(version)).scalar())
    zero = F.lit(0)
    moved = begun.select(version, *by, *[F.coalesce(m, zero).alias(m) for m in measures]).union(changes.select(
        version, *by, *[(F.coalesce(f"new_{m}", zero) - F.coalesce(f"old_{m}", zero)).alias(m) for m in measures]))
    sums = moved.groupBy(version, *by).agg(*[F.sum(m).alias(f"{m}_change") for m in measures])
    group = Window.partitionBy(*by).orderBy(version)
    return sums.where(" or ".join(f"`{m}_change` <> 0" for m in measures)).select(
        "*", *[F.sum(f"{m}_change").over(group).alias(m) for m in measures])
