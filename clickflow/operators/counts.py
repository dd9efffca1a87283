"""Frequency encoding: how often a click's IP was seen, overall and by hour.

Six counts are attached to every click.  ``ip_count``, ``ip_day_hour`` and
``ip_hour_channel`` count rows; ``ip_hour_os``, ``ip_hour_app`` and
``ip_hour_device`` count rows with a non-null channel, so they can be 0.
Only ``ip_day_hour`` includes the weekday: the others pool the same hour of
every day.  A click with a null part in a count's key gets a null count.

Plans (``strategy``):

* ``"apart"``, the default: clicks of ordinary IPs are shuffled once, by IP, and counted by
  windows.  An IP that alone exceeds half a task's share of the rows, or ``ROWS_PER_TASK`` (a carrier gateway can hold a tenth of
  all clicks) is counted apart: its clicks are pre-aggregated to small count tables, which are
  joined to them, and never meet in one task.  A first pass over the ``ip`` column finds these IPs.
* ``"join"``: one aggregate and one left join per count, directly on the
  clicks; simple, but shuffles the click rows once per count.
* ``"window"``: the windows alone.  Every row of an IP lands in a single task, so use it
  only when no IP is hot, as within a micro-batch.
* ``"single"``: the windows in one task, without a shuffle; for as few rows as one micro-batch holds.
* ``"placed"``: the windows where the rows are, for input already dealt by its scope.

The default plan reads the clicks up to three times; save them first if they are costly to compute.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.calendar import SUNDAY_FIRST, add_calendar
from clickflow.session import shuffle_partitions
from clickflow.sources.parquet import saved


ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class CountSpec:
    name: str
    keys: tuple[str, ...]
    non_null: str | None = None   # count only rows where this column is set


COUNT_SPECS: tuple[CountSpec, ...] = (
    CountSpec("ip_count", ("ip",)),
    CountSpec("ip_day_hour", ("ip", "day_of_week", "hour")),
    CountSpec("ip_hour_channel", ("ip", "hour", "channel")),
    CountSpec("ip_hour_os", ("ip", "hour", "os"), non_null="channel"),
    CountSpec("ip_hour_app", ("ip", "hour", "app"), non_null="channel"),
    CountSpec("ip_hour_device", ("ip", "hour", "device"), non_null="channel"),
)

SPEC_BY_NAME = {s.name: s for s in COUNT_SPECS}


def _counted_columns(specs, scope) -> list[str]:
    return list(dict.fromkeys([*scope, *(k for s in specs for k in (*s.keys, s.non_null) if k)]))


def _keys_present(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_count(df: DataFrame, spec: CountSpec, scope: tuple[str, ...] = ()) -> DataFrame:
    """The count table of one spec: one row per distinct key, a null being a value.

    ``df`` must already carry ``day_of_week`` and ``hour`` when the key needs them.
    """
    measure = F.count(F.col(spec.non_null)) if spec.non_null else F.count(F.lit(1))
    return df.groupBy(*scope, *spec.keys).agg(measure.alias(spec.name))


def join_counts(df: DataFrame, counts: DataFrame, keys: list[str] | tuple[str, ...],
                scope: tuple[str, ...] = (), null_safe: bool = False) -> DataFrame:
    """Many-to-one left join of a count table onto clicks.

    Key parts are matched with plain equality, so a click with a null key part
    never matches the count table's null group and gets a null count; scope
    columns (a batch or split label) match null-safely.  Every click is kept.
    ``null_safe`` matches null key parts too, for callers that null such
    counts themselves.
    """
    measure = [c for c in counts.columns if c not in set(keys) | set(scope)]
    right = counts.select(*[F.col(k).alias(f"_r_{k}") for k in (*scope, *keys)], *measure)
    cond = None
    for k in scope:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}")
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in (*scope, *keys)])


def busy_ips(clicks: DataFrame, rows: int | None = None) -> list[int]:
    """IPs with more rows than half a task's even share, or than ``ROWS_PER_TASK``.

    There are fewer than two of them per shuffle partition, or one per ``ROWS_PER_TASK`` rows.
    """
    rows = clicks.count() if rows is None else rows
    share = min(rows / shuffle_partitions(clicks.sparkSession) / 2, ROWS_PER_TASK)
    return [r.ip for r in clicks.where("ip is not null").groupBy("ip").count().where(F.col("count") > share).collect()]


def count_table(clicks: DataFrame, specs=COUNT_SPECS, scope: tuple[str, ...] = ()) -> DataFrame:
    """All counts of ``clicks`` in one table: the count's name, the IP, the other parts of its key and the rows.

    Clicks are pre-aggregated where they are read.  Tables of different clicks add up (see ``added_up``).
    """
    entries = [F.struct(F.lit(s.name).alias("count_name"), *(
        (F.col(k) if k else F.lit(None)).cast("bigint").alias(f"key_{i}") for i, k in enumerate(_other_keys(s))),
        _counted(s).alias("rows")) for s in specs]
    return added_up(clicks.select(*scope, "ip", F.inline(F.array(*entries))))


def added_up(counts: DataFrame, sums: tuple[str, ...] = ("rows",)) -> DataFrame:
    return counts.groupBy(*(c for c in counts.columns if c not in sums)).agg(*(F.sum(c).alias(c) for c in sums))


def _other_keys(spec) -> list[str | None]:
    return ([k for k in spec.keys if k != "ip"] + [None, None])[:2]


def _dealt_by_ip(rows: DataFrame, scope: tuple[str, ...], size: int) -> DataFrame:
    """Rows by IP; of a large input in so many partitions that a task's share, and its memory, stays the same."""
    by = [F.col(c) for c in (*scope, "ip")]
    if size <= ROWS_PER_TASK:
        return rows.repartition(*by)
    return rows.repartition(max(shuffle_partitions(rows.sparkSession), -(-size // ROWS_PER_TASK)), *by)


def _apart_plan(df, specs, scope, over=None, known=None):
    population = df if over is None else over
    size = population.count()
    busy = busy_ips(population, size)
    is_busy = F.col("ip").isin(busy) if busy else F.lit(False)
    apart = F.col("ip").isNull() | is_busy
    ordinary = _window_plan(df.where(~apart), specs, scope, None if over is None else over.where(~apart),
                            None if known is None else known.where(~apart), deal=partial(_dealt_by_ip, scope=scope, size=size))
    rest = df.where(apart)
    if busy:
        counts = count_table(population.where(is_busy), specs, scope)
        tables = saved(counts if known is None else added_up(counts.unionByName(known.where(is_busy))), "busy-counts")
        for s in specs:
            table = tables.where(F.col("count_name") == s.name).select(
                *scope, "ip", *(F.col(f"key_{i}").alias(k) for i, k in enumerate(_other_keys(s)) if k), F.col("rows").alias(s.name))
            rest = join_counts(rest, table, s.keys, scope)
    else:
        rest = rest.withColumns({s.name: F.lit(None).cast("bigint") for s in specs})
    return ordinary.unionByName(rest)


def _join_plan(df, specs, scope, over=None, known=None):
    if known is not None:
        raise ValueError("the join plan doesn't add to known counts")
    population = df if over is None else over
    out = df
    for s in specs:
        out = join_counts(out, group_count(population, s, scope), s.keys, scope)
    return out


def _counted(spec) -> Column:
    """1 for a row that counts, else 0."""
    return F.col(spec.non_null).isNotNull().cast("bigint") if spec.non_null else F.lit(1).cast("bigint")


@cache
def _window_counts(specs: tuple[CountSpec, ...], scope: tuple[str, ...]) -> dict[str, Column]:
    # The shortest key last: any order by ip serves it.
    return {s.name: F.sum(f"_{s.name}").over(Window.partitionBy(*scope, *s.keys)) for s in sorted(specs, key=lambda s: -len(s.keys))}


@cache
def _where_keys_present(specs: tuple[CountSpec, ...]) -> dict[str, Column]:
    return {s.name: F.when(_keys_present(s.keys), F.col(s.name)).cast("bigint") for s in specs}


def _single_plan(df, specs, scope, over=None, known=None):
    return _window_plan(df, specs, scope, over, known, deal=lambda rows: rows.coalesce(1))


def _placed_plan(df, specs, scope, over=None, known=None):
    return _window_plan(df, specs, scope, over, known, deal=lambda rows: rows)


def _window_plan(df, specs, scope, over=None, known=None, deal=None):
    # Rows that only count for others come along: those of ``over`` weigh 1 where those of ``df`` then weigh 0,
    # and a row of ``known`` weighs, for its own count, as many clicks as it stands for.
    weights = {f"_{s.name}": _counted(s) for s in specs}
    rows = df.withColumns({"_kept": F.lit(True), **({w: F.lit(0) for w in weights} if over is not None else weights)})
    if over is not None:
        rows = rows.unionByName(over.select(*_counted_columns(specs, scope), *(c.alias(w) for w, c in weights.items())), allowMissingColumns=True)
    if known is not None:
        parts = {}
        for s in specs:
            for i, k in enumerate(_other_keys(s)):
                if k:
                    parts.setdefault(k, []).append(F.when(F.col("count_name") == s.name, F.col(f"key_{i}")))
        rows = rows.unionByName(known.select(
            *scope, "ip", *(F.coalesce(*p).cast("int").alias(k) for k, p in parts.items()),
            *(F.when(F.col("count_name") == s.name, F.col("rows")).otherwise(0).alias(f"_{s.name}") for s in specs)), allowMissingColumns=True)
    out = deal(rows) if deal else rows.repartition(*[F.col(c) for c in (*scope, "ip")])
    for name, count in _window_counts(tuple(specs), tuple(scope)).items():
        out = out.withColumn(name, count)
    return out.where("_kept").select(*df.columns, *(s.name for s in specs))


def count_features(df: DataFrame, scope: tuple[str, ...] | list[str] = (), strategy: str = "apart",
                   specs: tuple[CountSpec, ...] = COUNT_SPECS, time_col: str = "click_time",
                   weekday: str = SUNDAY_FIRST,
                   over: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """Attach ``day_of_week``, ``hour`` and the count features to every click.

    Counts are taken over all rows of ``df`` (or of ``over``, when given)
    that share the ``scope`` values (none: the whole input;
    ``("batch_seq",)``: each micro-batch; ``("split",)``: each split).
    Repeated rows stay separate and each one counts.  The row count of ``df``
    is unchanged and every input column passes through.  ``over`` lets a few
    rows (say, a test range) get counts over a whole log without featurizing
    the whole log.  ``known`` is a ``count_table`` of other clicks, say of earlier
    days, which are counted too.
    """
    scope = tuple(scope)
    if "day_of_week" not in df.columns or "hour" not in df.columns:
        df = add_calendar(df, time_col, weekday)
    if over is not None and ("day_of_week" not in over.columns or "hour" not in over.columns):
        over = add_calendar(over, time_col, weekday)
    plans = {"apart": _apart_plan, "join": _join_plan, "window": _window_plan, "single": _single_plan,
             "placed": _placed_plan}
    if strategy not in plans:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {sorted(plans)}")
    out = plans[strategy](df, specs, scope, over, known)
    return out.withColumns(_where_keys_present(tuple(specs)))
