"""Exponentially weighted averages as block-anchored running sums.

The average of a team's history before row t is

    EMA_t = sum_i q^(t-1-i) x_i / sum_i q^(t-1-i) [x_i not null],
    q = 1 - 2 / (span + 1),

over earlier rows i of the team's population.  A null x adds nothing but
still ages older values.  This is the normalised (``adjust=True``) form, not
the recursion ``a*x + (1-a)*prev``.

Spark has no exponential window function.  A single running sum of
x * q^-r would overflow after a few thousand rows, so rows are cut into
blocks of B rows, with B at least the horizon K where q^K drops below
double precision.  For row j at offset o in block b:

    N_j = q^o * sum_{i in b, i<=j} (1/q)^(o_i) x_i       (running sum in b)
        + q^(o+1) * G_(b-1)                               (previous block)

where G is a block's total scaled to its last row.  Blocks older than b-1
weigh less than q^B and vanish in double precision.  All sums are plain
window aggregates (running or whole-partition frames), so the cost per row
is constant, independent of K.

The state *including* row j is kept only where x_j is not null; the value
before a later row t is the latest such state before t, because rows in
between scale numerator and denominator alike.  ``carry_before`` performs
that shift, and it also hands the state on to rows outside the population
(for example unplayed fixtures).

Blocks follow each other in row order, so sorting a partition by block and row
serves the sums in a block as well as those over earlier blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def decay(span: float) -> float:
    """Per-row decay factor q for a span."""
    if span < 1:
        raise ValueError("span must be at least 1")
    return 1.0 - 2.0 / (span + 1.0)


def horizon(span: float, tol: float = 1e-17) -> int:
    """Rows K after which older weights fall below ``tol``."""
    q = decay(span)
    if q <= 0.0:
        return 1
    return int(math.ceil(math.log(tol) / math.log(q))) + 1


def _block_size(spans: Sequence[float]) -> int:
    size = max(horizon(s) for s in spans)
    for s in spans:
        q = decay(s)
        if q > 0.0 and size * math.log(1.0 / q) > 600.0:
            raise ValueError("spans too far apart to share one block size")
    return size


def add_ema_states(
    df: DataFrame,
    columns: Mapping[str, tuple[str, float]],
    partition: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add, per output name, the average of ``x`` through the current row.

    ``columns`` maps an output column to ``(input column, span)``.
    ``partition``/``order`` define the population (for example one team's
    matches in kickoff order).  The state is null where x is null.
    """
    df = _with_states(df, columns, partition, order, F.lit(True))
    return df.drop(*[c for c in df.columns if c.startswith("__ema_")])


def add_emas_before(
    df: DataFrame,
    columns: Mapping[str, tuple[str, float]],
    partition: Sequence[str],
    order: Sequence[str],
    member: Column,
) -> DataFrame:
    """Add, per output name, the average of ``x`` over the earlier rows of a partition that are members.

    Only members age the history; x is null on all other rows, which get the
    average too.
    """
    df = _with_states(df, columns, partition, order, member)
    df = df.withColumns({out: carry_before(out, partition, ["__ema_b", *order]) for out in columns})
    return df.drop(*[c for c in df.columns if c.startswith("__ema_")])


def _with_states(df: DataFrame, columns: Mapping[str, tuple[str, float]], partition: Sequence[str],
                 order: Sequence[str], member: Column) -> DataFrame:
    """The averages through each member row, with the number of its block in ``__ema_b``."""
    spans = [float(s) for _, s in columns.values()]
    size = _block_size(spans)
    so_far = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("__ema_r", F.count_if(member).over(so_far) - 1)
    df = df.withColumns({
        "__ema_b": F.floor(F.col("__ema_r") / size),
        "__ema_o": (F.col("__ema_r") % size).cast("double"),
    })
    block = Window.partitionBy(*partition, "__ema_b").orderBy(*order)
    running = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    o = F.col("__ema_o")

    sums: dict[str, Column] = {}
    for j, (out, (src, span)) in enumerate(columns.items()):
        q = decay(span)
        x = F.col(src).cast("double")
        seen = F.when(x.isNotNull(), 1.0).otherwise(0.0)
        if q == 0.0:
            continue
        rise = F.pow(F.lit(1.0 / q), o)
        to_end = F.pow(F.lit(q), F.lit(size - 1.0) - o)
        sums[f"__ema_pn{j}"] = F.sum(F.coalesce(x, F.lit(0.0)) * rise).over(running)
        sums[f"__ema_pd{j}"] = F.sum(seen * rise).over(running)
        sums[f"__ema_gn{j}"] = F.sum(F.coalesce(x, F.lit(0.0)) * to_end).over(whole)
        sums[f"__ema_gd{j}"] = F.sum(seen * to_end).over(whole)
    df = df.withColumns(sums)

    prev = Window.partitionBy(*partition).orderBy("__ema_b", *order).rowsBetween(Window.unboundedPreceding, -1)
    last_row = o == size - 1
    carried = {}
    for j in range(len(columns)):
        if f"__ema_gn{j}" not in sums:
            continue
        for part in ("n", "d"):
            g = F.when(last_row, F.col(f"__ema_g{part}{j}"))
            carried[f"__ema_c{part}{j}"] = F.coalesce(
                F.last(g, ignorenulls=True).over(prev), F.lit(0.0))
    df = df.withColumns(carried)

    outs = {}
    for j, (out, (src, span)) in enumerate(columns.items()):
        q = decay(span)
        x = F.col(src)
        if q == 0.0:
            outs[out] = x.cast("double")
            continue
        scale, older = F.pow(F.lit(q), o), F.pow(F.lit(q), o + 1.0)
        num = scale * F.col(f"__ema_pn{j}") + older * F.col(f"__ema_cn{j}")
        den = scale * F.col(f"__ema_pd{j}") + older * F.col(f"__ema_cd{j}")
        outs[out] = F.when(x.isNotNull(), num / den)
    return df.withColumns(outs).drop(*sums, *carried)


def carry_before(state: str | Column, partition: Sequence[str], order: Sequence[str]) -> Column:
    """Latest non-null ``state`` strictly before the current row."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    col = F.col(state) if isinstance(state, str) else state
    return F.last(col, ignorenulls=True).over(w)
