"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside the JVM
and whole-stage code generation.  Division and casts use the ``try_``
variants: a zero divisor or an unreadable value becomes null instead of an
error (sessions run with ANSI mode) or an infinity.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double; null when either side is null or ``b`` is 0."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def finite(x: str | Column) -> Column:
    """``x`` unless it is NaN or infinite, in which case null."""
    c = col(x)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def series_window(key: str | list[str] = "symbol", order: str = "date") -> WindowSpec:
    """Rows of one series in time order."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def whole_series(key: str | list[str] = "symbol") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def everything(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rolling(agg: Callable[[Column], Column], x: str | Column, n: int, w: WindowSpec) -> Column:
    """``agg`` over an ``n``-row trailing window, defined only when the window
    holds ``n`` rows that are all non-null (pandas' ``rolling(n)`` rule)."""
    frame = trailing(w, n)
    return F.when(F.count(col(x)).over(frame) == n, agg(col(x)).over(frame))


def rolling_adaptive(agg: Callable[[Column], Column], x: str | Column, n: int, w: WindowSpec,
                     size: Column, position: Column) -> Column:
    """Like :func:`rolling` with the window shortened to ``min(n, size)``.

    ``size`` is the series length and ``position`` the 0-based row index.  A
    series shorter than ``n`` has a full window only on its last row, where it
    covers the whole series, so static window frames express it exactly.
    """
    whole = everything(w)
    short = F.when((position == size - 1) & (F.count(col(x)).over(whole) == size), agg(col(x)).over(whole))
    return F.when(size >= n, rolling(agg, x, n, w)).otherwise(short)


def fill_forward_backward(x: str | Column, w: WindowSpec, default=0) -> Column:
    """Forward fill, then backward fill, then ``default``, within the window's
    partition.

    The backward fill only matters before the first non-null value, where it
    equals the series' first non-null value, so a whole-partition ``first``
    replaces a quadratic current-to-end frame.
    """
    c = col(x)
    ffill = F.last(c, ignorenulls=True).over(running(w))
    first_value = F.first(c, ignorenulls=True).over(everything(w))
    return F.coalesce(ffill, first_value, F.lit(default))


def ewma_block(spans: list[float], tol: float = 1e-17) -> int:
    """Block length for :func:`add_ewmas`: long enough that weights older than
    one block are below ``tol``, short enough that ``r ** -block`` stays finite."""
    need = max(math.ceil(math.log(tol) / math.log(1.0 - 2.0 / (s + 1.0))) for s in spans)
    fastest = min(1.0 - 2.0 / (s + 1.0) for s in spans)
    if fastest <= 0 or need * -math.log(fastest) > 600:
        raise ValueError("spans too far apart for one block; call add_ewmas per span")
    return max(need, 1)



def spread(df, *keys: str):
    """Hash-partition ``df`` by ``keys`` into the session's shuffle partition
    count.

    Used before CPU-heavy per-key work (window pipelines, grouped model
    fitting): adaptive execution sizes partitions by shuffled bytes and would
    otherwise merge a small but compute-heavy input into a few tasks.  An
    explicit partition count is kept as is, and the downstream windows and
    grouped functions reuse this partitioning without another exchange.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
