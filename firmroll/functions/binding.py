"""Helpers that prevent Catalyst from inlining and re-evaluating intermediate expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark interprets the body instead of using codegen. This suits rarely taken branches, which
    could otherwise push the generated code past the JVM's compilation size limit.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def once(value: Column) -> Column:
    """Wrap ``value`` in a pushdown barrier so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the expressions it references, and
    every inner join adds such a filter for nulls. A generator blocks this pushdown, but limits
    each ``select`` to one such column.
    """
    return F.explode_outer(F.array(value))


def record(**members: Column | str | int | None) -> Column:
    """Build a struct from the given columns and literal values."""
    return F.struct(*(F.lit(value).alias(name) for name, value in members.items()))
