"""Binding an intermediate value once inside a Column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    The cleaners refer to an intermediate (a trimmed text, a number token, a
    parsed instant) many times. Writing the intermediate out at every use
    multiplies the expression tree with each layer of cleaning, and analysing
    and optimising that tree then costs far more than running it. Binding it
    keeps the tree linear in the number of steps.
    """
    return F.transform(F.array(value), body)[0]
