"""Column helpers shared by the operators that run on SQL functions alone."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = r"[ \t-\r]+"
_NOT_ALNUM = r"[\x00-/:-`{-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for each row even when ``body`` has lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def white_space_words(text: Column) -> Column:
    """Words between ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITE), "")


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NOT_ALNUM), "")


def windows(items: Column, width: int | Column, each: Callable[[Column], Column]) -> Column:
    """``each`` of the start (from 1) of every run of ``width`` items; an empty array when there are fewer."""
    last = F.size(items) - width + 1
    return F.transform(F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")), each)


def broadcast_up_to(stored: DataFrame, max_rows: int) -> DataFrame:
    """A stored table marked for broadcast if it has few enough rows; else as it is, for a shuffled join."""
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


#: Keys with a larger share of all rows are joined by broadcast; so they are fewer than its inverse.
HOT_SHARE = 0.001


def join_hot_keys(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """Inner join of two stored tables; ``keyed`` has one row for each key and ``n``, its number of ``rows``.

    Keys with many rows are sent to every executor, so all rows of such a key never meet in one task. The
    others are joined as usual.
    """
    hot = F.col("n") > HOT_SHARE * rows.count()
    few = F.broadcast(keyed.where(hot).drop("n"))
    rest = rows.join(F.broadcast(keyed.where(hot).select(key)), key, "left_anti").join(keyed.where(~hot).drop("n"), key)
    return rows.join(few, key).unionByName(rest)


def kept_rows(docs: DataFrame, used: list[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``keep`` keeps of their columns ``used``.

    The whole rows travel along as one column, so no input column can meet one of the filter's own.
    """
    return keep(docs.select(*used, F.struct("*").alias("_row"))).select("_row.*")
