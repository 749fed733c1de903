"""What became of every landed file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.session import shared_dir


def audit_files(files: DataFrame, readable: Column, lines: DataFrame, loaded: DataFrame, key: list[str]) -> DataFrame:
    """One row for each of ``files`` (``path``, ``trading_date``, ``content``), whatever its state.

    ``readable`` tells whether a file can be opened and holds what is to be loaded. ``lines`` are the
    parsed lines of the files with their ``reject_reason`` and their file's date. The status is UNDATED,
    UNREADABLE, EMPTY or READ; only READ files have counts: their lines, the refused ones, and the
    distinct keys of the accepted ones that ``loaded`` lacks (``new_keys``) or has
    (``known_keys``). NULL parts of a key are equal.
    """
    shared_dir(files.sparkSession)
    refused = F.col("reject_reason").isNotNull()
    # Parsing is the costly step, so one pass over the lines leaves a row for each accepted key of a file and one
    # for its refused lines. A filter on the reject reason would repeat the parsing of every field it looks at.
    keys = (lines.where(F.col("trading_date").isNotNull())
            .groupBy("path", refused.alias("_refused"), *(F.when(~refused, F.col(k)).alias(k) for k in key))
            .agg(F.count("*").alias("_lines")))
    dates = files.select("trading_date").distinct()
    known = (loaded.join(dates, "trading_date", "left_semi").select(*(F.col(k).alias(f"_{k}") for k in key))
             .distinct().withColumn("_known", F.lit(1)))
    same = ~F.col("_refused")
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    # One row for each file with lines, used twice below.
    counts = keys.join(known, same, "left").groupBy("path").agg(
        F.sum("_lines").alias("lines"), F.sum(F.when(F.col("_refused"), F.col("_lines"))).alias("refused"),
        F.count_if(~F.col("_refused") & F.col("_known").isNull()).alias("new_keys"),
        F.count("_known").alias("known_keys")).checkpoint()
    # Only files without lines are opened again to tell empty ones from damaged ones.
    silent = files.join(counts, "path", "left_anti").select("path", readable.alias("readable"))
    status = (F.when(F.col("trading_date").isNull(), "UNDATED").when(F.col("lines") > 0, "READ")
              .when(F.col("readable"), "EMPTY").otherwise("UNREADABLE"))
    return (files.select("path", "trading_date").join(counts, "path", "left").join(silent, "path", "left")
            .select("path", "trading_date", status.alias("status"),
                    *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("lines", "refused", "new_keys", "known_keys"))))
