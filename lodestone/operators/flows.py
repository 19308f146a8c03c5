"""Phone traffic records: validation, per-phone totals, ordering and quantiles.

A record line is tab-separated: phone first, then any number of middle fields, and always upload then
download bytes as the last two fields. Totals are a partial-then-final ``groupBy(phone)``, so a phone
that sends a large share of all lines costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.parse import strict_long
from lodestone.functions.split import split_tokens
from lodestone.operators.positions import with_position
from lodestone.sources.lines import quarantine, valid_once

QUANTILES = (0.5, 0.9, 0.99, 0.999)
REASONS = ("too_few_fields", "bad_up", "bad_down")


def classify_flow_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when valid).

    Reasons, first failing check wins: 'too_few_fields' (under 3 fields), 'bad_up' (second-to-last
    field not an integer), 'bad_down' (last field not an integer).
    """
    fields = split_tokens("line", "\t")
    parsed = lines.select(
        "*",
        fields.alias("_f"),
    ).select(
        *lines.columns,
        F.size("_f").alias("_n"),
        F.try_element_at("_f", F.lit(1)).alias("phone"),
        F.when(F.size("_f") >= 6, F.get("_f", F.lit(3))).alias("host"),
        F.when(F.size("_f") >= 7, F.get("_f", F.lit(4))).alias("category"),
        strict_long(F.try_element_at("_f", F.lit(-2))).alias("up_flow"),
        strict_long(F.try_element_at("_f", F.lit(-1))).alias("down_flow"),
    )
    reason = (
        F.when(F.col("_n") < 3, F.lit("too_few_fields"))
        .when(F.col("up_flow").isNull(), F.lit("bad_up"))
        .when(F.col("down_flow").isNull(), F.lit("bad_down"))
    )
    return parsed.withColumn("reason", reason).drop("_n")


def valid_flows(lines: DataFrame, with_time: bool = True) -> DataFrame:
    """``(file_path, line_no, phone, up_flow, down_flow, logged_at)``, one row per valid line.

    Copies of a line are removed after parsing and projection, so the shuffle carries numbers, not
    the raw text; each line is parsed once (see ``sources.lines.valid_once``).
    """
    cols = ["file_path", "line_no", "phone", "up_flow", "down_flow"]
    if with_time and "logged_at" in lines.columns:
        cols.append("logged_at")
    return valid_once(classify_flow_lines(lines), cols, REASONS)


def invalid_flows(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, reason)``, one row per line that fails validation."""
    return quarantine(classify_flow_lines(lines))


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """``(phone, hour, up_flow, down_flow)``: traffic per phone and UTC hour of ``logged_at``, in any session time zone."""
    start = F.unix_micros("logged_at") - F.pmod(F.unix_micros("logged_at"), F.lit(3_600_000_000))
    return flows.groupBy("phone", F.timestamp_micros(start).alias("hour")).agg(
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
    )


def site_traffic(lines: DataFrame) -> DataFrame:
    """``(level, category, host, n_phones, up_flow, down_flow)``: traffic per site, per category and in all.

    Levels are 'host', 'category' and 'all'. Traffic is first summed per site and phone, so the subtotals and the
    distinct phones come from far fewer rows than there are lines.
    """
    columns = ["file_path", "line_no", "phone", "host", "category", "up_flow", "down_flow"]
    totals = [F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")]
    by_phone = valid_once(classify_flow_lines(lines), columns, REASONS).groupBy("category", "host", "phone").agg(*totals)
    levels = by_phone.groupingSets([["category", "host"], ["category"], []], "category", "host").agg(
        F.grouping_id().alias("_id"), F.count_distinct("phone").alias("n_phones"), *totals
    )
    level = F.when(F.col("_id") == 0, "host").when(F.col("_id") == 1, "category").otherwise("all")
    return levels.where("up_flow IS NOT NULL").select(level.alias("level"), "category", "host", "n_phones", "up_flow", "down_flow")


def flow_totals(flows: DataFrame) -> DataFrame:
    """``(phone, up_flow, down_flow, total_flow)`` summed as 64-bit integers."""
    return (
        flows.groupBy("phone")
        .agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def sort_by_total(totals: DataFrame) -> DataFrame:
    """Add ``pos``: position by total_flow descending, then phone ascending. Totals are read as given."""
    return with_position(totals, [F.col("total_flow").desc(), F.col("phone").asc()])


def top_by_total(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phones with most traffic with ``rank`` 1..k (distributed top-k, then a k-row window)."""
    from pyspark.sql import Window

    top = totals.orderBy(F.col("total_flow").desc(), F.col("phone").asc()).limit(k)
    order = Window.orderBy(F.col("total_flow").desc(), F.col("phone").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def total_quantiles(totals: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """``(q, value)``: approximate quantiles of total_flow (rank error about 1/accuracy of phones)."""
    qs = [float(q) for q in quantiles]
    values = F.percentile_approx("total_flow", qs, accuracy)
    return totals.agg(values.alias("_v")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value")))
        .alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.value").cast("bigint").alias("value"))
