"""Phone traffic jobs over the ``flow_records`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import flows as FL
from lodestone.plans.sqltext import TAB, int_sql, split_sql
from lodestone.sources.delimited import read_delimited
from lodestone.sources.sinks import write_delimited
from lodestone.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_records")


def parse_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the valid lines: ``(file_path, line_no, phone, up_flow, down_flow, logged_at)``."""
    return FL.valid_flows(_lines(spark, tables_dir))


def flow_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing validation with the first reason: ``(file_path, line_no, line, reason)``."""
    return FL.invalid_flows(_lines(spark, tables_dir))


def phone_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone upload, download and combined traffic."""
    flows = FL.valid_flows(_lines(spark, tables_dir), with_time=False)
    return FL.flow_totals(flows)


def flow_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload and download traffic per phone and hour; lines without a log time form a row with a null hour."""
    return FL.hourly_traffic(FL.valid_flows(_lines(spark, tables_dir)))


def site_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and phones per site and category, with subtotals and a grand total."""
    return FL.site_traffic(_lines(spark, tables_dir))


def sort_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals with ``pos`` by total traffic, largest first."""
    return FL.sort_by_total(phone_flow_totals(spark, tables_dir))


def top_phones_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten phones with the most total traffic, ranked."""
    return FL.top_by_total(phone_flow_totals(spark, tables_dir), 10)


def approx_phone_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of per-phone total traffic."""
    return FL.total_quantiles(phone_flow_totals(spark, tables_dir))


# Writers -----------------------------------------------------------------------------------------


def write_parsed_flows(spark: SparkSession, tables_dir: str, records_dir: str, quarantine_dir: str) -> None:
    """Write typed records as a Parquet table and invalid lines (with reason) to a quarantine table.

    Lines are parsed once; the parsed rows are kept (memory, spilling to disk) for the two writes.
    """
    classified = FL.classify_flow_lines(_lines(spark, tables_dir)).persist()
    try:
        (
            classified.where(F.col("reason").isNull())
            .select("file_path", "line_no", "phone", "up_flow", "down_flow", "logged_at")
            .distinct()
            .write.mode("errorifexists")
            .parquet(records_dir)
        )
        (
            classified.where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "line", "reason")
            .distinct()
            .write.mode("errorifexists")
            .parquet(quarantine_dir)
        )
    finally:
        classified.unpersist()


def write_flow_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``phone<TAB>up<TAB>down<TAB>total`` lines."""
    write_delimited(phone_flow_totals(spark, tables_dir), out_dir, ["phone", "up_flow", "down_flow", "total_flow"])


TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, total_flow bigint"


def read_flow_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read ``phone<TAB>up<TAB>down<TAB>total`` text; a missing or bad number fails the job."""
    return read_delimited(spark, path, "\t", TOTALS_SCHEMA, line_sep="\n")


def write_sorted_flow_totals(spark: SparkSession, totals_dir: str, out_dir: str) -> None:
    """Read totals text and write it ordered by total descending, then phone."""
    ranked = FL.sort_by_total(read_flow_totals(spark, totals_dir))
    write_delimited(ranked.orderBy("pos"), out_dir, ["phone", "up_flow", "down_flow", "total_flow"])


_FLOW_FIELDS = f"""
with lines as (select distinct file_path, line_no, line, logged_at from flow_records),
s as (select *, {split_sql('line', TAB)} as f from lines),
p as (
  select file_path, line_no, line, logged_at, len(f) as n, f[1] as phone,
         {int_sql('f[len(f) - 1]')} as up_flow, {int_sql('f[len(f)]')} as down_flow
  from s
),
c as (
  select *, case when n < 3 then 'too_few_fields' when up_flow is null then 'bad_up'
                 when down_flow is null then 'bad_down' end as reason
  from p
)
"""

PARSE_FLOW_RECORDS_SQL = _FLOW_FIELDS + """
select file_path, line_no, phone, up_flow, down_flow, logged_at from c where reason is null
"""

FLOW_INVALID_LINES_SQL = _FLOW_FIELDS + """
select file_path, line_no, line, reason from c where reason is not null
"""

PHONE_FLOW_TOTALS_SQL = _FLOW_FIELDS + """
select phone, sum(up_flow)::bigint as up_flow, sum(down_flow)::bigint as down_flow,
       (sum(up_flow) + sum(down_flow))::bigint as total_flow
from c where reason is null group by phone
"""

FLOW_HOURLY_TRAFFIC_SQL = _FLOW_FIELDS + """
select phone, date_trunc('hour', logged_at) as hour, sum(up_flow)::bigint as up_flow,
       sum(down_flow)::bigint as down_flow
from c where reason is null group by all
"""

SORT_FLOW_TOTALS_SQL = (
    "with t as (" + PHONE_FLOW_TOTALS_SQL + ") select phone, up_flow, down_flow, total_flow, "
    "row_number() over (order by total_flow desc, phone) as pos from t"
)

TOP_PHONES_BY_TOTAL_SQL = (
    "with t as (" + PHONE_FLOW_TOTALS_SQL + ") select phone, up_flow, down_flow, total_flow, "
    "(row_number() over (order by total_flow desc, phone))::int as rank from t "
    "order by total_flow desc, phone limit 10"
)

SITE_TRAFFIC_REPORT_SQL = _FLOW_FIELDS.replace("f[1] as phone,", """f[1] as phone,
         case when len(f) >= 6 then f[4] end as host, case when len(f) >= 7 then f[5] end as category,""") + """
select case grouping(category, host) when 0 then 'host' when 1 then 'category' else 'all' end as level, category, host,
       count(distinct phone)::bigint as n_phones, sum(up_flow)::bigint as up_flow, sum(down_flow)::bigint as down_flow
from c where reason is null group by grouping sets ((category, host), (category), ()) having count(*) > 0
"""
