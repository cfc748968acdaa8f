"""Log ingest: parse the three logs of all runs into typed tables.

The job writes ``batch_log``, ``send_log`` and ``resources`` (partitioned by
run) and a quarantine of rejected lines with their path and line number, below
a fresh folder under the session's checkpoint folder. Its result counts, per
run and log, the rows written and the lines rejected, read back from what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.session import job_folder, table_path
from stepgate.sources import logs
from stepgate.sources.tables import read_log_lines


def ingest_logs(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the typed log tables and the quarantine below ``out_dir``."""
    batch_lines = read_log_lines(spark, table_path(data_dir, "batch_log_lines"))
    broker_lines = read_log_lines(spark, table_path(data_dir, "broker_log_lines"))
    dstat_lines = read_log_lines(spark, table_path(data_dir, "dstat_lines"))

    batch = logs.parse_batch_log(batch_lines)
    send_wide = logs.parse_send_log(broker_lines)
    monitor = logs.parse_resource_log(dstat_lines)

    paths = {name: f"{out_dir}/{name}" for name in ("batch_log", "send_log", "resources", "rejected")}
    batch.drop("line_no").write.mode("error").partitionBy("run_id").parquet(paths["batch_log"])
    logs.read_send_log(broker_lines).write.mode("error").partitionBy("run_id").parquet(paths["send_log"])
    logs.read_resource_log(dstat_lines).write.mode("error").partitionBy("run_id").parquet(paths["resources"])

    kept_batch = batch.select("run_id", F.lit("batch_infos").alias("file"), "line_no")
    kept_send = send_wide.select("run_id", F.col("broker").alias("file"), "line_no")
    kept_monitor = monitor.select("run_id", F.col("host").alias("file"), "line_no")
    rejected = (
        logs.rejected_lines(batch_lines, kept_batch, "batch")
        .unionByName(logs.rejected_lines(broker_lines, kept_send, "broker"))
        .unionByName(logs.rejected_lines(dstat_lines, kept_monitor, "dstat"))
    )
    rejected.write.mode("error").partitionBy("log").parquet(paths["rejected"])
    return paths


def log_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run_id, log): rows written to the typed table and lines rejected."""
    paths = ingest_logs(spark, data_dir, job_folder(spark, "log-ingest"))
    present = []
    for log, name in (("batch", "batch_log_lines"), ("broker", "broker_log_lines"), ("dstat", "dstat_lines")):
        lines = read_log_lines(spark, table_path(data_dir, name))
        present.append(lines.select(logs.run_of().alias("run_id")).distinct().withColumn("log", F.lit(log)))
    runs_logs = present[0].unionByName(present[1]).unionByName(present[2])
    rows = (
        spark.read.parquet(paths["batch_log"]).groupBy("run_id").count().withColumn("log", F.lit("batch"))
        .unionByName(spark.read.parquet(paths["send_log"]).groupBy("run_id").count().withColumn("log", F.lit("broker")))
        .unionByName(spark.read.parquet(paths["resources"]).groupBy("run_id").count().withColumn("log", F.lit("dstat")))
        .withColumnRenamed("count", "rows")
    )
    rejected = spark.read.parquet(paths["rejected"]).groupBy("run_id", "log").agg(F.count("*").alias("rejected"))
    return runs_logs.join(rows, ["run_id", "log"], "left").join(rejected, ["run_id", "log"], "left").select(
        "run_id",
        "log",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


_NUMBER = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?$"

RESOURCES_SQL = f"""
WITH d AS (
  SELECT path, line_no, line, regexp_extract(path, 'logs/([^/]+)/', 1) AS run_id,
         regexp_extract(path, '([^/]+)\\.csv$', 1) AS host
  FROM dstat_lines
),
cmd AS (SELECT path, line_no - 3 AS start, line AS cmdline FROM d WHERE starts_with(trim(line), '"Cmdline:"')),
nm AS (
  SELECT path, line_no - 6 AS start,
         list_transform(string_split(line, ','), lambda x: regexp_replace(trim(x), '^"|"$', '', 'g')) AS m
  FROM d
),
blk AS (
  SELECT c.path, c.start, lead(c.start) OVER (PARTITION BY c.path ORDER BY c.start) AS next_start, n.m,
         coalesce(string_split(nullif(regexp_extract(cmdline, '\\s-C\\s+([^\\s]+)', 1), ''), ','), []) AS cpus,
         coalesce(string_split(nullif(regexp_extract(cmdline, '\\s-N\\s+([^\\s]+)', 1), ''), ','), []) AS nets,
         coalesce(string_split(nullif(regexp_extract(cmdline, '\\s-D\\s+([^\\s]+)', 1), ''), ','), []) AS disks
  FROM cmd c JOIN nm n ON c.path = n.path AND c.start = n.start
),
named AS (
  SELECT path, start, next_start, len(m) AS columns, m,
         list_concat(['mem_', 'mem_', 'mem_', 'mem_', 'swap_', 'swap_', '', '', 'page_', 'page_'],
                     flatten(list_transform(cpus, lambda c: list_transform(range(6), lambda i: 'cpu' || c || '_'))),
                     flatten(list_transform(nets, lambda x: ['net_' || x || '_', 'net_' || x || '_'])),
                     flatten(list_transform(disks, lambda x: ['disk_' || x || '_', 'disk_' || x || '_'])),
                     flatten(list_transform(disks, lambda x: ['io_' || x || '_', 'io_' || x || '_']))) AS prefixes
  FROM blk
),
data AS (
  SELECT d.run_id, d.host, d.line_no, string_split(trim(d.line), ',') AS f, n.columns, n.prefixes, n.m
  FROM d JOIN named n ON d.path = n.path
  WHERE d.line_no > n.start + 6 AND (n.next_start IS NULL OR d.line_no < n.next_start)
    AND regexp_matches(trim(d.line), '^[0-9]')
),
good AS (
  SELECT run_id, host, trunc(f[1]::DOUBLE)::BIGINT AS ts, line_no, f, prefixes, m FROM data
  WHERE len(f) = columns AND list_bool_and(list_transform(f, lambda x: regexp_matches(trim(x), '{_NUMBER}')))
),
first AS (
  SELECT run_id, host, ts, arg_min(f, line_no) AS f, arg_min(prefixes, line_no) AS prefixes, arg_min(m, line_no) AS m
  FROM good GROUP BY run_id, host, ts
),
resources AS (
  SELECT run_id, host, ts, prefixes[i] || m[i + 1] AS metric, f[i + 1]::DOUBLE AS value
  FROM (SELECT *, unnest(range(1, least(len(prefixes), len(m) - 1) + 1)) AS i FROM first)
)
"""

READ_RESOURCE_LOG_SQL = RESOURCES_SQL + "SELECT * FROM resources"

HOST_RESOURCE_SUMMARY_SQL = (
    RESOURCES_SQL
    + """
SELECT run_id, host, metric, count(*) AS samples, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM resources GROUP BY run_id, host, metric
"""
)
