"""Parsers for the three text logs every run leaves, stored one row per line.

* Batch log (``logs/<run>/spark/batch_infos.csv``): one line per finished
  micro-batch, ``batch_time_ms;num_records;processing_ms;scheduling_ms``.
* Broker log (``logs/<run>/mq/<broker>.csv``): one line per elapsed second,
  the second, then six fields per sending socket, then eleven broker fields.
* Host monitor log (``logs/<run>/dstat/<host>.csv``): a 7-line header block
  naming devices and metrics, then one line per second of numbers.

Every parser splits lines with JVM string functions, keeps the first line
(smallest ``line_no``) where a file repeats a key, and offers the lines it
rejected with their path and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.operators.scans import prefix_scan

NUMBER = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?$"
INTEGER_ROW = r"^-?[0-9]+;-?[0-9]+;-?[0-9]+;-?[0-9]+$"

# Broker fields after the socket blocks, in file order.
BROKER_FIELDS = [
    "received",
    "queued",
    "sent",
    "msgs_interval",
    "mib_interval",
    "avg_mib_s",
    "mib_total",
    "acks",
    "backlog_gib",
    "limit_gib",
    "loss_pct",
]
SOCKET_FIELDS = ["index", "sent_total", "sent_interval", "mib_interval", "mib_total", "status"]


def run_of(path: Column | str = "path") -> Column:
    """The run id: the path segment after ``logs/``."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"logs/([^/]+)/", 1)


def file_stem(path: Column | str = "path") -> Column:
    """File name without ``.csv`` (broker or host name)."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]+)\.csv$", 1)


def is_header_line(line: Column | str = "line") -> Column:
    """Blank lines and lines not starting with a digit are headers, not data."""
    line = F.col(line) if isinstance(line, str) else line
    t = F.trim(line)
    return (t == "") | ~t.rlike("^[0-9]")


def _num(c: Column) -> Column:
    return c.cast("double")


def _int(c: Column, t: str = "bigint") -> Column:
    return c.try_cast("double").try_cast(t)


# ---------------------------------------------------------------------------
# Batch log


def parse_batch_log(lines: DataFrame) -> DataFrame:
    """Typed per-batch rows of all runs.

    A data row is exactly four ``;``-separated integers; header lines (with a
    trailing ``;``), blank and torn lines are rejected. Where a run logs a
    batch time twice the smaller line number wins. ``finished_ms`` is batch
    time plus scheduling and processing delay.
    """
    t = F.trim("line")
    parts = F.split(t, ";")
    rows = lines.filter(t.rlike(INTEGER_ROW)).select(
        run_of().alias("run_id"),
        "line_no",
        parts[0].try_cast("bigint").alias("batch_time_ms"),
        parts[1].try_cast("bigint").alias("num_records"),
        parts[2].try_cast("bigint").alias("processing_ms"),
        parts[3].try_cast("bigint").alias("scheduling_ms"),
    ).dropna(subset=["batch_time_ms", "num_records", "processing_ms", "scheduling_ms"])
    first = rows.groupBy("run_id", "batch_time_ms").agg(
        F.min_by(F.struct("num_records", "processing_ms", "scheduling_ms", "line_no"), "line_no").alias("r")
    )
    return first.select(
        "run_id",
        "batch_time_ms",
        "r.num_records",
        "r.processing_ms",
        "r.scheduling_ms",
        (F.col("batch_time_ms") + F.col("r.scheduling_ms") + F.col("r.processing_ms")).alias("finished_ms"),
        F.col("r.line_no").alias("line_no"),
    )


def read_batch_log(lines: DataFrame) -> DataFrame:
    return parse_batch_log(lines).drop("line_no")


# ---------------------------------------------------------------------------
# Broker log


def _broker_lines(lines: DataFrame) -> DataFrame:
    fields = F.split(F.trim("line"), ",")
    n = F.size(fields)
    parsed = lines.select(
        "path",
        "line_no",
        run_of().alias("run_id"),
        file_stem().alias("broker"),
        fields.alias("f"),
        n.alias("nf"),
    )
    ok = (
        (F.col("nf") >= 18)
        & (((F.col("nf") - 12) % 6) == 0)
        & F.forall("f", lambda x: F.trim(x).rlike(NUMBER))
    )
    return parsed.filter(ok).withColumn("second", _int(F.col("f")[0], "int")).filter(F.col("second").isNotNull())


def parse_send_log(lines: DataFrame) -> DataFrame:
    """Wide broker lines, one kept line per (run, broker, second), with its
    socket blocks as an array and the broker fields as columns."""
    good = _broker_lines(lines)
    first = good.groupBy("run_id", "broker", "second").agg(
        F.min_by(F.struct("f", "nf", "line_no"), "line_no").alias("r")
    )
    k = ((F.col("r.nf") - 12) / 6).cast("int")
    f = F.col("r.f")
    base = F.lit(1) + k * 6
    broker_cols = [_num(F.element_at(f, base + i + 1)).alias(name) for i, name in enumerate(BROKER_FIELDS)]
    sockets = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda j: F.struct(
            *[
                F.element_at(f, j * 6 + i + 2).alias(name)
                for i, name in enumerate(SOCKET_FIELDS)
            ]
        ),
    )
    return first.select(
        "run_id", "broker", "second", F.col("r.line_no").alias("line_no"), sockets.alias("sockets"), *broker_cols
    )


def read_send_log(lines: DataFrame) -> DataFrame:
    """One row per run, broker, second and sending socket."""
    wide = parse_send_log(lines)
    return wide.select(
        "run_id",
        "broker",
        "second",
        "queued",
        "sent",
        "backlog_gib",
        "limit_gib",
        "loss_pct",
        F.explode("sockets").alias("s"),
    ).select(
        "run_id",
        "broker",
        "second",
        _int(F.col("s.index"), "int").alias("socket"),
        _int(F.col("s.sent_total")).alias("sent_total"),
        _int(F.col("s.status"), "int").alias("status"),
        _int(F.col("queued")).alias("queued"),
        _int(F.col("sent")).alias("broker_sent"),
        "backlog_gib",
        "limit_gib",
        "loss_pct",
    )


# ---------------------------------------------------------------------------
# Host monitor log

#: Lines of one monitor file that are scanned together.
LINES_PER_PIECE = 50_000


def _unquote(c: Column) -> Column:
    return F.regexp_replace(F.trim(c), '^"|"$', "")


def _device_list(cmdline: Column, flag: str) -> Column:
    found = F.regexp_extract(cmdline, rf"\s{flag}\s+([^\s]+)", 1)
    return F.when(found == "", F.array().cast("array<string>")).otherwise(F.split(found, ","))


def _repeat_prefix(devices: Column, prefix: str, times: int) -> Column:
    return F.flatten(F.transform(devices, lambda d: F.array_repeat(F.concat(F.lit(prefix), d, F.lit("_")), times)))


def header_blocks(lines: DataFrame) -> DataFrame:
    """Per monitor file, each 7-line header block: where it starts and the
    metric name of every data column.

    Names: ``mem_<m>`` x4, ``swap_<m>`` x2, ``<m>`` x2, ``page_<m>`` x2, then
    ``cpu<c>_<m>`` x6 per cpu, ``net_<dev>_<m>`` x2 per interface,
    ``disk_<dev>_<m>`` x2 and then ``io_<dev>_<m>`` x2 per disk, and, where the
    monitor also read temperatures, ``temp_<m>`` for the rest, with devices in the order of the ``-C``, ``-N`` and ``-D`` lists of the block's
    ``Cmdline:`` line and ``<m>`` from its line 7.
    """
    cmd = lines.filter(F.trim("line").startswith('"Cmdline:"')).select(
        "path", (F.col("line_no") - 3).alias("start"), F.col("line").alias("cmdline")
    )
    names = lines.select("path", (F.col("line_no") - 6).alias("start"), F.col("line").alias("names_line"))
    blocks = cmd.join(names, ["path", "start"])
    m = F.transform(F.split("names_line", ","), _unquote)
    c = F.col("cmdline")
    prefixes = F.concat(
        F.array_repeat(F.lit("mem_"), 4),
        F.array_repeat(F.lit("swap_"), 2),
        F.array_repeat(F.lit(""), 2),
        F.array_repeat(F.lit("page_"), 2),
        F.flatten(F.transform(_device_list(c, "-C"), lambda d: F.array_repeat(F.concat(F.lit("cpu"), d, F.lit("_")), 6))),
        _repeat_prefix(_device_list(c, "-N"), "net_", 2),
        _repeat_prefix(_device_list(c, "-D"), "disk_", 2),
        _repeat_prefix(_device_list(c, "-D"), "io_", 2),
        F.array_repeat(F.lit("temp_"), F.size(_device_list(c, "-C"))),
    )
    metrics = F.zip_with(prefixes, F.slice(m, 2, F.size(m) - 1), lambda p, n: F.concat(p, n))
    return blocks.select("path", "start", F.size(m).alias("columns"), metrics.alias("metrics"))


def parse_resource_log(lines: DataFrame) -> DataFrame:
    """Kept data lines of monitor logs: one row per (run, host, second), with
    the values and the metric names of the header block in force.

    A data line has one numeric field per column of its block's line 7;
    others are rejected. Where a file repeats a second, the smaller line
    number wins. The epoch is truncated toward zero to whole seconds.

    The block in force is carried down the file in pieces of ``LINES_PER_PIECE``
    lines, so a line meets one block only, however often a monitor restarted.
    """
    at = F.when(F.trim("line").startswith('"Cmdline:"'), F.col("line_no") - 3)
    piece = F.floor(F.col("line_no") / LINES_PER_PIECE)
    known = prefix_scan(lines.select("path", "line_no", "line"), ["path"], ["line_no"], piece, {"start": ("last", at)})
    fields = F.split(F.trim("line"), ",")
    data = known.filter(~is_header_line() & F.col("start").isNotNull()).select("path", "line_no", "start", fields.alias("f"))
    placed = data.join(header_blocks(lines), ["path", "start"])
    good = placed.filter(
        (F.size("f") == F.col("columns")) & F.forall("f", lambda x: F.trim(x).rlike(NUMBER))
    ).select(
        run_of().alias("run_id"),
        file_stem().alias("host"),
        "line_no",
        _num(F.col("f")[0]).cast("bigint").alias("ts"),
        F.transform(F.slice("f", 2, F.size("f") - 1), lambda x: _num(x)).alias("values"),
        "metrics",
    )
    return good.groupBy("run_id", "host", "ts").agg(
        F.min_by(F.struct("values", "metrics", "line_no"), "line_no").alias("r")
    ).select("run_id", "host", "ts", "r.values", "r.metrics", F.col("r.line_no").alias("line_no"))


def read_resource_log(lines: DataFrame) -> DataFrame:
    """One row per run, host, second and metric."""
    kept = parse_resource_log(lines)
    return kept.select(
        "run_id", "host", "ts", F.explode(F.arrays_zip("metrics", "values")).alias("mv")
    ).select("run_id", "host", "ts", F.col("mv.metrics").alias("metric"), F.col("mv.values").alias("value")).filter(
        F.col("metric").isNotNull()
    )


# ---------------------------------------------------------------------------
# Rejected lines


def rejected_lines(lines: DataFrame, kept: DataFrame, log: str) -> DataFrame:
    """Lines that are neither headers nor kept: malformed, torn or superseded
    repeats. ``kept`` holds ``run_id`` and the ``line_no`` of each kept line."""
    candidates = lines.filter(~is_header_line()).select(
        run_of().alias("run_id"), file_stem().alias("file"), "path", "line_no", "line"
    )
    kept_keys = kept.select("run_id", "file", "line_no")
    return candidates.join(kept_keys, ["run_id", "file", "line_no"], "left_anti").select(
        F.lit(log).alias("log"), "run_id", "path", "line_no", "line"
    )
