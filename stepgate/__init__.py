"""Step-gated analytics on Spark.

Many producers (ranks) emit one binary frame per logical step. This package
decodes those frames into typed tables, computes per-frame, per-rank and
per-step means and histograms that are released only when a group holds
exactly its expected count, pairs particles with themselves one step earlier,
and turns the pipeline's text logs into throughput, backlog and overload
tables. Batch jobs are DataFrame plans; streaming jobs use Structured
Streaming with checkpointed state.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
