"""wattlens: building energy and emissions analytics as Spark DataFrame jobs.

The package cleans and profiles building benchmark records, audits them for
internal consistency, allocates floor area across multi-valued use lists,
derives model features, and fits, compares and explains linear and tree
models over many segments at once.  Every job is a function from tables to a
DataFrame; the heavy lifting is done by Spark SQL aggregations, joins and
windows, with small per-group numerical solves run on executors.

Layout:
  sources/    reading and writing tables (buildings, catalogues, score logs)
  functions/  column expressions (labels, rounding, hashing, ratios)
  operators/  generic table operators (order statistics, profiles,
              cross-tabs, selection, audits, use lists, resampling,
              moments-based linear models, nearest neighbours)
  plans/      the named jobs over the building and score-log tables
  streaming/  incremental score-log jobs on Structured Streaming
"""

from wattlens.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
