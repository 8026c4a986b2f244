"""marketlift: marketing-effectiveness analytics on Spark.

The package cleans dirty campaign, ad-performance, funnel and retail point-of-sale
tables, conforms their keys and vocabularies, and builds a star schema with
ad-efficiency metrics, weekly sales lift against a seasonal baseline, a confidence
label on every lift figure, and queryable data-quality checks.

Layout:
  functions/  column expressions (parsing, rounding, calendar, text)
  sources/    raw-table readers, schema validation and the table store
  operators/  reusable DataFrame -> DataFrame steps (taxonomy, dedup, keys, ...)
  plans/      the models (staging, intermediate, marts, reporting) and analyses
  streaming/  micro-batch and Structured Streaming jobs
"""

from marketlift.config import Settings

__all__ = ["Settings"]
