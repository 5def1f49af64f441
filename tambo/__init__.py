"""tambo: Spark jobs for milk-collection analytics and forecasting.

The package turns raw collection data (delivery records, monthly report
workbooks, weekly summary files) into monthly fact tables, rolls them up into
volume and weighted-price series for many companies at once, runs series
diagnostics, fits per-series forecasting models as grouped Spark jobs and keeps
an archive of forecast runs that is scored against later actuals.

Layout:
  sources/    table schemas, readers, file decoders and table writers
  functions/  reusable Column expressions and distributed helpers
  operators/  DataFrame -> DataFrame building blocks
  models/     per-series numerical kernels run inside grouped Spark jobs
  plans/      end-to-end jobs that take (spark, base folder) and return a DataFrame
  streaming/  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
