"""trendlake: a Spark-native warehouse for comparing market prices with public interest.

Landed feeds (daily price bars, search-interest records, pageview, long-run price and
news payloads) become dated bronze snapshots, merged silver histories and gold facts:
a monthly panel with 0-100 normalisation, month-over-month spike events and rolling
correlations, plus per-ticker and per-topic analytics and CSV research extracts.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
built-ins; only the sinks and the jobs in :mod:`trendlake.plans` run actions.
"""

__version__ = "0.1.0"
