"""tidewatch: Spark jobs that turn undersea-cable fault, weather, news and latency
feeds into per-cable risk scores, exposure reports and audited risk briefs.

Every operator is a function from DataFrames to a DataFrame, so the whole
pipeline stays inside Spark's optimizer; jobs that persist state write
Parquet folders under the store folder named by the session settings
(``tidewatch.session.store_dir``), each write to a folder of its own.
"""

__version__ = "0.1.0"
