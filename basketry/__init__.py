"""basketry: customer-behaviour analytics on Spark.

Purchase CSV files are ingested (in batches or as they land), cleaned and
typed, loaded into catalog, file or JDBC tables, reviews are labelled, and
each customer's spend is joined with their review scores into a dated metric
history.  Every step is a DataFrame transformation; the modules are

- ``functions``: column expressions (typing rules, tokenising, id forms)
- ``sources``:   landing-table, CSV, catalog and JDBC readers
- ``operators``: DataFrame -> DataFrame transformations and reports
- ``sinks``:     table writers (full refresh, append, date overwrite)
- ``plans``:     end-to-end batch jobs (load, transfer, metric, daily run)
- ``streaming``: Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
