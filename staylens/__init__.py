"""staylens: Spark jobs for monthly snapshots of short-term rental listings.

The library turns monthly listing files into a bronze table, cleans them into a
typed silver listing-month table, models a gold star schema (hosts, locations,
properties, reviews and monthly facts), validates it, and reports on it.  Every
job is a function from DataFrames to a lazy DataFrame, so Catalyst plans the
whole chain and the work runs on the cluster, not in the driver.
"""

__version__ = "0.1.0"
