"""shelfwise: a retail analytics warehouse written as Spark DataFrame jobs.

Two feeds (a live shop order database read by extract runs, and a static
grocery basket export) are loaded incrementally into bronze, kept as SCD2
history, conformed into a star schema and aggregated into marts, with data
quality checks on every layer.
"""

__version__ = "0.1.0"
