"""bosun: retail analytics on Spark.

Takes a boating-supplies retailer's raw ERP exports through to dashboard-ready
tables: identifier-safe schema inference and strict typed loads, table profiling,
a sales star schema with a gap-free calendar, loyal-customer rankings, margin
measures, a catalogue audit, walk-forward demand forecasts and item-to-item
recommendations. Every operator is a DataFrame-in, DataFrame-out function, so
Catalyst plans the whole chain and the work runs distributed.
"""

__version__ = "0.1.0"
