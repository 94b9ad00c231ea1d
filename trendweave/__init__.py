"""trendweave: regional demand-trend analytics on Spark.

Tickets (customer requests), a service catalogue, a geography and collected
search-interest series become comparable demand indices and publishable reports.
Every operator is a DataFrame -> DataFrame transformation built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
