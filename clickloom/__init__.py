"""A real-time user-behaviour warehouse on PySpark.

Raw click events are decoded, enriched with member, area and page attributes, and written to a message
topic and a day-partitioned analytic table. The README lists the jobs and reports.
"""

__version__ = "0.2.0"
