"""ledgerline: a PySpark toolkit for a sales data warehouse.

It loads a snapshot of order tables, enlarges the order header and line
tables with repeatable date-shifted clones, builds a star schema, reports
sales by product category and region, validates declared keys and column
rules, and stores the fact in clustered, covering and lookup layouts so that
date-range reads can skip data.

Every job is a DataFrame / Spark SQL plan; nothing passes rows through the
Spark driver.
"""

__all__ = ["session"]
