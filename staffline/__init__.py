"""staffline: workforce analytics on Spark.

Pay, headcount and career reports over effective-dated HR tables, set-based
change processing with validation and an audit trail, access and log jobs,
streaming jobs and a SQL surface. Every report is a function from DataFrames
to a lazy DataFrame; nothing collects rows to the driver.
"""

from staffline.sources.tables import HRTables, load_hr, read_table

__all__ = ["HRTables", "load_hr", "read_table"]
