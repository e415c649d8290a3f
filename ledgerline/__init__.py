"""Order-to-cash and procurement analytics on Spark.

Reports, audits, validated loading, generation and streaming jobs over an eight-table
model of customers, suppliers, employees, products, sales orders and purchase orders.
"""

from ledgerline.model import TABLES, Tables, frames_from_rows, read_tables

__all__ = ["TABLES", "Tables", "frames_from_rows", "read_tables"]
