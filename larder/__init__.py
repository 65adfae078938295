"""larder: a PySpark restaurant cost-control mart.

Loads point-of-sale, purchasing, inventory, menu and product extracts into typed raw
tables, builds a star schema (eight staging models, nine dimensions, three facts),
checks keys and references, and reports cost of goods sold and related figures.
Everything is expressed with DataFrame operations and built-in Spark functions so
that the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
