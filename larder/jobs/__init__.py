"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every job reads the eight raw tables (``<folder>/<table>.parquet``), builds what it
needs of the mart, and returns its result as a lazy DataFrame.
"""
