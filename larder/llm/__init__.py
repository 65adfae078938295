"""Operators for preparing text corpora: scans, deduplication, encoding, scoring, packing.

``jobs`` applies each operator to a folder of Parquet tables; nothing else in the library
imports this subpackage.
"""
