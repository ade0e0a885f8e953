"""Inputs and outputs: declared schemas, Parquet tables, typed CSV and landed lines."""
