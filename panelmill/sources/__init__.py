"""Readers and writers for CSV files, lake tables, the SQL warehouse and the cluster's scratch folder."""
