"""Parquet tables and scratch space on the cluster's shared file system."""
