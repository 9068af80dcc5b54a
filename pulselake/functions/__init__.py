"""Column expressions shared by the jobs. All are native Spark expressions."""
