"""Pure transformations from raw tables to the staging, mart and canonical layers."""
