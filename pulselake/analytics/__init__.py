"""Analytics over the loaded data.

Unless documented otherwise, functions take current records with the raw table schemas, so they
work on both warehouse tables and `Landing.current`.
"""
