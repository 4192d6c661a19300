"""Warehouse jobs: load specs, zones and tables, and the jobs that write them."""
