"""Batch jobs. Each reads raw tables or upstream outputs, writes its result to a warehouse, and can be rerun."""
