"""Batch jobs that load, update, restore or repair a dimension store."""
