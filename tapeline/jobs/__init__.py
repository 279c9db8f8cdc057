"""Batch jobs for message publishing, table repair and table maintenance."""
