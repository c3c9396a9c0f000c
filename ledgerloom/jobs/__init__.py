"""Batch jobs that update a warehouse and record an audit trail."""
