"""Batch jobs that combine operators to update the store or write reports."""
