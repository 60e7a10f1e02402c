"""Batch jobs that load captured responses through staging and landing into the warehouse."""
