"""Validate, store and report on adverse-event records from clinical studies with Spark."""
