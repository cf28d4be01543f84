"""Batch jobs that compose operators to transform an input and publish the output.

A job fails if its output directory already exists, and publishes its output atomically. Invalid
input is written to ``<output>/_quarantine``, or fails the job if ``strict=True``. Input tables
follow the warehouse schemas, so a basket table has a raw ``item_ids`` array.
"""
