"""Batch jobs: read inputs, run the operators, write outputs."""
