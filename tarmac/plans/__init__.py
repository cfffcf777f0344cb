"""Batch jobs that read input, apply operators and write the results to an output directory."""
