"""Batch jobs. Each job takes its inputs and an output directory, and writes its tables to that directory."""
