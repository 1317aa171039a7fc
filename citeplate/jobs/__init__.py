"""Batch jobs that read input paths and write to an output folder. Each is a ``python -m citeplate`` subcommand.

A job fails if the output folder already exists, writes each result to its own subfolder, and
returns its main result as a DataFrame.
"""
