"""E-commerce analytics jobs, with one package per domain.

There are two kinds of entry point. A *job* has a verb-phrase name and takes its input and output
locations; run it with ``python -m clickwake``. A *query* takes ``(spark, data_dir)``, where the
directory contains one table per feed, and returns its result over the full history. The query for
a streaming job replays that history through the job, stopping and restarting it partway through.

Each package's ``sql`` module provides equivalent DuckDB reference queries for the tests.
"""
