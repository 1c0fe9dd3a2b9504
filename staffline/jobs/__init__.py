"""Runnable jobs: each takes a Spark session and a data folder, binds the
tables under it and runs one report or job with its default parameters."""
