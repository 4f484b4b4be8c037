"""Runnable queries: each takes a session and a data folder and returns a DataFrame.

A data folder holds the landed tables as Parquet datasets named
``film_records``, ``film_feed`` and ``film_requests``.
"""
