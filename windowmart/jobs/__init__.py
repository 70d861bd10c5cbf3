"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw tables it needs from ``data_dir`` (one Parquet
table per name) and returns a DataFrame; jobs that write tables do so in
a fresh database under the session's shared work folder and return the
rows read back from storage.
"""
