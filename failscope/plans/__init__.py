"""Jobs over the disk-fleet tables. Each takes a session and the folder that
holds the tables (``smart_log``, ``smart_feed``, ``smart_archive``,
``disk_faults`` as Parquet) and returns a DataFrame."""
