"""End-to-end jobs. Each module offers the core transform (DataFrames in,
DataFrame out), a ``*_tables`` entry that reads the Parquet tables under a
folder, and, where the job exchanges files, a ``*_job`` entry that reads and
writes them."""
