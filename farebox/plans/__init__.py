"""Report plans.  Each module holds DataFrame-to-DataFrame functions and, for
every report, a ``<name>_at(spark, data_dir)`` function that reads the tables
of a data folder and returns the lazy result."""
