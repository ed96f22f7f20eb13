"""Named jobs. Each takes (spark, data_dir, **parameters) and returns a
DataFrame over the tables found in ``data_dir``."""
