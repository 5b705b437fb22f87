"""End-to-end jobs and reports. Each public job takes ``(spark, data_dir)``,
reads the named Parquet tables it needs from ``data_dir`` and returns a
DataFrame. Jobs that persist tables write below the session's checkpoint
folder (see :mod:`lakeshore.session`)."""
