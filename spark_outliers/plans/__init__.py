"""End-to-end jobs.  Each ``*_job(spark, data_dir)`` reads the raw tables of ``data_dir``; the
DataFrame functions it is built from take DataFrames and can be reused on other inputs."""
