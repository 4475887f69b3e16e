"""Ready-to-run jobs over a folder of trip tables.

Each job takes a Spark session and the folder holding ``trip_records``,
``trip_records_early``, ``file_deliveries`` and ``csv_drop_lines`` as
Parquet (``<root>/<table>.parquet``), and returns its result as a lazy
DataFrame.  Jobs that write datasets or tables put them in a new folder
inside the session's shared checkpoint folder and return the data read back.
"""
