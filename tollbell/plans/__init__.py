"""Jobs: functions that take a SparkSession and an input directory and apply operators to tables.

Jobs that persist output accept `namespace` or `out_dir`. If it is omitted, the job writes to a
temporary directory that is removed when the application exits.
"""
