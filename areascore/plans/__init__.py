"""Job entry points. Each reads an input directory, writes its tables and returns the main one.

If no output directory is given, a job writes to a new directory under ``spark.checkpoint.dir``.
"""
