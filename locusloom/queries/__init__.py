"""Predefined analyses of a study directory. Each is a function of (spark, data_dir) that returns a DataFrame.

``study`` describes the directory's tables. Analyses that write output use a new directory under
``spark.checkpoint.dir``; to choose the output path, call the job in ``plans`` instead.
"""
