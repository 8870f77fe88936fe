"""Expose every model, report and job as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a directory of exported tables and is never modified. Jobs that write run against a
scratch warehouse in the shared checkpoint directory and return their output from it. This provides
a dry run of a job before it is applied to the real warehouse.
"""
