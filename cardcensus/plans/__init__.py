"""Batch jobs, grouped by domain.

A job is a function of ``(spark, location)`` that returns a DataFrame. Jobs that write never modify
``location``: their output tables go to ``out``, or to a scratch directory if none is given. To update a
warehouse in place, call the job's companion function, which takes a ``Warehouse``.
"""
