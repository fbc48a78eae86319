"""Predefined queries. Each takes a SparkSession and a folder of input tables (see `Dataset`) and returns a DataFrame.

A query that wraps a job runs it to completion in a scratch lake and returns the stored output.
Additional arguments, such as reporting periods, have defaults; see `tillflow.plans.periods`.
"""
