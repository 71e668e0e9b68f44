"""Reports and derived tables, grouped by domain. Each query takes a SparkSession and the input directory.

A ``.sql`` file next to a query defines the equivalent result in plain SQL; see ``tallydock.definitions``.
"""
