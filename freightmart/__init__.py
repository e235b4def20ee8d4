"""A freight data mart on Apache Spark: from raw shipment files to a star schema and its reports."""

__version__ = "0.1.0"
