"""A customer-complaint warehouse on PySpark: extraction, loading, modeling, validation and reporting."""

__version__ = "0.2.0"
