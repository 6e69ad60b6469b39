"""Order and shipment analytics on Spark: cleaning, features, reports and late-delivery models."""

__version__ = "0.1.0"
