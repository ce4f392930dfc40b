"""Order, payment, refund and shipment analytics for a multi-vendor marketplace, on Apache Spark."""

__version__ = "0.1.0"
