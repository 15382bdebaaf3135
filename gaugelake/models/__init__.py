"""Lightweight statistical models of gauge failures, fitted from Spark aggregates."""
