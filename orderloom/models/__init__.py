"""Late-delivery models and input diagnostics. All expect order items with feature columns."""
