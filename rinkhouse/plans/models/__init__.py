"""Predictive models. Each is trained only on historical data and applied to a later period."""
