"""Predictive models trained on the seller's historical data. Each job reports metrics on holdout data."""
