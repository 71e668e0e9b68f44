"""Plans for current order statuses and status history, based on the seller's status log."""
