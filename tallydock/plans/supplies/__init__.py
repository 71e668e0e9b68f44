"""Plans for supplies, their orders and shipment tracking."""
