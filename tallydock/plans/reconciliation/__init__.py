"""Plans that reconcile shipments against the marketplace's acceptance records."""
