"""Plans for marketplace orders and their sales value."""
