"""Reading the basket tables and CSV deliveries, and storing results."""
