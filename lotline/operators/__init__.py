"""General-purpose DataFrame operators, all tolerant of key skew."""
