"""Source readers. All raw fields are read as strings to preserve leading zeros in codes."""
