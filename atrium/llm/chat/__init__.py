"""Convert chat event logs into training text with loss masks, using only built-in Spark SQL functions."""
