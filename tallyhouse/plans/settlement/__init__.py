"""Settlement: net cleared records into one transfer per participant and day, and execute it exactly once."""
