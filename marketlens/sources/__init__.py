"""Reading and writing: typed tables, raw CSV lines, saved tables and text reports."""
