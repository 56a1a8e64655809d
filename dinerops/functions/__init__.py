"""Column expressions shared by the jobs (keys, money, time of day, text)."""
