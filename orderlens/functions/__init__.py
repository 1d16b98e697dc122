"""Column expressions shared by the analyses: dates, durations, money and exact rounding."""
