"""Column expressions shared by the operators: dates, business days, ladders."""
