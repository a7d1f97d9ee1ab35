"""Column expressions shared by the operators: dates, money, statistics and log-gamma."""
