"""Column expressions shared by the jobs: times, exact amounts, taker side and trade key."""
