"""Column expressions shared by the jobs: names, text matching, dates, labels."""
