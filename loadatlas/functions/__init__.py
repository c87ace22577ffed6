"""Column expressions shared by the jobs (hours, numbers, names, geometry)."""
