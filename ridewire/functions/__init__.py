"""Column expressions shared by the jobs: grid cells, time, payload parsing."""
