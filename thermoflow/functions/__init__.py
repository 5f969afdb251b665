"""Column expressions shared by the jobs: number and time text, JSON checks, mail text."""
