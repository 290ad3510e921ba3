"""Column expressions shared by the jobs. Every helper maps Column -> Column and stays JVM-side."""
