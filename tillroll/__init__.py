"""Load, clean and report on retail invoice lines with PySpark."""
