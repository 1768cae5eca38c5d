"""End-to-end batch jobs, which read and write stored data. The main ones are commands of ``python -m locusloom``."""
