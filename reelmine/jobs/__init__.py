"""End-to-end jobs that read raw text files and produce output files and a report.

Each input is the path of a text file, directory or glob, or a DataFrame of ``line_id, line`` for
files already ingested into a table. Lines that a job cannot use are skipped and counted.
"""
