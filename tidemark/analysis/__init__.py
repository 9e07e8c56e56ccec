"""Storm analysis queries, written as functions that take DataFrames and return a DataFrame.

``reports`` holds the raw staged reports, and ``valid`` is the output of ``presets.reports.valid_reports``.
"""
