"""Dashboard and data quality reports, implemented as DataFrame transformations.

The fact table's grain is one row per stock and calendar day, so a per-stock window partition or a table with one
row per day is bounded by the size of the calendar, regardless of warehouse size. This is the only bound the reports
assume: there may be any number of stocks, sectors and duplicates of a bar.
"""
