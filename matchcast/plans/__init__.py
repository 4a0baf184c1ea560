"""End-to-end plans: each function builds one result from the input tables.

Every plan accepts either a `Tables` catalogue or a `(spark, folder)` pair,
so plans compose (sharing one catalogue) and also run standalone.
"""
