"""Jobs: each function takes a session and an export folder and returns the query's DataFrame.

They read the retailer's tables with ``RetailTables`` and compose operators;
nothing is computed until the caller runs an action, except where a job must
store a table (stored outputs are written, then read back).
"""
