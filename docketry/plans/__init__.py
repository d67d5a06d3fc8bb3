"""DataFrame transformations for the warehouse: source items to raw tables, and raw tables to marts."""
