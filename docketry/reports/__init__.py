"""Reports for billing, operations and data stewards.

Each report has a DataFrame transformation, which can run on published marts, and a
``(spark, data_dir)`` entry point that runs it on stored tables.
"""
