"""Models trained on warehouse data: classifiers, record matching and source reliability.

Spark first aggregates the rows into counts per distinct pattern, so training needs only one pass over the data.
"""
