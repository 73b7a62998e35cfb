"""shopstar: a retail analytics warehouse built on Spark DataFrames.

It lands raw sales, churn and A/B-test deliveries, validates them, loads them
delivery by delivery (all or nothing) into a star of five dimensions and three
facts, audits the star with data-quality checks, and computes revenue, churn and
experiment analytics and the datasets behind the dashboards.
"""

__version__ = "0.1.0"
