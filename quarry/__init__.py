"""quarry: business analytics and applied statistics as Spark jobs.

Reporting views, data-quality audits, profiles, hypothesis tests, regression
and classification with inference, model evaluation and text matching, all
expressed with the DataFrame API so that Catalyst plans them and executors do
the work. Results come back as DataFrames.
"""

__version__ = "0.1.0"
