"""airtime: a PySpark engine for daily TV-viewing data.

It validates viewing records against configurable rules and the broadcast
schedule, enriches valid viewing with the program version in force on its
day, measures viewing time and completion, detects colliding broadcast slots,
maintains a Type 2 program dimension from daily snapshots, and reports
data-quality audits and publication gates. Every step is a DataFrame
transformation on built-in Spark expressions, so Catalyst plans and
distributes the work.
"""

__version__ = "0.1.0"
