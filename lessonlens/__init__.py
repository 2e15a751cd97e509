"""lessonlens: course-usage analytics for an online learning platform, on Spark.

The package is organised by role:

- ``sources``: reading the platform's tables, raw text exports and JDBC databases,
  and writing partitioned report tables.
- ``functions``: column expressions shared by the jobs (labels, safe ratios, dates).
- ``operators``: reusable DataFrame building blocks (subtotals, exact splits,
  scaling, per-group fits, vector matching, similarity).
- ``plans``: the jobs themselves, each a function of ``(spark, data_dir)``.
- ``streaming``: the jobs that keep results current from arriving data.
"""

__all__ = ["session"]
