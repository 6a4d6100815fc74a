"""mrrkit: recurring-revenue reporting on Apache Spark.

Raw order, customer, product and subscription exports go in; cleaned staging
relations, a star schema of dimensions and facts, monthly recurring revenue
(MRR), its movements and ten KPIs come out, with data-quality rules, profiling,
incremental refresh and streaming ingestion alongside.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own DataFrame API, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
