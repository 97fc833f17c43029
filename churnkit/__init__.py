"""churnkit: customer-retention analytics on Spark.

Features, explainable churn scores, revenue at risk and business reports over
users, orders and events; input audits; incremental upkeep over feeds; and
query-log analytics. See ``churnkit.plans.warehouse.RetentionWarehouse`` for
the pipeline and ``churnkit.plans.jobs`` for one runnable job per report.
"""
