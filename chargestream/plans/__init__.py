"""Query plans: functions of ``(spark, tables_dir)`` that read the tables and return a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``event_lines``,
``charge_store``, ``active_store``, ``reg_store``, ``active_changes``,
``store_catalog``).  Jobs that publish tables live in :mod:`chargestream.plans.jobs`
and :mod:`chargestream.streaming`.
"""
