"""Query plans: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per table (app_log,
screen_log, chat_messages, keyword_updates, query_specs, registry_log,
feature_writes). The plans compose the operators of ``pagetally.operators``.
"""
