"""Reports and jobs that read a folder of the service's tables.

Each public function takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a DataFrame; jobs also write their tables. DuckDB SQL
constants next to a report state its result independently, for tests.
"""
