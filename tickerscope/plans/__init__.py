"""Whole jobs: each reads a folder of landed tables and chains operators.

Every public function here takes ``(spark, base_dir)`` plus optional settings
and returns a DataFrame.
"""
