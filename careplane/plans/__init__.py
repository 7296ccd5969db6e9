"""The jobs: loads, staging, marts, questions, audits and exports.

Each job comes in two forms: a DataFrame function over relations, and a
``(spark, base_dir)`` function that reads a landing folder and returns the
result as a lazy DataFrame.
"""
