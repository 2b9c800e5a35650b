"""Column builders: dates, rounding, scores, geometry and nested values.

String arguments are column names or SQL expressions. Formulas are written in SQL because each
then needs a single JVM call, whereas the Column API makes about a dozen per operator.
"""
