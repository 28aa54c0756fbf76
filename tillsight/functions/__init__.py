"""``Column -> Column`` building blocks.

All of them are built from Spark SQL functions, so they run inside the JVM and
whole-stage code generation; none of them calls back into Python.
"""
