"""Column expressions: VCF parsing, number reading, genotype and name helpers.

Everything here returns a ``Column`` built from built-in Spark SQL functions, so
it stays on the JVM and composes into any projection.
"""
