"""goldleaf: a PySpark warehouse for CRM and ERP extracts.

Raw extracts land as typed tables (bronze), are cleaned by reusable DataFrame
operators (silver), and are published as a star schema of two dimensions and
one sales fact (gold). Quality checks, profiles and reports run over every
layer. All work is expressed with built-in Spark DataFrame and SQL operations so
that Catalyst and adaptive execution plan it for the cluster.
"""

__version__ = "0.1.0"
