"""Collect, store and analyse housing sales with Spark.

``sources`` reads and writes data, ``functions`` and ``operators`` transform it, and ``plans`` and
``streaming`` assemble them into jobs. ``market``, ``audits`` and ``models`` analyse stored data.
"""

__version__ = "0.1.0"
