"""Tillhouse: PySpark jobs for a retail order warehouse and its sales analytics.

Order data moves through three layers: ``lz`` (raw landing zone), ``ods`` (cleansed) and ``dm`` (the
denormalized order-item mart). ``plans`` loads the layers, ``quality`` validates them, ``analytics`` queries
the mart and ``streaming`` updates tables incrementally. These packages build on ``functions`` (column
expressions), ``operators`` (DataFrame transformations) and ``sources`` (readers and writers).
"""

__version__ = "0.1.0"
