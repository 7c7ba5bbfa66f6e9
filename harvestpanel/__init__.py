"""Spark jobs for a yearly panel study of farm production, rainfall and income.

Subpackages:

- ``sources``: declared schemas, readers, CSV sinks and the run storage;
- ``functions``: scalar column expressions;
- ``operators``: DataFrame-to-DataFrame building blocks;
- ``plans``: the named jobs, each a function of (spark, data folder);
- ``streaming``: the weather page stream and its incremental panel.
"""
