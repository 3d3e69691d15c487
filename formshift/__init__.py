"""formshift: legacy form-system migration as Spark DataFrame jobs.

Packages: ``sources`` (reading, snapshots, file lookup), ``functions``
(column cleaning), ``operators`` (selection, joins, reshaping, numbering,
lineage), ``plans`` (migration jobs and reports), ``streaming`` (upserted
tables from streams).  ``python -m formshift list`` names the runnable jobs.
"""

__version__ = "0.1.0"
