"""relform: flat, messy tables to third-normal-form relational models on Spark.

Subpackages:

* ``functions``  -- column expressions for cleaning text, numbers and dates,
* ``operators``  -- dense ids, dimensions, entities, bridges, constraints, profiles,
* ``sources``    -- readers, writers, bulk loads, database replace, atomic publish,
* ``plans``      -- the catalog, sales and encounters normalization jobs and edits,
* ``streaming``  -- incremental maintenance of normalized tables from a stream.
"""

__version__ = "0.1.0"
