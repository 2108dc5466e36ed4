"""sparkrec: recommendation and rating analytics as Spark DataFrame jobs.

Every operator takes DataFrames and returns DataFrames, so one job answers a
whole table of users, seeds or requests at once.  Sub-packages:

- ``sources``: declared-schema readers for the rating log, film list, id
  bridge, catalog exports, requests, profiles and labels.
- ``functions``: column expressions shared by the operators (white-space
  rules, name tokens, lenient numbers, Python-literal cells).
- ``operators``: preparation, statistics, catalog building, TF-IDF content
  search, fuzzy title matching, taste profiles, splits, factor models,
  evaluation, neighbours, sentiment and the hybrid ranking.
- ``streaming``: Structured Streaming versions of the rating upsert table,
  request resolution and running counts.
- ``plans``: whole jobs over a folder of tables, one per named query.
"""

__version__ = "0.1.0"
