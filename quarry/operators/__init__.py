"""Reusable DataFrame operators.

* ``relational`` - lookups, NOT IN, EXISTS, ANY/ALL,
  positions and running totals over a total order
* ``ranking``    - row numbers, top-N rows and top-N means per group
* ``profiling``  - schema profile, describe, histograms, correlations, fits
* ``html``       - the page parse stage producing an element table
* ``extraction`` - selectors over the element table (tables, records, facts)
* ``changes``    - inserts, updates and deletes as snapshot transformations
* ``text``       - word counts and merging of ``key<TAB>count`` lines
"""
