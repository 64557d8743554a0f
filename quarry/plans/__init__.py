"""Whole jobs, each a function ``(spark, table_folder) -> DataFrame``.

* ``indicator`` - country indicator lists on fetched pages -> enriched table and reports
* ``retail``    - queries and table changes on the shop tables
* ``trips``     - trip cleaning, metrics, weather, profiling
* ``tweets``    - word counts, samples, sentiment scoring and a label model
* ``scraping``  - page element queries and the player-profile scrape
* ``customers``, ``sales`` - reference checks, retention and sales reports of the shop
* ``monitoring``, ``validation``, ``demand``, ``services`` - trip reports
* ``seasons``, ``players`` - typed records and reports of scraped players
"""
