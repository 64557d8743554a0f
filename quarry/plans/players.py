"""Reports over scraped players: how their facts changed between fetches, and who could replace whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group
from quarry.plans.scraping import player_profile_scrape
from quarry.plans.seasons import player_season_form
from quarry.session import written_once
from quarry.sources.tables import read_table


def fact_history(profiles: DataFrame, pages: DataFrame) -> DataFrame:
    """From when to when each fact of a url held, from its fetched pages in order.

    ``profiles`` holds ``url, page_id, facts``; ``pages`` ``page_id, fetched_at``.
    A value holds until the url's first later page that shows another one or
    none; the last value has no end.
    """
    fetched = pages.select("page_id", "fetched_at").dropDuplicates(["page_id"])
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    placed = profiles.select("url", "page_id", "facts").join(fetched, "page_id").withColumns(
        {"nth": F.row_number().over(order), "next_fetch": F.lead("fetched_at").over(order)}
    )
    facts = placed.select("url", "page_id", "fetched_at", "nth", "next_fetch", F.explode("facts").alias("attribute", "value"))
    same = Window.partitionBy("url", "attribute", "value").orderBy("nth")
    # Pages in a row share the difference between their number among all pages and among those with this value.
    runs = facts.withColumn("run", F.col("nth") - F.row_number().over(same)).groupBy("url", "attribute", "value", "run")
    return runs.agg(
        F.min_by("page_id", "nth").alias("first_page_id"),
        F.min_by("fetched_at", "nth").alias("valid_from"),
        F.max_by("next_fetch", "nth").alias("valid_to"),
        F.count(F.lit(1)).alias("pages"),
    ).select("url", "attribute", "first_page_id", "value", "valid_from", "valid_to", "pages")


def player_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's facts, such as the club, with the time in which they held."""
    return fact_history(player_profile_scrape(spark, data_dir), read_table(spark, data_dir, "web_pages"))


def replacements(players: DataFrame, k: int = 3) -> DataFrame:
    """For each player, the ``k`` best-rated others of the same position who have all the same strengths.

    ``players`` holds ``url, name, main_position, strengths, avg_rating``.
    Players with equal strengths are alike for this search, so it compares
    only the different sets of strengths of a position, and of each keeps the
    ``k + 1`` best players. A set meets the others through its rarest
    strength, which any set that includes it must have.
    """
    own = F.array_sort(F.array_distinct("strengths"))
    players = written_once(players.filter("main_position IS NOT NULL").withColumn("strengths", own), "players")
    kind = ["main_position", "strengths"]
    rated = players.filter("avg_rating IS NOT NULL").withColumn("rounded", F.round("avg_rating", 9))
    best = top_n_per_group(rated, kind, "rounded", k + 1, ["url"], "nth").select(
        "main_position", F.col("strengths").alias("offered"), F.struct("rounded", "url", "name", "avg_rating").alias("other")
    )

    wanted = players.select(*kind).distinct()
    single = wanted.select("*", F.explode("strengths").alias("strength"))
    rarity = single.groupBy("main_position", "strength").agg(F.count(F.lit(1)).alias("sets"))
    rarest = single.join(rarity, ["main_position", "strength"]).groupBy(*kind).agg(F.min_by("strength", F.struct("sets", "strength")).alias("strength"))
    offers = best.select("*", F.explode("offered").alias("strength"))
    includes = F.size(F.array_except("strengths", "offered")) == 0
    found = rarest.join(offers, ["main_position", "strength"]).filter(includes).select(*kind, "other")

    anyone = top_n_per_group(best.select("main_position", "other.*"), ["main_position"], "rounded", k + 1, ["url"], "nth")
    anyone = anyone.select("main_position", F.array().cast("array<string>").alias("strengths"), F.struct("rounded", "url", "name", "avg_rating").alias("other"))
    offered = top_n_per_group(found.unionByName(anyone).select(*kind, "other.*"), kind, "rounded", k + 1, ["url"], "nth")
    offered = offered.select(*kind, F.col("url").alias("replacement_url"), F.col("name").alias("replacement_name"), F.col("avg_rating").alias("replacement_rating"), "rounded")
    others = players.select("url", *kind).join(offered, kind).filter("url != replacement_url")
    top = top_n_per_group(others, ["url"], "rounded", k, ["replacement_url"], "rank")
    return top.select("url", F.col("rank").cast("int").alias("rank"), "main_position", "replacement_url", "replacement_name", "replacement_rating")


def player_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated players who could replace each scraped player."""
    profiles = player_profile_scrape(spark, data_dir).select("page_id", "main_position", "strengths")
    return replacements(player_season_form(spark, data_dir).join(profiles, "page_id"))
